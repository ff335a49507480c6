"""From raw documents to packed training sequences.

Each stage takes the rows that the stage before it kept, and its result is written as Parquet and read again,
so a stopped run loses one stage at most and no plan grows over several stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.decontamination import without_benchmark
from layercake.llm.packing import pack, read_definition
from layercake.llm.quality_ledger import ledger, passes
from layercake.llm.repeated_passages import without_repeats
from layercake.llm.shared import free_name
from layercake.llm.simhash_groups import keep_one_per_group
from layercake.sources.stores import fresh_dir
from layercake.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that fail no rule of the web policy."""
    into = free_name(docs, "ledger")
    return ledger(docs, into=into).where(passes("web-1", f"{into}.failed")).drop(into)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_per_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that an earlier one has too; ``n_chars`` follows the text."""
    left = without_repeats(docs)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that give away no benchmark item."""
    return without_benchmark(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in sequences of 1024."""
    return pack(docs, read_definition())


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; the result of the last one.

    Each stage's result stays in a new folder of this run below the session's shared work folder.
    """
    folder = fresh_dir(spark, "corpus")
    rows = read_table(spark, root, "documents")
    for k, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{k}"
        stage(spark, rows, root).write.parquet(path)
        rows = spark.read.parquet(path)
    return rows
