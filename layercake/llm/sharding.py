"""A uniform shuffle of all rows into shards whose sizes are exact.

Drawing a shard per row independently gives shards of random sizes. Here the number of rows that each
input partition sends to each shard is drawn first, as one matrix from the multivariate hypergeometric
law: the law these counts follow when all rows are shuffled as one deck and cut into shards. Each
partition then deals its rows out at random under its row of the matrix, and each shard shuffles what it
got. Every arrangement is equally likely, and no step sees more than one partition's rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.llm.shared import cut, free_name
from layercake.sources.tables import read_table

ROWS_PER_BLOCK = 100_000  # rows that one task puts in order
KEY_BITS = 62


def shard_sizes(rows: int, shards: int) -> np.ndarray:
    """Sizes that differ by one row at most, larger ones first."""
    return rows // shards + (np.arange(shards) < rows % shards)


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """Good ones among ``sample`` drawn without return, for counts of any size.

    The law's weights follow from one another by a ratio. Twelve deviations around the mode hold all but
    e**-72 of the mass, which is below what a double can tell from one.
    """
    total = good + bad
    mode = (sample + 1) * (good + 1) // (total + 2)
    reach = int(12 * (sample * (good / total) * (bad / total)) ** 0.5) + 12
    low = max(0, sample - bad, mode - reach)
    k = np.arange(low, min(good, sample, mode + reach), dtype=np.float64)
    steps = np.log(good - k) + np.log(sample - k) - np.log(k + 1) - np.log(bad - sample + k + 1)
    logs = np.concatenate([[0.0], np.cumsum(steps)])
    mass = np.cumsum(np.exp(logs - logs.max()))
    return low + int(np.searchsorted(mass, draw.random() * mass[-1], side="right"))


def communication_matrix(partition_rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows that each partition (row) sends to each shard (column); both margins are exact."""
    left = [int(n) for n in shard_sizes(sum(partition_rows), shards)]
    draw = np.random.default_rng([seed, 0])
    matrix = np.zeros((len(partition_rows), shards), np.int64)
    for k, rows in enumerate(partition_rows):
        others = sum(left)
        for j in range(shards):
            others -= left[j]
            sent = _hypergeometric(draw, left[j], others, rows) if rows and left[j] else 0
            matrix[k, j] = sent
            left[j] -= sent
            rows -= sent
    return matrix


def shuffle_into_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard), a uniform shuffle.

    Shard sizes differ by at most one row. Rows count one by one, whatever they hold, so repeated rows,
    nulls and hot keys change nothing; with fewer rows than shards, the last shards are empty. Columns of
    ``df`` that are called ``shard`` or ``slot`` are replaced. The same seed and the same input partitions
    give the same shuffle.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    spark = df.sparkSession
    rows = df.drop("shard", "slot")
    home = free_name(rows, "home")
    fixed = cut(rows.withColumn(home, F.spark_partition_id()))
    counts = {r[0]: r[1] for r in fixed.groupBy(home).count().collect()}  # two numbers per partition
    homes = sorted(counts)
    plan = dict(zip(homes, communication_matrix([counts[h] for h in homes], shards, seed)))
    dealt = spark.sparkContext.broadcast(plan)  # one number per partition and shard
    blocks = max(1, -(-sum(counts.values()) // (shards * ROWS_PER_BLOCK)),
                 int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = draw = None
        done = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if shard is None:
                at = batch.column(batch.schema.get_field_index(home))[0].as_py()
                draw = np.random.default_rng([seed, 1, at])
                shard = draw.permutation(np.repeat(np.arange(shards, dtype=np.int32), dealt.value[at]))
            mine = shard[done : done + batch.num_rows]
            done += batch.num_rows
            keys = draw.integers(0, 1 << KEY_BITS, batch.num_rows, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(mine), pa.array((keys % blocks).astype(np.int32)), pa.array(keys)],
                names=[*batch.schema.names, "shard", block, key],
            )

    block, key, start = (free_name(fixed, name) for name in ("block", "key", "start"))
    schema = T.StructType([*fixed.schema.fields, T.StructField("shard", T.IntegerType()),
                           T.StructField(block, T.IntegerType()), T.StructField(key, T.LongType())])
    sent = fixed.mapInArrow(deal, schema)
    # A second deal by random blocks keeps every sort small; blocks follow each other within the shard.
    sizes = sent.groupBy("shard", block).count()
    before = Window.partitionBy("shard").orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(start))
    order = Window.partitionBy("shard", block).orderBy(key)
    return (
        sent.withColumn("slot", F.row_number().over(order) - 1)
        .join(starts, ["shard", block])
        .withColumn("slot", F.col("slot") + F.col(start))
        .drop(home, block, key, start)
    )


def document_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """All documents in 16 shards of equal row counts, with size and checksum of each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
