"""Benchmark items inside training documents, found with spaced seeds.

A spaced seed is a fixed mask over a few words in a row: it hashes some positions and ignores the others, so
a changed word at an ignored position does no harm. Items and documents are hashed under the same masks.
Where a hash meets, the two texts are compared word by word along that alignment, and the longest stretch with
enough equal words decides. Items too short for a mask are looked up whole.

The benchmark is hashed in blocks of bounded size, each of which goes to every task; documents are read
once per block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.shared import free_name
from layercake.llm.words import longest_stretch, window_hashes, word_hashes
from layercake.sources.tables import read_table

#: Positions that each mask hashes, within eight words.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 3, 5, 7), (0, 1, 4, 5, 7))
SHORTEST_CHANGED = 8  # words; shorter items must occur exactly
ENOUGH_WORDS = 13  # length of an overlap that counts, or four fifths of a shorter item
SIMILARITY = 0.8
BLOCK_WORDS = 1_000_000  # benchmark words sent to the tasks at once, about
FILTER_BITS = 22
PUNCTUATION = bytes(b for b in range(33, 127) if not chr(b).isalnum())
SPACED = bytes.maketrans(PUNCTUATION, b" " * len(PUNCTUATION))
FOUND = "array<struct<item_id:string,start:long,length:long,matches:long,item_start:long>>"


def plain_words(text: str | None) -> np.ndarray:
    """Hashes of the words of a text, without case and ASCII punctuation."""
    return word_hashes((text or "").lower().encode("utf-8", "surrogatepass").translate(SPACED).split())


def seeds(words: np.ndarray) -> list[np.ndarray]:
    """For each mask, a hash of every position at which it fits."""
    return [window_hashes(words, mask[-1] + 1, mask) + np.uint64(k) for k, mask in enumerate(MASKS)]


class ItemIndex:
    """Spaced seeds of a block of benchmark items."""

    def __init__(self, items: list[tuple[object, str, str]], similarity: float, enough: int):
        self.similarity, self.enough = similarity, enough
        self.ids, self.words = [], []
        self.short: dict[int, dict[int, int]] = {}  # by number of words: hash of the whole item, and the item
        known = set()
        for _, text, item_id in sorted(items, key=lambda item: (item[0] is None, item[0])):
            words = plain_words(text)
            if len(words) and words.tobytes() not in known:  # equal items go by the first id
                known.add(words.tobytes())
                if len(words) < SHORTEST_CHANGED:
                    self.short.setdefault(len(words), {})[int(window_hashes(words, len(words))[0])] = len(self.ids)
                self.ids.append(item_id)
                self.words.append(words)
        found = [(s, k, at) for k, words in enumerate(self.words) if len(words) >= SHORTEST_CHANGED for own in seeds(words) for at, s in enumerate(own.tolist())]
        order = sorted(range(len(found)), key=lambda i: found[i][0])
        self.seeds = np.array([found[i][0] for i in order], np.uint64)
        self.places = np.array([found[i][1:] for i in order], np.int64).reshape(-1, 2)
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self.seeds >> np.uint64(64 - FILTER_BITS)] = True

    def overlaps(self, text: str | None) -> list[tuple]:
        """Item, start and length in the text's words, equal words, start in the item; one per item at most."""
        words = plain_words(text)
        aligned = set()
        for own in seeds(words):
            for at in np.flatnonzero(self.filter[own >> np.uint64(64 - FILTER_BITS)]).tolist():
                low, high = np.searchsorted(self.seeds, own[at], "left"), np.searchsorted(self.seeds, own[at], "right")
                aligned.update((item, at - place) for item, place in self.places[low:high].tolist())
        best: dict[int, tuple] = {}
        for length, items in self.short.items():
            whole, first = np.unique(window_hashes(words, length), return_index=True)
            for k in np.flatnonzero(np.isin(whole, np.fromiter(items, np.uint64, len(items)))).tolist():
                best[items[int(whole[k])]] = (length, -int(first[k]), length, 0)
        for item, shift in aligned:
            other = self.words[item]
            begin, end = max(0, -shift), min(len(other), len(words) - shift)
            equal = other[begin:end] == words[begin + shift : end + shift]
            first, last = longest_stretch(equal, self.similarity)
            if last - first >= min(self.enough, self.similarity * len(other)):
                matches = int(equal[first:last].sum())
                found = (matches, -(begin + shift + first), last - first, begin + first)
                best[item] = max(best.get(item, found), found)
        return [(self.ids[k], -start, length, matches, at) for k, (matches, start, length, at) in sorted(best.items())]


def _blocks(benchmark: DataFrame, key: str, text: str, block_words: int) -> list[DataFrame]:
    """The benchmark in parts of about ``block_words`` words, equal texts together."""
    items = benchmark.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-characters // (5 * block_words)))
    plain = F.regexp_replace(F.lower("text"), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", "")
    return [items.where(F.pmod(F.xxhash64(plain), F.lit(parts)) == k) for k in range(parts)]


def _overlap_column(spark: SparkSession, items: DataFrame, similarity: float, enough: int) -> Callable:
    index = ItemIndex([tuple(r) for r in items.withColumn("as_text", F.col("key").cast("string")).collect()], similarity, enough)  # one block, of bounded size
    shared = spark.sparkContext.broadcast(index)

    def overlaps(texts: pa.Array) -> pa.Array:
        names = ("item_id", "start", "length", "matches", "item_start")
        return pa.array([[dict(zip(names, o)) for o in shared.value.overlaps(t.as_py())] for t in texts], returned)

    returned = pa.list_(pa.struct([("item_id", pa.string()), *((n, pa.int64()) for n in ("start", "length", "matches", "item_start"))]))
    overlaps.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(overlaps, FOUND).asNondeterministic()


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    similarity: float = SIMILARITY,
    enough: int = ENOUGH_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """A row per document row and benchmark item that it repeats: where, how long, and how many equal words.

    An overlap counts from ``enough`` words on, or four fifths of a shorter item, with at least the given
    share of equal words. Positions count words without case and punctuation. Equal items go by their
    smallest id. Items of fewer than eight words count where they occur exactly, so leave out answers that are
    common words. Null and empty texts on either side overlap with nothing. Repeated documents
    give repeated rows. Other columns are not carried.
    """
    spark = docs.sparkSession
    narrow = docs.select(F.col(f"`{key}`").alias(key), F.col(f"`{text}`").cast("string").alias("_text"))
    found = None
    for items in _blocks(benchmark, item_key, item_text, block_words):
        column = _overlap_column(spark, items, similarity, enough)
        rows = narrow.withColumn("_found", column("_text")).select(key, F.explode("_found").alias("_found"))
        item_id = F.col("_found.item_id").cast(items.schema["key"].dataType).alias("item_id")
        part = rows.select(key, item_id, *[f"_found.{n}" for n in ("start", "length", "matches", "item_start")])
        found = part if found is None else found.unionByName(part)
    return found


def without_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    similarity: float = SIMILARITY,
    enough: int = ENOUGH_WORDS,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The rows of ``docs``, whole, that overlap with no benchmark item (see :func:`benchmark_overlaps`)."""
    mark = free_name(docs, "overlaps")
    for items in _blocks(benchmark, item_key, item_text, block_words):
        column = _overlap_column(docs.sparkSession, items, similarity, enough)
        docs = docs.withColumn(mark, column(F.col(f"`{text}`").cast("string"))).where(F.size(mark) == 0).drop(mark)
    return docs


def document_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document gives away."""
    return benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
