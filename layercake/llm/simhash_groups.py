"""Near duplicates by SimHash: fingerprints within a few bits of each other, found with vantage-point trees.

A vantage-point tree cuts a set by Hamming distance to a chosen point at a radius. A query within ``r`` of
its matches skips a side that lies more than ``r`` beyond the radius, and looks at both sides near the
boundary. Over all 64 bits this prunes next to nothing: distances bunch around 32 and four bits either way
cover most of them. So each fingerprint is cut into three pieces. Two fingerprints that differ in at most
four bits differ in at most one bit in some piece, and at radius one the triangle bounds prune well.

The upper levels of the three trees are the shards: each fingerprint lives in one shard per tree and is
sent as a query to the shards whose boundary it is near. Each shard searches the lower levels and checks
all 64 bits. Equal fingerprints are one point, so exact copies cost nothing. A shard returns a spanning
forest of its links, never all pairs of a dense group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.components import components
from layercake.llm.shared import cut, free_name
from layercake.sources.tables import read_table

BITS = 64
SEED = 42
SHARD_POINTS = 1 << 17  # fingerprints that live in one shard, about
SAMPLE_POINTS = 20_000  # fingerprints that choose the upper levels' points and radii, about
PAIRS_AT_ONCE = 1 << 20


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over the text's word shingles, each as often as it occurs; A to Z count as lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum([len(w) + 1 for w in words], out=starts[1:])
    ends = (starts[shingle:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends)), np.uint64, len(ends))
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 14):  # bounded memory for a text of any length
        bits = np.unpackbits(hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(sum(1 << i for i in np.flatnonzero(2 * ones > len(hashes)).tolist()))


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text", into: str = "fingerprint") -> DataFrame:
    """``docs`` with the 64-bit fingerprint of each whole text as a signed long; zero for no words."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64))

    hashed.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn(into, F.arrow_udf(hashed, "long")(F.col(f"`{text}`").cast("string")))


def piece_masks(max_bits: int) -> list[np.uint64]:
    """Masks that cut the 64 bits into pieces; links of ``max_bits`` leave one piece with one changed bit at most."""
    pieces = max_bits // 2 + 1
    edges = [BITS * k // pieces for k in range(pieces + 1)]
    return [np.uint64(((1 << b) - 1) ^ ((1 << a) - 1)) for a, b in zip(edges, edges[1:])]


def split_radius(distances: np.ndarray) -> int:
    """The radius that halves the points best, or -1 if all are equally far."""
    counts = np.bincount(distances)
    inside = np.cumsum(counts)
    best = int(np.argmin(np.abs(2 * inside - len(distances))))
    while best > 0 and inside[best] == len(distances):
        best -= 1
    return best if 0 < inside[best] < len(distances) else -1


def plant(sample: np.ndarray, mask: np.uint64, depth: int, draw: np.random.Generator) -> tuple | None:
    """The upper levels of one tree: (point, radius, inner, outer), or None for a shard."""
    if depth == 0 or len(sample) < 2:
        return None
    point = sample[draw.integers(len(sample))]
    distances = np.bitwise_count((sample ^ point) & mask)
    radius = split_radius(distances)
    if radius < 0:
        return None
    near = distances <= radius
    return point, radius, plant(sample[near], mask, depth - 1, draw), plant(sample[~near], mask, depth - 1, draw)


def route(tree: tuple | None, mask: np.uint64, points: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shard, the indexes of the points to send there, and whether each lives there."""
    stack = [(tree, 1, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        node, number, index, home = stack.pop()
        if not len(index):
            continue
        if node is None:
            yield number, index, home
            continue
        point, radius, inner, outer = node
        distances = np.bitwise_count((points[index] ^ point) & mask).astype(np.int64)
        near, far = distances <= radius + 1, distances >= radius  # one bit of slack on both sides
        stack.append((inner, 2 * number, index[near], home[near] & (distances[near] <= radius)))
        stack.append((outer, 2 * number + 1, index[far], home[far] & (distances[far] > radius)))


class Forest:
    """Links between points, kept as a forest: each point knows one smaller point of its group."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.find(a), self.find(b)
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))

    def find(self, index: np.ndarray) -> np.ndarray:
        while True:
            above = self.root[index]
            if (above == index).all():
                return index
            index = above


def search(points: np.ndarray, home: np.ndarray, mask: np.uint64, max_bits: int, forest: Forest, seed: int) -> None:
    """Link every query to the points that live here within ``max_bits``, by the lower levels of the tree."""
    draw = np.random.default_rng(seed)
    stack = [(np.flatnonzero(home), np.arange(len(points)))]
    while stack:
        here, queries = stack.pop()
        if not len(here) or not len(queries):
            continue
        radius = -1
        if len(here) > 48:
            point = points[here[draw.integers(len(here))]]
            distances = np.bitwise_count((points[here] ^ point) & mask)
            radius = split_radius(distances)
        if radius < 0:
            step = max(1, PAIRS_AT_ONCE // len(here))
            for at in range(0, len(queries), step):
                some = queries[at : at + step]
                a, b = np.nonzero(np.bitwise_count(points[some][:, None] ^ points[here][None, :]) <= max_bits)
                forest.link(some[a], here[b])
            continue
        near = distances <= radius
        asked = np.bitwise_count((points[queries] ^ point) & mask).astype(np.int64)
        stack.append((here[near], queries[asked <= radius + 1]))
        stack.append((here[~near], queries[asked >= radius]))


def fingerprint_links(points: DataFrame, max_bits: int, shard_points: int = SHARD_POINTS) -> DataFrame:
    """Edges ``a``, ``b`` that connect exactly what all pairs within ``max_bits`` would connect.

    ``points`` has one long column ``fingerprint`` without repeats or nulls.
    """
    total = points.count()
    depth = max(2, int(np.ceil(np.log2(max(total, 1) / shard_points))))
    chance = min(1.0, SAMPLE_POINTS / max(total, 1))
    sampled = points.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30)) < int(chance * (1 << 30)) + 1).collect()
    sample = np.array(sorted(r[0] for r in sampled), np.int64).view(np.uint64)
    masks = piece_masks(max_bits)
    trees = [plant(sample, mask, depth, np.random.default_rng(k)) for k, mask in enumerate(masks)]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for k, (tree, mask) in enumerate(zip(trees, masks)):
                for number, index, home in route(tree, mask, own):
                    shard = np.full(len(index), number * len(masks) + k, np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(shard), pa.array(own[index].view(np.int64)), pa.array(home)], names=["shard", "fingerprint", "home"]
                    )

    def match(table: pa.Table) -> pa.Table:
        shard = table.column("shard")[0].as_py()
        own = table.column("fingerprint").to_numpy().view(np.uint64)
        forest = Forest(len(own))
        search(own, table.column("home").to_numpy(), masks[shard % len(masks)], max_bits, forest, shard)
        root = forest.find(np.arange(len(own)))
        linked = np.flatnonzero(root != np.arange(len(own)))
        signed = own.view(np.int64)
        return pa.table({"a": signed[linked], "b": signed[root[linked]]})

    match.__annotations__ = {"table": pa.Table, "return": pa.Table}
    sent = points.select("fingerprint").mapInArrow(send, "shard long, fingerprint long, home boolean")
    return sent.groupBy("shard").applyInArrow(match, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text", shard_points: int = SHARD_POINTS
) -> DataFrame:
    """One row per row of ``docs``: the key, ``fingerprint`` (long) and ``component_id``.

    Two texts are linked if their fingerprints differ in at most ``max_bits`` bits; ``component_id`` is the
    smallest key reachable over links. Texts without words have fingerprint zero and are linked like any
    other, so are repeated rows. Null keys never name a component, unless it has no other key. Other
    columns of ``docs`` are not carried.
    """
    narrow = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    marked = cut(with_fingerprint(narrow, shingle).select("key", "fingerprint"))
    points = cut(marked.groupBy("fingerprint").agg(F.min("key").alias("least")))
    roots = components(fingerprint_links(points, max_bits, shard_points))
    grouped = points.join(roots, points.fingerprint == roots.node, "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    named = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    names = grouped.join(named, "root").select("fingerprint", "component_id")
    return marked.join(names, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest key stays, whole.

    A null key counts as smallest, and of rows that are equal in all columns one stays.
    """
    row = free_name(docs, "row")
    # Rows are told apart by what they hold, which no lost executor and no new plan can change.
    content = F.xxhash64(*[F.col(f"`{name}`") for name in docs.columns])
    rows = docs.withColumn(row, F.struct(F.col(f"`{key}`").alias("key"), content.alias("content")))
    groups = near_duplicate_groups(rows, shingle, max_bits, row, text)
    chosen = groups.where(F.col(row) == F.col("component_id")).select(row).distinct()
    return rows.join(chosen, row, "left_semi").dropDuplicates([row]).drop(row)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
