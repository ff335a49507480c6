"""A Merkle manifest: one root for a whole table, and for every row the witness that proves it belongs there.

Rows are the leaves of one tree per group (16 nodes to a parent), and the groups' roots are the leaves of a
last tree. Leaves are appended in order, in aligned blocks that tasks take on at the same time. A run of 16
nodes that becomes complete gets a partial witness, which waits in the open subtree above it and is extended
each time the siblings there become complete. The roots of the blocks are then appended in the same way, block
by block, until one is left, so no task ever sees more than one block, however large a group is.

A witness is a list of steps from leaf to root; each has the digests before and after the node in its run.
The 16 rows of a run share theirs, which keeps what is stored far below the size of all witnesses.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm.shared import cut
from layercake.sources.tables import read_table

FAN_OUT = 16
BLOCK_LEVELS = 3  # levels that one task builds at once
BLOCK = FAN_OUT**BLOCK_LEVELS
DIGEST_CHARS = 64
RESULTS = ("leaf", "subroot", "root", "witness")
STEPS = "array<struct<before: string, after: string>>"
RUNS = f"tree string, run long, block long, total long, joined string, steps {STEPS}, root string"


class OpenTree:
    """Takes nodes in order and keeps one open run of siblings per level.

    ``runs`` has, for every run of leaves, its place, its joined digests and its witness as far as the tree
    is complete. ``root`` is there once all levels are closed.
    """

    def __init__(self, levels: int):
        self.open: list[list] = [[] for _ in range(levels)]
        self.runs: list[tuple[int, str, list]] = []
        self.root = ""

    def append(self, digest: str, waiting: tuple | list = (), level: int = 0) -> None:
        """Add a node, with the witnesses of the runs below it."""
        if level == len(self.open):
            self.root = digest
            return
        self.open[level].append((digest, waiting))
        if len(self.open[level]) == FAN_OUT:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Close a run: every witness below its nodes learns their siblings and moves up."""
        nodes, self.open[level] = self.open[level], []
        joined = "".join(digest for digest, _ in nodes)
        if level == 0:
            below = [[]]
            self.runs.append((len(self.runs), joined, below[0]))
        else:
            below = []
            for k, (_, waiting) in enumerate(nodes):
                step = {"before": joined[: k * DIGEST_CHARS], "after": joined[(k + 1) * DIGEST_CHARS :]}
                for witness in waiting:
                    witness.append(step)
                below += waiting
        self.append(hashlib.sha256(joined.encode()).hexdigest(), below, level + 1)

    def finish(self) -> None:
        """Close what is still open, from the leaves up."""
        for level, nodes in enumerate(self.open):
            if nodes:
                self.complete(level)


def levels_above(leaves: int) -> int:
    """Levels of parents over so many leaves; none over a lone one."""
    levels = 0
    while FAN_OUT**levels < leaves:
        levels += 1
    return levels


def append_block(keys: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One aligned block of a tree, as its runs of leaves with their witnesses up to the block's root."""
    tree, block = (key.as_py() for key in keys)
    nodes = pa.Table.from_batches(batches).sort_by("position")
    total = nodes["total"][0].as_py()
    digests = nodes["digest"].to_pylist()
    subtree = OpenTree(min(BLOCK_LEVELS, levels_above(total)))
    for digest in digests:
        subtree.append(digest)
    subtree.finish()
    first = block * BLOCK // FAN_OUT
    runs = subtree.runs or [(0, None, [])]  # a lone leaf is its own root
    n = len(runs)
    step = pa.struct([("before", pa.string()), ("after", pa.string())])
    yield pa.RecordBatch.from_arrays(
        [
            pa.array([tree] * n), pa.array([first + k for k, _, _ in runs], pa.int64()), pa.array([block] * n, pa.int64()),
            pa.array([total] * n, pa.int64()), pa.array([joined for _, joined, _ in runs], pa.string()),
            pa.array([steps for _, _, steps in runs], pa.list_(step)), pa.array([subtree.root] * n),
        ],
        names=["tree", "run", "block", "total", "joined", "steps", "root"],
    )


def placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree``, gapless from 0, and the tree's ``total``.

    Rows are sorted over all tasks at once, so a tree may span many of them. Equal rows are told apart by a
    number, so they spread as well.
    """
    keys = ["tree", *order, "tie"]
    fixed = cut(rows.withColumn("tie", F.monotonically_increasing_id()))
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = fixed.repartitionByRange(tasks, *keys).sortWithinPartitions(*keys).drop("tie")
    ordered = cut(spread.withColumn("at", F.monotonically_increasing_id())).withColumn("task", F.shiftright("at", 33))
    parts = ordered.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "tree", "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("total")
    )
    return ordered.join(starts, ["tree", "task"]).withColumn("position", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def climb(nodes: DataFrame) -> DataFrame:
    """The runs of all trees with complete witnesses and roots.

    ``nodes`` has ``tree``, ``position``, ``total`` and ``digest``. Each call builds a few levels; the roots
    of the blocks of larger trees are the nodes of the next one.
    """
    blocks = nodes.select("tree", F.expr(f"position div {BLOCK}").alias("block"), "position", "total", "digest")
    runs = cut(blocks.groupBy("tree", "block").applyInArrow(append_block, RUNS))
    higher = runs.where(F.col("total") > BLOCK)
    if higher.isEmpty():
        return runs
    roots = higher.where(F.col("run") * FAN_OUT == F.col("block") * BLOCK).select(
        "tree", F.col("block").alias("position"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("root").alias("digest")
    )
    above = attached(roots, climb(roots)).select("tree", F.col("position").alias("block"), F.col("witness").alias("later"), F.col("root").alias("top"))
    return runs.join(above, ["tree", "block"], "left").select(
        "tree", "run", "block", "total", "joined",
        F.when(F.col("later").isNull(), F.col("steps")).otherwise(F.concat("steps", "later")).alias("steps"),
        F.coalesce("top", "root").alias("root"),
    )


def attached(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """``nodes`` with the ``witness`` of each, and the other columns of its run."""
    at = F.col("position") % FAN_OUT * DIGEST_CHARS
    siblings = F.struct(
        F.substring("joined", F.lit(1), at).alias("before"),
        F.substring("joined", at + DIGEST_CHARS + 1, F.length("joined")).alias("after"),
    )
    witness = F.when(F.col("joined").isNull(), F.col("steps")).otherwise(F.concat(F.array(siblings), F.col("steps")))
    keyed = nodes.withColumn("run", F.expr(f"position div {FAN_OUT}"))
    return keyed.join(runs.drop("total", "block"), ["tree", "run"]).withColumn("witness", witness).drop("run", "joined", "steps")


def digest_of(*values: Column) -> Column:
    """SHA-256, in hexadecimal, of values joined so that no two different rows give the same text.

    Each value is its length in bytes, a colon, and itself; a null is ``-``.
    """
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def manifest(rows: DataFrame, leaf: Column, group: str, order: str) -> DataFrame:
    """``rows`` with ``leaf``, the ``subroot`` of their group, the ``root`` of all, and each row's ``witness``.

    ``leaf`` is the row's digest, such as :func:`digest_of` gives. Leaves stand in the order of ``order``,
    nulls first; rows with equal keys stand in the order of their digests. Groups stand in the order of their
    names, the null group first. Repeated rows are leaves of their own. An empty table has no rows and no root.
    Columns of ``rows`` with the names of results are replaced; all others are kept.
    """
    kept = [f"`{c}`" for c in rows.columns if c.lower() not in RESULTS]
    tree = F.coalesce(F.concat(F.lit(":"), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = placed(rows.select(F.struct(*kept).alias("row"), tree.alias("tree"), F.col(f"`{order}`").alias("key"), leaf.alias("digest")), ["key", "digest"])
    runs = climb(leaves)
    subroots = placed(runs.where("run = 0").select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")), ["name"])
    last = attached(subroots, climb(subroots)).select(F.col("name").alias("tree"), F.col("witness").alias("last"), F.col("root").alias("all"))
    runs = runs.join(last, "tree").select(
        "tree", "run", "block", "total", "joined", F.concat("steps", "last").alias("steps"), F.col("root").alias("subroot"), F.col("all").alias("root")
    )
    return attached(leaves, runs).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "witness")


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(witness, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def witness_digest(witness: Column) -> Column:
    """One checksum for all sibling digests of a witness, from leaf to root."""
    return F.sha2(F.concat_ws("", F.transform(witness, lambda step: F.concat(step["before"], step["after"]))), 256)


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents by source, and a check that it notices changed texts.

    A fifth of the documents, chosen by a checksum of their id, are presented with their capitals A to Z in
    lower case; ``verified`` tells whether a document as presented still leads to the root.
    """
    docs = read_table(spark, root, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    first = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    text = F.when(chosen, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    narrow = docs.select("doc_id", "source", digest_of(*first, F.col("text")).alias("own"), F.when(chosen, digest_of(*first, text)).alias("changed"))
    found = manifest(narrow, F.col("own"), "source", "doc_id")
    found = found.withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("witness")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
