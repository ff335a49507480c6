"""Packing documents into training sequences with a bounded number of open windows.

Each partition cuts its documents into token ids, writes full sequences straight away, and keeps a fixed
number of open windows for the tails. A tail goes where it fits best. If it fits nowhere, the fullest
window is emitted and a new one takes the tail. What is still open at the end of the partitions is merged
by the same rule, a fixed number of partitions at a time, so no task's work grows with the corpus.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from layercake.llm.shared import cut
from layercake.sources.tables import read_table

OPEN_WINDOWS = 64
MERGED_PARTITIONS = 64
ID_BYTES = 4
#: How the tokenizer splits a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{1000}")


class Encoder:
    """Token ids of whole texts as little-endian 32-bit numbers, for a byte-level BPE tokenizer's JSON text.

    The vocabulary is handed to the faster of two equal encoders. It can't take very long runs of white
    space, so texts with such runs go to the other.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self._fast = self._full = None

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "_fast": None, "_full": None}

    def __call__(self, text: str) -> bytes:
        if self._fast is None:
            self._full = Tokenizer.from_str(self.definition)
            self._full.encode_special_tokens = True  # such strings in a text are ordinary text
            ranks = merge_ranks(json.loads(self.definition))
            self._fast = tiktoken.Encoding("packing", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        if LONG_SPACE.search(text):
            return np.array(self._full.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self._fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


def merge_ranks(definition: dict) -> dict[bytes, int]:
    """The pieces of a byte-level BPE vocabulary as bytes, with their ids, which must follow the merges."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in set(shown)]  # the others are shown from U+0100 on
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {token["content"] for token in definition["added_tokens"]}
    vocabulary = definition["model"]["vocab"]
    merged = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in definition["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary don't follow its merges")
    return {bytes(byte[c] for c in piece): i for piece, i in vocabulary.items() if piece not in special}


class Windows:
    """At most ``limit`` open windows of ``size`` tokens, kept in order of free space."""

    def __init__(self, size: int, limit: int, first_id: int, emit: Callable[[int, list], None]):
        self.size, self.limit, self.next_id, self.emit = size, limit, first_id, emit
        self.free: list[tuple[int, int]] = []  # (free space, sequence)
        self.items: dict[int, list] = {}

    def place(self, item, length: int) -> None:
        """Put an item of ``length`` tokens where the least space is left over."""
        at = bisect_left(self.free, (length, -1))
        if at < len(self.free):
            space, sequence = self.free.pop(at)
        else:
            if len(self.free) >= self.limit:
                self.close(self.free.pop(0)[1])
            space, sequence = self.size, self.next_id
            self.next_id += 1
            self.items[sequence] = []
        self.items[sequence].append((item, self.size - space))
        if space == length:
            self.close(sequence)
        else:
            insort(self.free, (space - length, sequence))

    def close(self, sequence: int) -> None:
        self.emit(sequence, self.items.pop(sequence))


def pack(
    docs: DataFrame,
    definition: str,
    size: int = 1024,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
    with_ids: bool = True,
    open_windows: int = OPEN_WINDOWS,
) -> DataFrame:
    """Pieces of documents and their places in sequences of at most ``size`` tokens.

    ``definition`` is the tokenizer's JSON text. A document is its ids and then ``end_id``; a null or empty
    text is that one id. Each id lies in exactly one piece. Rows count one by one, so repeated rows and
    repeated or null keys are packed each on their own; other columns of ``docs`` are not carried.

    Columns: the key, ``start`` (the document's ids before the piece), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id``, ``offset`` (gapless in its sequence) and, ``with_ids``, ``ids``
    (little-endian 32-bit numbers).
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(Encoder(definition))  # one tokenizer definition, a few MB
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    columns = ["key", "start", "length", "ids_crc32", "doc_tokens", *["ids"] * with_ids]
    types = [rows.schema["key"].dataType.simpleString(), *["long"] * 4, *["binary"] * with_ids]
    schema = ", ".join(f"{c} {t}" for c, t in zip(columns, types)) + ", sequence_id long, offset long, home int"

    def batch_of(found: list[tuple], like: pa.DataType) -> pa.RecordBatch:
        kinds = [like, *[pa.int64()] * 4, *[pa.binary()] * with_ids, pa.int64(), pa.int64(), pa.int32()]
        values = zip(*found) if found else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays(
            [pa.array(v, k) for v, k in zip(values, kinds)], names=[*columns, "sequence_id", "offset", "home"]
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        home = TaskContext.get().partitionId()
        encode, done, last = encoder.value, [], end_id.to_bytes(ID_BYTES, "little")
        windows = Windows(size, open_windows, home << 36, lambda seq, items: done.extend((*i, seq, at, None) for i, at in items))
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for doc, content in zip(*batch.columns):
                ids = encode(content.as_py() or "") + last
                total = len(ids) // ID_BYTES
                for start in range(0, total, size):
                    part = ids[start * ID_BYTES : (start + size) * ID_BYTES]
                    length = len(part) // ID_BYTES
                    windows.place((doc.as_py(), start, length, zlib.crc32(part), total, *[part] * with_ids), length)
                if len(done) >= 2000:
                    yield batch_of(done, kind)
                    done.clear()
        if kind is not None:
            yield batch_of(done, kind)
            left = [(*i, seq, at, home) for seq, items in windows.items.items() for i, at in items]
            yield batch_of(left, kind)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_rows: dict[int, list[tuple]] = {}
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                open_rows.setdefault(row[-3], []).append(row)
        if kind is None:
            return
        done: list[tuple] = []
        numbers = iter(sorted(open_rows))  # merging needs no more sequences than there were

        def emit(_: int, items: list) -> None:
            sequence = next(numbers)
            done.extend((*row[:-3], sequence, base + row[-2], None) for rows_, base in items for row in rows_)

        windows = Windows(size, len(open_rows), 0, emit)
        lengths = {sequence: sum(row[2] for row in rows_) for sequence, rows_ in open_rows.items()}
        for sequence in sorted(open_rows, key=lambda s: (-lengths[s], s)):
            windows.place(open_rows[sequence], lengths[sequence])
        for sequence in list(windows.items):
            windows.close(sequence)
        yield batch_of(done, kind)

    packed = cut(rows.mapInArrow(pack_partition, schema))
    left = packed.where("home is not null")
    group = F.floor(F.col("home") / MERGED_PARTITIONS)
    merged = left.repartition(group).mapInArrow(merge, schema)
    pieces = packed.where("home is null").unionByName(merged)
    return pieces.drop("home").withColumnRenamed("key", key)


def document_sequences(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in sequences of 1024 tokens: the ledger of pieces, with checksums for their ids."""
    docs = read_table(spark, root, "documents")
    return pack(docs, read_definition(tokenizer_dir), with_ids=False)


def read_definition(tokenizer_dir: str | None = None) -> str:
    """The JSON text of the byte-level tokenizer in ``tokenizer_dir``, or in TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
