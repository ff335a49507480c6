"""Aligning two tokenizers on the same texts, and which of their tokens go together in the whole corpus.

Both tokenizers cut the same bytes. The cumulative ends of their tokens become the keys of two dictionaries;
the keys that both have are the places where both end a token, and slice the two id lists into groups. Within
a group every pair of tokens that share bytes is a link.

How often a pair of ids is linked in the corpus decides which partner of an id is its best. Tasks count the
pairs of a chunk of documents first, so the corpus-wide totals are summed from one row per chunk and pair.
Each chunk then gets back the totals of its own pairs only; nothing is broadcast or gathered.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm.packing import Encoder, merge_ranks, read_definition
from layercake.sources.stores import saved
from layercake.sources.tables import read_table

CHUNK_LINKS = 2_000_000  # different links per document, summed over the documents of a chunk, about
TEXTS_AT_ONCE = 64
PAIR_BITS = 32  # a pair of ids is one number: the first id, and the second one in the lower bits
WORDS_KNOWN = 300_000  # words that a worker remembers, about
LONGEST_KNOWN = 64
SPACE = "▁"  # how the second vocabulary writes a space
INNER_SPACE = re.compile(f"[^{SPACE}]{SPACE}")
AFTER_WORD = re.compile(r"(?<=\S) ")
BEFORE_SPACE = [f"{chr(c)} " for c in range(0x3001) if chr(c).isspace()]


class Side:
    """One vocabulary: the bytes of each id, their number, and the id's text with the sign that follows it."""

    def __init__(self, pieces: list[bytes], last: str):
        self.pieces = pieces
        self.lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        self.shown = [f"{i}{sign}" for i in range(len(pieces)) for sign in (",", last)]

    def ends(self, ids: np.ndarray, content: bytes) -> np.ndarray | None:
        """Cumulative ends of the tokens, if they give back the text."""
        if b"".join(map(self.pieces.__getitem__, ids.tolist())) != content:
            return None
        return self.lengths[ids].cumsum()


@dataclass
class Alignment:
    """Numbers of tokens and groups, the groups as ``a1,a2|b1;a3|b2,b3``, and the links as bytes of 64-bit pairs."""

    n_a: int
    n_b: int
    n_groups: int
    groups: str
    links: bytes


class Aligner:
    """Aligns a byte-level tokenizer (JSON text) with a piece model (its file's bytes).

    Neither tokenizer joins what stands before a space with what follows, so a text is aligned word by word,
    and words seen before are looked up. Words, not texts, are what both tokenizers are run on.
    """

    def __init__(self, definition: str, model: bytes):
        self.definition, self.model = definition, model
        self.known: dict[str, tuple | None] | None = None

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "model": self.model, "known": None}

    def _prepare(self) -> None:
        self.encoder = Encoder(self.definition)
        ranks = merge_ranks(json.loads(self.definition))
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, i in ranks.items():
            pieces[i] = piece
        self.first = Side(pieces, "|")
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.by_word = not any(INNER_SPACE.search(name) for name in names)
        self.second = Side([bytes([int(p[3:5], 16)]) if self.pieces.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)], ";")
        self.shown = self.first.shown + self.second.shown
        self.known = {}

    def align(self, texts: list[str | None]) -> list[Alignment | None]:
        """One alignment per text, each read with a space before it; None for a text without tokens."""
        if self.known is None:
            self._prepare()
        if len(self.known) > WORDS_KNOWN:
            self.known.clear()
        known = self.known
        cut = [(words(text) if self.by_word else [text]) if text else [] for text in texts]
        new = [word for word in set(chain.from_iterable(cut)) if word not in known]
        # A word that ends in white space would run into the next one.
        joinable = [word for word in new if self.by_word and word and not word[-1].isspace()]
        known.update(self._align_words(joinable))
        if len(joinable) < len(new):
            known.update((word, self._align_words([word])[0][1]) for word in set(new).difference(joinable))
        found = [self._joined(list(map(known.__getitem__, each))) for each in cut]
        for word in new:
            if len(word) > LONGEST_KNOWN:
                del known[word]
        return found

    @staticmethod
    def _joined(parts: list[tuple | None]) -> Alignment | None:
        if not parts or None in parts:
            return None
        n_a, n_b, n_groups, groups, links = zip(*parts)
        return Alignment(sum(n_a), sum(n_b), sum(n_groups), ";".join(groups), b"".join(links))

    def _align_words(self, each: list[str]) -> list[tuple[str, tuple | None]]:
        """The parts of several words, from one run of both tokenizers over all of them."""
        if not each:
            return []
        content = f" {' '.join(each)}"
        a = np.frombuffer(self.encoder(content), "<u4").astype(np.int64)
        b = np.array(self.pieces.encode(content[1:]), np.int64)
        raw = content.encode()
        ends_a, ends_b = self.first.ends(a, raw), self.second.ends(b, raw)
        if ends_a is None or ends_b is None:  # some word has no tokens; look for it in both halves
            half = len(each) // 2
            return self._align_words(each[:half]) + self._align_words(each[half:]) if half else [(each[0], None)]
        index_a = dict(zip(ends_a.tolist(), range(1, len(a) + 1)))
        index_b = dict(zip(ends_b.tolist(), range(1, len(b) + 1)))
        common = sorted(index_a.keys() & index_b.keys())
        cuts_a, cuts_b = (np.fromiter(map(index.__getitem__, common), np.int64, len(common)) for index in (index_a, index_b))
        # Inside a slice, each stretch between two neighbouring ends of either side is what one pair shares.
        ends = np.union1d(ends_a, ends_b)
        links = ((a[np.searchsorted(ends_a, ends)] << PAIR_BITS) + b[np.searchsorted(ends_b, ends)]).tobytes()
        groups = self._groups_text(a, b, cuts_a, cuts_b).split(";")
        stops = np.cumsum([len(word.encode()) + 1 for word in each])
        last = np.searchsorted(common, stops) + 1
        counts = np.stack([cuts_a[last - 1], cuts_b[last - 1], last, (np.searchsorted(ends, stops) + 1) * 8], axis=1)
        found, (_, _, group, link) = [], (0, 0, 0, 0)
        for word, sizes, (_, _, g, k) in zip(each, np.diff(counts, axis=0, prepend=0).tolist(), counts.tolist()):
            found.append((word, (*sizes[:3], ";".join(groups[group:g]), links[link:k])))
            group, link = g, k
        return found

    def _groups_text(self, a: np.ndarray, b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray) -> str:
        sizes_a, sizes_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cuts_a - 1] = last_b[cuts_b - 1] = 1
        order[np.arange(len(a)) + np.repeat(cuts_b - sizes_b, sizes_a)] = 2 * a + last_a
        order[np.arange(len(b)) + np.repeat(cuts_a, sizes_b)] = 2 * b + last_b + 2 * len(self.first.pieces)
        return "".join(map(self.shown.__getitem__, order.tolist()))[:-1]


def words(text: str) -> list[str]:
    """The text cut at each space after a character that isn't white space, but for a space at the very end."""
    plain = text[0] != " " and not any(pair in text for pair in BEFORE_SPACE)
    parts = text.split(" ") if plain else AFTER_WORD.split(text)
    if len(parts) > 1 and not parts[-1]:
        parts[-2:] = [f"{parts[-2]} "]
    return parts


def align(docs: DataFrame, definition: str, model: bytes, key: str = "doc_id", text: str = "text", with_groups: bool = False) -> DataFrame:
    """One row per document: its tokens, groups and links between the two tokenizers, and how usual the links are.

    Both tokenizers read a space and then the whole text; names of special tokens in it are plain text. Null
    and empty texts, and texts that either tokenizer doesn't give back byte by byte, have no tokens: all
    numbers are 0 and ``groups_sha256`` is empty. Rows count one by one, so repeated rows and repeated or null
    keys are aligned each on their own. Other columns of ``docs`` are not carried.

    Columns: the key, ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links whose pair is linked in
    as many documents as any pair of its first id; ``count_sum``, the sum of these numbers of documents over the
    links; ``groups_sha256``; and, ``with_groups``, ``groups`` as text.
    """
    spark = docs.sparkSession
    aligner = spark.sparkContext.broadcast(Aligner(definition, model))  # two tokenizer files, a few MB
    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    numbers = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    shown = ", groups string" * with_groups

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chunk, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                out, pairs, times = [], [], []
                for one in aligner.value.align(part.column(1).to_pylist()):
                    if held > CHUNK_LINKS:
                        chunk, held = chunk + 1, 0
                    if one is None:
                        out.append((chunk, 0, 0, 0, 0, "", ""))
                        pairs.append(np.zeros(0, np.int64))
                        times.append(np.zeros(0, np.int64))
                        continue
                    links = np.frombuffer(one.links, np.int64)
                    digest = hashlib.sha256(one.groups.encode()).hexdigest()
                    out.append((chunk, one.n_a, one.n_b, one.n_groups, len(links), digest, one.groups))
                    different, repeats = np.unique(links, return_counts=True)
                    held += len(different)
                    pairs.append(different)
                    times.append(repeats)
                columns = [pa.array(c) for c in zip(*out)]
                places = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
                lists = [pa.ListArray.from_arrays(places, pa.array(np.concatenate(c))) for c in (pairs, times)]
                names = ["key", "chunk", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", *["groups"] * with_groups, "pairs", "times"]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns[: 6 + with_groups], *lists], names=names)

    schema = f"key {kind}, chunk long, {numbers}{shown}, pairs array<long>, times array<long>"
    aligned = saved(spark, rows.mapInArrow(align_partition, schema), "token_alignment")
    counted = aligned.select("chunk", "pairs").mapInArrow(count_pairs, "chunk long, pair long, docs long")
    totals = counted.groupBy("pair").agg(F.sum("docs").alias("count"))
    # An id has at most as many partners as the other vocabulary has pieces.
    of_first = Window.partitionBy(F.shiftright("pair", PAIR_BITS))
    usual = totals.withColumn("best", F.col("count") == F.max("count").over(of_first))
    answers = counted.select("chunk", "pair").join(usual, "pair")
    columns = [c for c in aligned.columns if c not in ("pairs", "times", "chunk")]

    def weigh(left: pa.Table, right: pa.Table) -> pa.Table:
        """The documents of a chunk with the totals of their links."""
        known = right["pair"].to_numpy()
        order = np.argsort(known)
        known, count, best = known[order], right["count"].to_numpy()[order], right["best"].to_numpy()[order]
        pairs, times = left["pairs"].combine_chunks(), left["times"].combine_chunks()
        at = np.searchsorted(known, pairs.flatten().to_numpy())
        repeats = times.flatten().to_numpy()
        sums = np.zeros((2, len(at) + 1), np.int64)
        if len(at):
            np.cumsum([repeats * best[at], repeats * count[at]], axis=1, out=sums[:, 1:])
        ends = np.cumsum([0, *pairs.value_lengths().to_pylist()])
        n_best, count_sum = sums[:, ends[1:]] - sums[:, ends[:-1]]
        return left.select(columns).append_column("n_best", pa.array(n_best)).append_column("count_sum", pa.array(count_sum))

    weighed = aligned.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(weigh, f"key {kind}, {numbers}{shown}, n_best long, count_sum long")
    return weighed.select(
        F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", *["groups"] * with_groups
    )


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per chunk and pair; a chunk's rows follow each other, so one chunk is held at a time."""
    current, held = None, []

    def counted() -> pa.RecordBatch:
        pairs, docs = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(pairs), current)), pa.array(pairs), pa.array(docs)], names=["chunk", "pair", "docs"]
        )

    for batch in batches:
        chunks = batch.column(0).to_numpy()
        starts = [0, *(np.flatnonzero(np.diff(chunks)) + 1).tolist(), len(chunks)]
        for start, end in zip(starts, starts[1:]):
            if start == end:
                continue
            if held and chunks[start] != current:
                yield counted()
                held = []
            current = int(chunks[start])
            held.append(batch.column(1).slice(start, end - start).flatten().to_numpy())
    if held:
        yield counted()


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The piece model in ``tokenizer_dir``, or in TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's alignment between the byte-level and the piece tokenizer."""
    return align(read_table(spark, root, "documents"), read_definition(tokenizer_dir), read_model(tokenizer_dir))
