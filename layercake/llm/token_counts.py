"""Token counts under a unigram vocabulary, without building the tokens.

A unigram tokenizer cuts a text into the vocabulary pieces with the best total score. To count them, an
Aho-Corasick automaton lists every piece that ends at each character, and a forward pass keeps two
numbers per position: the best score so far and how many pieces it took. No back pointers, no strings.

Ties go to the longer last piece, as in the tokenizers whose counts these are. A character that no piece
covers alone costs the lowest score less ten, and becomes its UTF-8 bytes, or one unknown piece per run
of such characters if the vocabulary has no byte pieces.
"""

from __future__ import annotations

import math
import os
import re
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.sources.tables import read_table

SPACE = "▁"  # stands for a space in the pieces
UNKNOWN_PENALTY = 10.0
MEMO_LIMIT = 400_000
SEGMENT = re.compile(f"{SPACE}+[^{SPACE}]*")


@dataclass
class Vocabulary:
    """Pieces with their scores, and whether unknown characters fall back to bytes."""

    scores: dict[str, float]
    byte_fallback: bool = True
    _automaton: object = field(default=None, repr=False)
    _memo: dict = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        # Scores are kept to 2**-20, so that sums of them are exact and never depend on their order.
        self.scores = {piece: round(score * 2**20) / 2**20 for piece, score in self.scores.items()}
        self.splits = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.scores)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None, "_memo": {}}

    def count(self, text: str) -> int:
        """Tokens of a text. A space is put before it, as the tokenizers do; an empty text has none."""
        if not text:
            return 0
        marked = SPACE + text.replace(" ", SPACE)
        if not self.splits:
            return self.best_path(marked)
        # No piece runs on into the next word, so words are independent and common ones are looked up.
        memo, total = self._memo, 0
        for segment in SEGMENT.findall(marked):
            pieces = memo.get(segment)
            if pieces is None:
                pieces = self.best_path(segment)
                if len(memo) >= MEMO_LIMIT:
                    memo.clear()
                if len(segment) <= 64:
                    memo[segment] = pieces
            total += pieces
        return total

    def best_path(self, text: str) -> int:
        """Pieces on the best path through ``text``."""
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for piece, score in self.scores.items():
                self._automaton.add_word(piece, (len(piece), score))
            self._automaton.make_automaton()
            self._unknown = min(self.scores.values()) - UNKNOWN_PENALTY
        n = len(text)
        best, pieces, unknown_end = [0.0] + [-math.inf] * n, [0] * (n + 1), [False] * (n + 1)
        done = 0

        def unknown_until(end: int) -> None:
            nonlocal done
            while done < end:  # characters at which no piece ends are reached by the unknown step alone
                done += 1
                single(done)

        def single(end: int) -> None:
            if text[end - 1] not in self.scores and best[end - 1] + self._unknown > best[end]:
                best[end] = best[end - 1] + self._unknown
                added = len(text[end - 1].encode("utf-8", "surrogatepass")) if self.byte_fallback else not unknown_end[end - 1]
                pieces[end], unknown_end[end] = pieces[end - 1] + added, True

        last = 0
        for at, (length, score) in self._automaton.iter(text):  # by end; longest first
            end = at + 1
            if end != last:
                if last:
                    single(last)
                    done = last
                unknown_until(end - 1)
                last = end
            if best[end - length] + score > best[end]:
                best[end], pieces[end] = best[end - length] + score, pieces[end - length] + 1
        if last:
            single(last)
            done = last
        unknown_until(n)
        return pieces[n]


def load_vocabulary(path: str) -> Vocabulary:
    """The pieces of a sentencepiece model file.

    A unigram model brings its scores. A merge-based model has only the order in which its pieces were
    made, most frequent first; its pieces get the log probabilities of Zipf's law over that order.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
    if all(score == int(score) for score in scores.values()):  # ranks, not log probabilities
        harmonic = math.log(len(plain)) + 0.5772
        scores = {piece: -math.log(rank + 2) - math.log(harmonic) for rank, piece in enumerate(scores)}
    return Vocabulary(scores, byte_fallback=any(model.is_byte(i) for i in ids))


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """``docs`` with the token count of each whole text in ``into`` (replaced if it exists).

    Null and empty texts have zero tokens. Rows are independent: repeated ones get equal counts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one vocabulary, a few MB

    def counts(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.count(t.as_py() or "") for t in texts], pa.int64())

    counts.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn(into, F.arrow_udf(counts, "long")(F.col(f"`{text}`").cast("string")))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens and characters of every document, as needed to plan a training mix."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = load_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary).select(
        "doc_id", "n_tokens", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("text_chars")
    )
