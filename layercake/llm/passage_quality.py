"""Quality scores of whole documents, from passages weighed by gated attention.

A document is a bag of passages, and only the bag has a label. Every passage of a text, however long, is
encoded from the shapes of its words and how much it repeats itself. The model learns from the documents'
labels which passages tell most about a document: attention weights them, and the weighted sum of their
encodings is what gets scored. One page of junk in a long clean text can so decide the score.

The model is small and is fitted on a bounded sample of labelled documents; scoring is spread over all tasks.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.shared import cut
from layercake.llm.words import MEMO_LIMIT, window_hashes, word_hashes
from layercake.sources.tables import read_table

TRAINING_ROWS = 10_000  # labelled documents that are learned from, about
TRAINING_PASSAGES = 300_000  # and their passages, about
PARTS, HELD_OUT = 4, 2
PASSAGE_WORDS = 64
SHAPES = 64
WINDOW = 5
MEASURES = ("letters", "capitals", "digits", "signs", "word_length", "repeated_word", "repeated_window", "different_words", "log_words")
WIDTH = SHAPES + len(MEASURES)
HIDDEN, GATE = 16, 8

#: Classes of bytes: capitals, small letters (with all bytes beyond ASCII), digits; signs stand for themselves.
CLASSES = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b for b in range(256)
)
RUN = re.compile(rb"([Aa0])\1+|(.)\2{2,}", re.DOTALL)


class WordTraits(dict):
    """Traits of words seen by this worker, packed in one number: shape, then letters, capitals, digits and length."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_LIMIT:
            self.clear()
        classes = word.translate(CLASSES)
        capitals, digits = classes.count(b"A"), classes.count(b"0")
        shape = RUN.sub(lambda m: m[1] or m[2] * 2, classes[:64])
        value = xxhash.xxh32_intdigest(shape) % SHAPES
        for k, number in enumerate((capitals + classes.count(b"a"), capitals, digits, len(word))):
            value |= min(number, 1023) << (8 + 10 * k)
        if len(word) <= 64:
            self[word] = value
        return value


_traits = WordTraits()


def encode(text: str | None) -> np.ndarray:
    """One row of numbers per passage of the whole text; a text without words is one row of zeros."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    n = len(words)
    if not n:
        return np.zeros((1, WIDTH), np.float32)
    passages = -(-n // PASSAGE_WORDS)
    at = np.arange(n) * passages // n  # passages of equal sizes
    size = np.bincount(at, minlength=passages)
    traits = np.fromiter(map(_traits.__getitem__, words), np.int64, n)
    hashes = word_hashes(words)
    out = np.empty((passages, WIDTH), np.float32)
    shapes = np.bincount(at * SHAPES + (traits & 63), minlength=passages * SHAPES).reshape(passages, SHAPES)
    out[:, :SHAPES] = np.sqrt(shapes / size[:, None])
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    letters, capitals, digits, length = (np.add.reduceat(traits >> (8 + 10 * k) & 1023, starts) for k in range(4))
    again = np.bincount(at[1:][hashes[1:] == hashes[:-1]], minlength=passages)
    windows = window_hashes(hashes, WINDOW)
    _, group, times = np.unique(windows, return_inverse=True, return_counts=True)
    repeated = np.bincount(at[: len(windows)][times[group] > 1], minlength=passages)
    _, first = np.unique(hashes ^ at.astype(np.uint64), return_index=True)
    different = np.bincount(at[first], minlength=passages)
    out[:, SHAPES:] = np.stack(
        [
            letters / length, capitals / np.maximum(letters, 1), digits / length, (length - letters - digits) / length,
            length / size / 10, again / size, repeated / size, different / size, np.full(passages, math.log(n) / 10),
        ], axis=1,
    )
    return out


@dataclass
class PassageModel:
    """Scales of the encoding, and the weights of the passage layer, the attention and the score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    constant: float | None = None  # the score of every text, where there was nothing to learn from

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All layers for bags of passages; ``starts`` says where each bag begins."""
        w = self.weights
        sizes = np.diff(starts, append=len(passages))
        bag = np.repeat(np.arange(len(starts)), sizes)
        x = (passages - self.mean) / self.scale
        hidden = np.tanh(x @ w["hidden"] + w["hidden_bias"])
        tone, gate = np.tanh(hidden @ w["tone"]), 1 / (1 + np.exp(-(hidden @ w["gate"])))
        told = (tone * gate) @ w["attention"]
        told = np.exp(told - np.maximum.reduceat(told, starts)[bag])
        attention = told / np.add.reduceat(told, starts)[bag]
        whole = np.add.reduceat(attention[:, None] * hidden, starts)
        score = 1 / (1 + np.exp(-np.clip(whole @ w["score"] + w["score_bias"], -50, 50)))
        return {"x": x, "bag": bag, "hidden": hidden, "tone": tone, "gate": gate, "attention": attention, "whole": whole, "score": score}

    def gradients(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss over the bags."""
        w, f = self.weights, self.forward(passages, starts)
        error = (f["score"] - labels) / len(labels)
        pull = (error[:, None] * w["score"])[f["bag"]]
        share = (f["hidden"] * pull).sum(1)
        told = f["attention"] * (share - np.add.reduceat(f["attention"] * share, starts)[f["bag"]])
        both = told[:, None] * w["attention"]
        tone = both * f["gate"] * (1 - f["tone"] ** 2)
        gate = both * f["tone"] * f["gate"] * (1 - f["gate"])
        hidden = (f["attention"][:, None] * pull + tone @ w["tone"].T + gate @ w["gate"].T) * (1 - f["hidden"] ** 2)
        return {
            "hidden": f["x"].T @ hidden, "hidden_bias": hidden.sum(0), "tone": f["hidden"].T @ tone, "gate": f["hidden"].T @ gate,
            "attention": (f["tone"] * f["gate"]).T @ told, "score": f["whole"].T @ error, "score_bias": error.sum(keepdims=True),
        }

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if self.constant is not None:
            return np.full(len(texts), self.constant)
        bags = [encode(text) for text in texts]
        starts = np.cumsum([0, *map(len, bags)])[:-1]
        return self.forward(np.concatenate(bags), starts)["score"]


def fit(bags: list[np.ndarray], labels: np.ndarray, steps: int = 1200, batch: int = 96, rate: float = 0.01, decay: float = 1e-4) -> PassageModel:
    """Learn by Adam on batches of bags, with a falling rate; the same input gives the same model."""
    draw = np.random.default_rng(0)
    passages = np.concatenate(bags)
    weights = {
        "hidden": draw.normal(0, WIDTH**-0.5, (WIDTH, HIDDEN)), "hidden_bias": np.zeros(HIDDEN),
        "tone": draw.normal(0, HIDDEN**-0.5, (HIDDEN, GATE)), "gate": draw.normal(0, HIDDEN**-0.5, (HIDDEN, GATE)),
        "attention": draw.normal(0, GATE**-0.5, GATE), "score": draw.normal(0, HIDDEN**-0.5, HIDDEN), "score_bias": np.zeros(1),
    }
    model = PassageModel(passages.mean(0), passages.std(0) + 0.02, weights)
    first = {name: np.zeros_like(w) for name, w in weights.items()}
    second = {name: np.zeros_like(w) for name, w in weights.items()}
    for step in range(1, steps + 1):
        chosen = draw.integers(0, len(bags), batch)
        starts = np.cumsum([0, *(len(bags[k]) for k in chosen)])[:-1]
        slopes = model.gradients(np.concatenate([bags[k] for k in chosen]), starts, labels[chosen])
        for name, slope in slopes.items():
            slope = slope + decay * weights[name]
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.999 * second[name] + 0.001 * slope**2
            move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8)
            weights[name] -= rate * (1 - step / (steps + 1)) * move
    return model


def part_of(key: str) -> Column:
    """The part, of four, that a row falls in by its id."""
    return F.pmod(F.crc32(F.col(f"`{key}`").cast("string").cast("binary")), F.lit(PARTS))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          rows: int = TRAINING_ROWS, passages: int = TRAINING_PASSAGES) -> PassageModel:
    """Learn from about ``rows`` labelled documents with about ``passages`` passages, chosen by a hash; none is held out.

    Rows with a null key or label are left out. A document with a tenth of all these passages teaches
    nothing, but is scored like any other. If only one label is there to learn from, every score is it.
    """
    usable = labels.select(F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("label"))
    usable = usable.where(F.col("key").isNotNull() & F.col("label").isin(0, 1) & (part_of("key") != HELD_OUT))
    place = F.pmod(F.xxhash64("key"), F.lit(1 << 20))
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(place < math.ceil(share * (1 << 20)))
    texts = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text"))

    def encoded(texts: pa.Array) -> pa.Array:
        return pa.array([encode(t.as_py()).tobytes() for t in texts], pa.binary())

    encoded.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    bags = texts.join(F.broadcast(chosen), "key").select("key", "label", F.arrow_udf(encoded, "binary")("text").alias("bag"))  # a bounded sample
    width = WIDTH * np.dtype(np.float32).itemsize
    bags = cut(bags).where(F.octet_length("bag") <= passages // 10 * width)
    found = (bags.agg(F.sum(F.octet_length("bag"))).first()[0] or 0) / width
    share *= min(1.0, passages / max(1.0, found))
    sample = bags.where(place < math.ceil(share * (1 << 20))).orderBy("key", "bag", "label").select("label", "bag").collect()
    y = np.array([row.label for row in sample], np.float64)
    if len(set(y)) < 2:
        return PassageModel(np.zeros(0), np.zeros(0), {}, constant=float(y[0]) if len(y) else 0.5)
    return fit([np.frombuffer(row.bag, np.float32).reshape(-1, WIDTH) for row in sample], y)


def score(docs: DataFrame, model: PassageModel, text: str = "text", into: str = "score") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is good, in ``into`` (replaced if there).

    Null and empty texts are scored as one passage without words. All rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # about 2,000 weights

    def scored(texts: pa.Array) -> pa.Array:
        found = [shared.value.scores(texts.slice(k, 256).to_pylist()) for k in range(0, len(texts), 256)]
        return pa.array(np.concatenate([np.zeros(0), *found]))

    scored.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.withColumn(into, F.arrow_udf(scored, "double")(F.col(f"`{text}`").cast("string")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that aren't held out; 0.7 and more is good."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score(docs, train(docs, read_table(spark, root, "labels"))).select("doc_id", (part_of("doc_id") == HELD_OUT).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
