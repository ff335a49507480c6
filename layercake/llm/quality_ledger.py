"""Quality rules as a ledger: measure each text once, keep one failure bit per rule, decide later.

Every rule is evaluated exactly once per document. The ledger stores what was measured and a bit mask
of the rules that failed. A policy is a named, versioned mask: a document is rejected when it fails any
rule of the policy. So a new policy, or the question "what would change without this rule?", costs a
bitwise AND over a column of integers and never another look at the texts.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.llm.shared import free_name
from layercake.llm.words import window_hashes, word_hashes
from layercake.sources.tables import read_table

WINDOW = 8
SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LOWER = bytes(range(ord("a"), ord("z") + 1))

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echoes", "n_lines", "n_upper", "n_letters",
    "n_marks",
)


def measure(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, in the order of MEASURES; a null text counts as empty."""
    if not text:
        return (0,) * len(MEASURES)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    hashes = word_hashes(words)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    upper = len(raw) - len(raw.translate(None, UPPER))
    return (
        len(words),
        len(text) - sum(map(text.count, WHITE_SPACE)),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(hashes),
        int((hashes[1:] == hashes[:-1]).sum()),
        len(lines),
        upper,
        upper + len(raw) - len(raw.translate(None, LOWER)),
        raw.count(b"!") + raw.count(b"?"),
    )


def _repeated_words(hashes: np.ndarray) -> int:
    """Words that lie in a window of WINDOW words which the text has twice or more."""
    if len(hashes) <= WINDOW:
        return 0
    windows = window_hashes(hashes, WINDOW)
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(len(windows), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(hashes) + 1, np.int64)
    edges[:-WINDOW] += twice
    edges[WINDOW:] -= twice
    return int((np.cumsum(edges) > 0).sum())


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def _measured(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T], names=list(MEASURES))


@dataclass(frozen=True)
class Rule:
    """A document fails the rule when ``fails`` is true of its measurements. ``bit`` never changes its meaning."""

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "duplicate_lines", "2 * n_dup_lines > n_lines"),
    Rule(4, "word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    Rule(5, "shouting", "2 * n_upper > n_letters and n_letters > 0"),
    Rule(6, "exclamations", "5 * n_marks > n_words"),
    Rule(7, "echoes", "10 * n_echoes > 3 * n_words"),
)
#: Masks by policy and version. A published version stays as it is; a change gets a new one.
POLICIES = {
    "base": 0b00000011,
    "web-1": 0b11111111,
}


def ledger(docs: DataFrame, text: str = "text", into: str = "ledger", rules: Iterable[Rule] = RULES) -> DataFrame:
    """``docs`` with a struct column ``into``: the measurements, and ``failed``, a bit per failed rule.

    Every row and column of ``docs`` stays, repeated rows too. A column that is already called ``into``
    is replaced. A null text is measured as an empty one. No rows in, no rows out.
    """
    found = free_name(docs, "measured")
    bits = (
        F.when(F.expr(_of(found, rule.fails)), F.lit(1 << rule.bit)).otherwise(F.lit(0)).cast("long") for rule in rules
    )
    failed = reduce(lambda a, b: a.bitwiseOR(b), bits, F.lit(0).cast("long"))
    measured = docs.withColumn(found, _measured.asNondeterministic()(F.col(f"`{text}`").cast("string")))
    fields = [F.col(f"`{found}`.{name}").alias(name) for name in MEASURES]
    return measured.withColumn(into, F.struct(*fields, failed.alias("failed"))).drop(found)


def _of(struct: str, condition: str) -> str:
    """``condition`` with its measurements read from ``struct``."""
    return " ".join(f"`{struct}`.{word}" if word in MEASURES else word for word in condition.split(" "))


def passes(policy: str, mask: str | Column = "ledger.failed") -> Column:
    """Whether a ledger row fails no rule of the policy."""
    column = F.col(mask) if isinstance(mask, str) else mask
    return column.bitwiseAND(F.lit(POLICIES[policy])) == 0


def ablation(ledgers: DataFrame, policy: str, into: str = "ledger", rules: Iterable[Rule] = RULES) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    Documents are first counted per mask, of which there are few; the rest is bit arithmetic on these.
    """
    masks = ledgers.groupBy(F.col(f"{into}.failed").bitwiseAND(F.lit(POLICIES[policy])).alias("failed")).count()
    bits = [F.struct(F.lit(r.name).alias("rule"), F.lit(1 << r.bit).cast("long").alias("bit"))
            for r in rules if POLICIES[policy] >> r.bit & 1]
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (
        masks.withColumn("r", F.explode(F.array(*bits)))
        .groupBy("r.rule")
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this_rule"),
        )
    )


def document_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of every document, with the verdicts of the base policy and of the web policy."""
    rows = ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id",
        *[f"ledger.{name}" for name in MEASURES[:5]],
        (~passes("base")).alias("base_failed"),
        passes("web-1").alias("kept"),
        F.col("ledger.failed").alias("failed_rules"),
    )
