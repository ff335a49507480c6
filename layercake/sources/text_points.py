"""Raw point text: parsing dense and sparse lines, quarantining bad ones, writing text back.

A landed line is ``label f1 f2 ...`` (dense) or ``label i:v i:v ...`` (sparse,
indices from 1).  Parsing is built-in string and array expressions -- a
regular expression per token, ``try_cast`` to double -- so it runs in the
scan's generated code.  A line that breaks a rule is kept apart with a
reason instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, e.g. 1, -0.5, 3., .25, 3.0e-05.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A positive integer index, then ':' and a decimal value.
SPARSE_TOKEN_PATTERN = r"^[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def cleaned(line: Column) -> Column:
    """The line without a trailing CR and without white space at either end."""
    return F.regexp_replace(line, r"^\s+|\s+$", "")


def tokens(text: Column) -> Column:
    return F.split(text, r"[ \t]+")


def number(token: Column) -> Column:
    """The token as a double, NaN and infinities included; anything else fails the job."""
    known = token.rlike(DECIMAL_PATTERN) | token.rlike(r"^(NaN|[+-]?Infinity)$")
    error = F.raise_error(F.concat(F.lit("not a number in a point file: '"), token, F.lit("'"))).cast("double")
    return F.when(known, token.try_cast("double")).otherwise(error)


def split_of(path: Column) -> Column:
    """'train' or 'test' from the file name suffix; null for anything else."""
    return F.when(path.endswith(".train"), F.lit("train")).when(path.endswith(".test"), F.lit("test"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id (redelivered rows are identical copies)."""
    return lines.dropDuplicates(["line_id"])


def parse_dense(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Parse every distinct non-blank line; ``reason`` is null for a good line.

    Output columns: line_id, dataset_id, file_path, line_no, split, label,
    features, reason.
    """
    sets = datasets.select("dataset_id", "num_features")
    base = distinct_lines(lines).join(sets, "dataset_id", "left").withColumn("_text", cleaned(F.col("line")))
    base = base.filter(F.col("_text") != "").withColumn("_tok", tokens(F.col("_text")))
    numeric = F.forall("_tok", lambda t: t.rlike(DECIMAL_PATTERN))
    values = F.transform("_tok", lambda t: t.try_cast("double"))
    reason = (
        F.when(F.col("num_features").isNull(), F.lit("unknown_dataset"))
        .when(split_of(F.col("file_path")).isNull(), F.lit("unknown_split"))
        .when(~numeric, F.lit("bad_token"))
        .when(F.size("_tok") - 1 != F.col("num_features"), F.lit("wrong_width"))
    )
    return base.select(
        "line_id",
        "dataset_id",
        "file_path",
        "line_no",
        split_of(F.col("file_path")).alias("split"),
        F.when(reason.isNull(), values[0]).alias("label"),
        F.when(reason.isNull(), F.slice(values, 2, F.size(values))).alias("features"),
        reason.alias("reason"),
        "line",
    )


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once per row even if ``use`` needs it for every array element.

    The optimizer puts a column's definition wherever the column is used, also into functions over elements.
    """
    return F.transform(F.array(value), use)[0]


def parse_sparse_pairs(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Parse sparse ``label index:value`` lines and keep them sparse, whatever the width.

    Indices must be integers from 1 to the width and strictly ascending.  ``indices`` counts from 0, and
    ``values`` are the listed ones; other features are 0.  ``reason`` is null for a good line.
    """
    sets = datasets.select("dataset_id", "num_features")
    base = distinct_lines(lines).join(sets, "dataset_id", "left").withColumn("_text", cleaned(F.col("line")))

    def parsed(tok: Column) -> Column:
        pairs = F.slice(tok, 2, F.size(tok))
        return once(
            F.transform(pairs, lambda p: F.split(p, ":")[0].try_cast("int")),
            lambda idx: once(broken_rule(tok, pairs, idx), lambda reason: F.struct(
                reason.alias("reason"),
                F.when(reason.isNull(), tok[0].try_cast("double")).alias("label"),
                F.when(reason.isNull(), F.transform(idx, lambda i: i - 1)).alias("indices"),
                F.when(reason.isNull(), F.transform(pairs, lambda p: F.split(p, ":")[1].try_cast("double"))).alias("values"),
            )),
        )

    return base.filter(F.col("_text") != "").withColumn("_parsed", once(tokens(F.col("_text")), parsed)).select(
        "line_id",
        "dataset_id",
        "file_path",
        "line_no",
        split_of(F.col("file_path")).alias("split"),
        "num_features",
        "_parsed.label",
        "_parsed.indices",
        "_parsed.values",
        "_parsed.reason",
        "line",
    )


def broken_rule(tok: Column, pairs: Column, idx: Column) -> Column:
    """The first rule that a sparse line breaks, or null."""
    in_range = F.forall(idx, lambda i: i.isNotNull() & (i >= 1) & (i <= F.col("num_features")))
    return (
        F.when(F.col("num_features").isNull(), F.lit("unknown_dataset"))
        .when(split_of(F.col("file_path")).isNull(), F.lit("unknown_split"))
        .when(~tok[0].rlike(DECIMAL_PATTERN), F.lit("bad_label"))
        .when(~F.forall(pairs, lambda p: p.rlike(SPARSE_TOKEN_PATTERN)), F.lit("bad_token"))
        .when(~in_range, F.lit("index_out_of_range"))
        .when(~ascending(idx), F.lit("index_not_ascending"))
    )


def ascending(indices: Column) -> Column:
    """Whether each index is greater than the one before it."""

    def rising(own: Column) -> Column:
        later = F.sequence(F.lit(1), F.greatest(F.size(own) - 1, F.lit(1)))
        return F.forall(later, lambda k: (F.size(own) < 2) | (F.get(own, k) > F.get(own, k - 1)))

    return once(indices, rising)


def parse_sparse(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """The lines of :func:`parse_sparse_pairs` with dense ``features`` of the declared width."""

    def dense(row: Column) -> Column:
        at, values = row["at"], row["values"]  # ``at`` ends with the width, so the last run of zeros fills it up
        skipped = F.transform(at, lambda i, k: F.array_repeat(F.lit(0.0), i - F.when(k > 0, F.get(at, k - 1) + 1).otherwise(F.lit(0))))
        return F.flatten(F.transform(skipped, lambda zeros, k: F.concat(zeros, F.slice(values, k + 1, F.lit(1)))))

    listed = F.struct(F.concat("indices", F.array("num_features")).alias("at"), "values")
    return parse_sparse_pairs(lines, datasets).select(
        "line_id", "dataset_id", "file_path", "line_no", "split", "label",
        F.when(F.col("reason").isNull(), once(listed, dense)).alias("features"), "reason", "line",
    )


def format_double(c: Column) -> Column:
    """Text of a double that parses back to exactly the same value (Java's shortest round-trip form)."""
    return c.cast("string")


def dense_line(label: Column, features: Column) -> Column:
    """``label f1 f2 ...`` with single spaces and no trailing space."""
    return F.array_join(F.concat(F.array(format_double(label)), F.transform(features, format_double)), " ")


def sparse_line(label: Column, features: Column) -> Column:
    """``label i:v ...`` with indices from 1; features that are 0 are left out."""
    listed = F.filter(F.transform(features, lambda v, i: F.struct(i.alias("i"), v.alias("v"))), lambda p: p["v"] != 0)
    pairs = F.transform(listed, lambda p: F.concat((p["i"] + 1).cast("string"), F.lit(":"), format_double(p["v"])))
    return F.array_join(F.concat(F.array(format_double(label)), pairs), " ")


def index(token: Column) -> Column:
    """The feature position, from 0, that an index from 1 names; anything else fails the job."""
    error = F.raise_error(F.concat(F.lit("not an index from 1 in a point file: '"), token, F.lit("'"))).cast("int")
    return F.when(token.rlike("^[0-9]+$") & (token.try_cast("int") >= 1), token.try_cast("int") - 1).otherwise(error)
