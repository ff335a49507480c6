"""Jobs over landed raw text: parse to points, quarantine, profile, hold out, export.

Each parse job writes its good rows and its quarantine to a fresh folder
below the session's work folder (``spark.checkpoint.dir``) and returns the
written table, so later steps read the materialised points rather than
re-parsing text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions.vectors import has_nan
from layercake.operators.ordinal import with_dense_ordinal
from layercake.session import job_dir
from layercake.sources import stores
from layercake.sources import text_points as tp
from layercake.sources.tables import Tables

DENSE_COLUMNS = ["line_id", "dataset_id", "file_path", "line_no", "split", "label", "features"]
SPARSE_COLUMNS = ["line_id", "dataset_id", "line_no", "split", "label", "features"]


def _write_parsed(spark: SparkSession, parsed: DataFrame, out_dir: str, columns: list[str]) -> DataFrame:
    parsed = stores.saved(spark, parsed, "parsed_lines")  # lines are parsed once for both tables
    good = parsed.filter(F.col("reason").isNull()).select(*columns)
    bad = parsed.filter(F.col("reason").isNotNull()).select("line_id", "dataset_id", "file_path", "line_no", "reason", "line")
    good.write.partitionBy("dataset_id", "split").parquet(f"{out_dir}/points")
    bad.write.parquet(f"{out_dir}/quarantine")
    written = spark.read.parquet(f"{out_dir}/points")
    return written.select(
        *[F.col(c).cast("bigint").alias(c) if c == "dataset_id" else F.col(c) for c in columns]
    )


def parse_dense_lines(spark: SparkSession, lines: DataFrame, datasets: DataFrame, out_dir: str) -> DataFrame:
    """Parse dense lines, write points (by dataset_id and split) and quarantine below ``out_dir``."""
    return _write_parsed(spark, tp.parse_dense(lines, datasets), out_dir, DENSE_COLUMNS)


def read_dense_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed labelled points from raw dense lines; lines that do not parse go to a quarantine table."""
    t = Tables(spark, root)
    out = out_dir or stores.fresh_dir(spark, "read_dense_points")
    return parse_dense_lines(spark, t.point_lines, t.datasets, out)


READ_DENSE_POINTS_SQL = """
WITH d AS (SELECT DISTINCT ON (line_id) * FROM point_lines),
c AS (SELECT d.*, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS txt, s.num_features
      FROM d LEFT JOIN datasets s USING (dataset_id)),
t AS (SELECT *, regexp_split_to_array(txt, '[ \\t]+') AS tok FROM c WHERE txt <> ''),
ok AS (SELECT * FROM t
       WHERE num_features IS NOT NULL AND (file_path LIKE '%.train' OR file_path LIKE '%.test')
         AND len(list_filter(tok, lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0
         AND len(tok) - 1 = num_features)
SELECT line_id, dataset_id, file_path, line_no,
       CASE WHEN file_path LIKE '%.train' THEN 'train' ELSE 'test' END AS split,
       tok[1]::DOUBLE AS label, list_transform(tok[2:], lambda x: x::DOUBLE) AS features
FROM ok
"""


def read_libsvm_points(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Dense points of the declared width from raw sparse lines; malformed lines are quarantined."""
    t = Tables(spark, root)
    out = out_dir or stores.fresh_dir(spark, "read_libsvm_points")
    return _write_parsed(spark, tp.parse_sparse(t.libsvm_lines, t.datasets), out, SPARSE_COLUMNS)


def raw_line_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per raw dense file: rows, distinct lines, CR endings, blanks, bad tokens, wrong widths, repeats."""
    t = Tables(spark, root)
    raw = t.point_lines
    totals = raw.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"))
    lines = tp.distinct_lines(raw).join(t.datasets.select("dataset_id", "num_features"), "dataset_id", "left")
    lines = lines.withColumn("_text", tp.cleaned(F.col("line"))).withColumn("_tok", tp.tokens(F.col("_text")))
    blank = F.col("_text") == ""
    numeric = F.forall("_tok", lambda x: x.rlike(tp.DECIMAL_PATTERN))
    per_file = lines.groupBy("file_path").agg(
        F.first("dataset_id").alias("dataset_id"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("line").endswith("\r")).alias("crlf"),
        F.count_if(blank).alias("blank"),
        F.count_if(~blank & ~numeric).alias("bad_token"),
        F.count_if(~blank & numeric & (F.size("_tok") - 1 != F.col("num_features"))).alias("wrong_width"),
    )
    # Lines whose cleaned text already occurred at a smaller line number of the same file.
    per_text_line = lines.filter(~blank).groupBy("file_path", "_text", "line_no").agg(F.count(F.lit(1)).alias("c"))
    per_text = per_text_line.groupBy("file_path", "_text").agg(
        F.sum("c").alias("total"), F.min_by("c", "line_no").alias("first")
    )
    repeated = per_text.groupBy("file_path").agg(F.sum(F.col("total") - F.col("first")).alias("repeated_text"))
    report = totals.join(per_file, "file_path", "inner").join(repeated, "file_path", "left")
    return report.select(
        "file_path", "dataset_id", "rows", "lines", "crlf", "blank", "bad_token", "wrong_width",
        F.coalesce(F.col("repeated_text"), F.lit(0)).cast("bigint").alias("repeated_text"),
    )


RAW_LINE_QUALITY_REPORT_SQL = """
WITH tot AS (SELECT file_path, count(*)::BIGINT AS rows FROM point_lines GROUP BY file_path),
d AS (SELECT DISTINCT ON (line_id) * FROM point_lines),
c AS (SELECT d.*, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS txt, s.num_features
      FROM d LEFT JOIN datasets s USING (dataset_id)),
t AS (SELECT *, regexp_split_to_array(txt, '[ \\t]+') AS tok,
             len(list_filter(regexp_split_to_array(txt, '[ \\t]+'),
                 lambda x: NOT regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'))) = 0 AS numeric
      FROM c),
rep AS (SELECT file_path, count(*) FILTER (WHERE line_no > first_no) AS repeated_text
        FROM (SELECT file_path, line_no, min(line_no) OVER (PARTITION BY file_path, txt) AS first_no FROM t WHERE txt <> '')
        GROUP BY file_path)
SELECT t.file_path, any_value(t.dataset_id) AS dataset_id, any_value(tot.rows) AS rows, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE suffix(line, chr(13)))::BIGINT AS crlf,
       count(*) FILTER (WHERE txt = '')::BIGINT AS blank,
       count(*) FILTER (WHERE txt <> '' AND NOT numeric)::BIGINT AS bad_token,
       count(*) FILTER (WHERE txt <> '' AND numeric AND len(tok) - 1 <> num_features)::BIGINT AS wrong_width,
       coalesce(any_value(rep.repeated_text), 0)::BIGINT AS repeated_text
FROM t JOIN tot USING (file_path) LEFT JOIN rep USING (file_path)
GROUP BY t.file_path
"""


def ordered_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Mark the last tenth (rounded down) of each raw file's non-blank lines, by line order, as test rows."""
    lines = tp.distinct_lines(Tables(spark, root).point_lines)
    kept = lines.filter(tp.cleaned(F.col("line")) != "").select("line_id", "file_path", "line_no")
    ordered = with_dense_ordinal(kept, ["file_path"], ["line_no", "line_id"])
    sizes = kept.groupBy("file_path").agg(F.count(F.lit(1)).alias("_n"))
    joined = ordered.join(sizes, "file_path", "inner")
    return joined.select(
        "line_id", "file_path", "ordinal",
        (F.col("ordinal") >= F.col("_n") - F.floor(F.col("_n") / 10)).alias("is_test"),
    )


ORDERED_HOLDOUT_SQL = """
WITH d AS (SELECT DISTINCT ON (line_id) * FROM point_lines),
k AS (SELECT line_id, file_path, line_no FROM d WHERE regexp_replace(line, '^\\s+|\\s+$', '', 'g') <> ''),
o AS (SELECT *, (row_number() OVER (PARTITION BY file_path ORDER BY line_no, line_id) - 1)::BIGINT AS ordinal,
             count(*) OVER (PARTITION BY file_path) AS n FROM k)
SELECT line_id, file_path, ordinal, ordinal >= n - n // 10 AS is_test FROM o
"""


def export_dense_text(spark: SparkSession, points: DataFrame, out_root: str) -> DataFrame:
    """Write usable points as text, one folder per dataset_id and split, lines in row_id order.

    Each export is a new version below ``out_root``; ``_CURRENT`` then names
    it, which replaces the earlier export for readers without deleting it.
    Range partitioning on (dataset_id, split, row_id) makes part files follow
    row order inside every folder.
    """
    usable = points.filter(F.col("features").isNotNull() & ~has_nan("features"))
    lines = usable.select("row_id", "dataset_id", "split", tp.dense_line(F.col("label"), F.col("features")).alias("line"))
    stores.publish_version(spark, out_root, lambda path: write_lines(lines, "row_id", path))
    return lines


def write_lines(lines: DataFrame, order: str, path: str) -> None:
    """Text files of ``line`` per dataset_id and split, in this order within each."""
    ordered = lines.orderBy("dataset_id", "split", order).select("dataset_id", "split", "line")
    ordered.write.partitionBy("dataset_id", "split").text(path)


def export_folder(spark: SparkSession, root: str) -> str:
    """The folder below the work folder that holds the exports of one set of tables."""
    return job_dir(spark, "write_dense_points", hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12])


def write_dense_points(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Usable points of each data set and split as space-separated text lines, label first.

    Without ``out_root`` the export goes to a folder of the work folder that belongs to ``root``, so that a
    later run replaces it.
    """
    points = Tables(spark, root).points
    out = out_root or export_folder(spark, root)
    return export_dense_text(spark, points, out)


def placed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files by data set and split, as ``write_lines`` writes them, with their ``position``.

    A line's place follows from its file, its block of the file and its place in the block, so that no task
    needs a whole file or data set.
    """
    folder = stores.current_version(spark, path) or path
    text = spark.read.option("basePath", folder).option("lineSep", "\n").text(folder)
    file = F.col("_metadata.file_name")
    lines = text.select(
        F.col("dataset_id").cast("bigint").alias("dataset_id"),
        F.col("split").cast("string").alias("split"),
        F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("bigint").alias("part"),  # above 99,999 names don't sort
        file.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        tp.cleaned(F.col("value")).alias("text"),
    ).where(F.col("text") != "")
    blocks = ["dataset_id", "split", "part", "file", "block"]
    before = Window.partitionBy("dataset_id", "split").orderBy("part", "file", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(*blocks).agg(F.count(F.lit(1)).alias("n")).select(
        *[F.col(c).alias(f"_{c}") for c in blocks], F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    placed = lines.withColumn("place", F.row_number().over(Window.partitionBy(*blocks).orderBy("at")) - 1)
    same_block = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in blocks]
    return placed.join(starts, same_block, "inner").select(
        "dataset_id", "split", (F.col("start") + F.col("place")).cast("bigint").alias("position"), "text"
    )


def read_point_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed points from a folder of dense text files; a token that is no number is an error."""
    number = F.transform(tp.tokens(F.col("text")), tp.number)
    return placed_lines(spark, path).withColumn("numbers", number).select(
        "dataset_id", "split", "position",
        F.col("numbers")[0].alias("label"), F.slice("numbers", 2, F.size("numbers")).alias("features"),
    )


def read_sparse_files(spark: SparkSession, path: str) -> DataFrame:
    """Sparse points from a folder of ``label i:v ...`` or dense ``label v v ...`` lines.

    ``indices`` counts from 0 and ascends; ``values`` are never 0.  A token that is no number, an index below 1
    and indices out of order are errors.
    """
    lines = placed_lines(spark, path).withColumn("tokens", tp.tokens(F.col("text")))
    lines = lines.withColumn("rest", F.slice("tokens", 2, F.size("tokens")))
    listed = F.transform("rest", lambda t: F.struct(tp.index(F.split_part(t, F.lit(":"), F.lit(1))).alias("i"),
                                                    tp.number(F.split_part(t, F.lit(":"), F.lit(2))).alias("v")))
    dense = F.transform("rest", lambda t, i: F.struct(i.alias("i"), tp.number(t).alias("v")))
    pairs = F.when(F.contains("text", F.lit(":")), listed).otherwise(dense)
    rows = lines.withColumn("pairs", pairs).withColumn("all", F.col("pairs.i"))
    error = F.raise_error(F.concat(F.lit("indices that don't ascend in a point file: '"), "text", F.lit("'")))
    kept = F.when(tp.ascending(F.col("all")), F.filter("pairs", lambda p: p["v"] != 0)).otherwise(error.cast(rows.schema["pairs"].dataType))
    return rows.withColumn("pairs", kept).select(
        "dataset_id", "split", "position", tp.number(F.col("tokens")[0]).alias("label"),
        F.col("pairs.i").alias("indices"), F.col("pairs.v").alias("values"),
    )


def convert_to_sparse_files(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Sparse points read back from text files by path; without a path, from files written of the landed dense lines."""
    if path is None:
        path = stores.fresh_dir(spark, "sparse_files")
        points = read_dense_points(spark, root)
        lines = points.select("dataset_id", "split", "line_id", tp.sparse_line(F.col("label"), F.col("features")).alias("line"))
        write_lines(lines, "line_id", path)
    return read_sparse_files(spark, path)


CONVERT_TO_SPARSE_FILES_SQL = f"""
WITH points AS ({READ_DENSE_POINTS_SQL}),
listed AS (SELECT *, list_filter(range(len(features)), lambda i: features[i + 1] <> 0) AS places FROM points)
SELECT dataset_id, split, (row_number() OVER (PARTITION BY dataset_id, split ORDER BY line_id) - 1)::BIGINT AS position,
       label, places::INTEGER[] AS indices, list_transform(places, lambda i: features[i + 1]) AS values
FROM listed
"""


def reload_point_files(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Points read back from text files by path; without a path, from a new export of the stored points."""
    if path is None:
        path = stores.fresh_dir(spark, "exported_points")
        export_dense_text(spark, Tables(spark, root).points, path)
    return read_point_files(spark, path)


RELOAD_POINT_FILES_SQL = """
SELECT dataset_id, split, (row_number() OVER (PARTITION BY dataset_id, split ORDER BY row_id) - 1)::BIGINT AS position,
       label, features
FROM points WHERE features IS NOT NULL AND len(list_filter(features, lambda v: isnan(v))) = 0
"""
