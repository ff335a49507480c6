"""Jobs over the typed points table: profiles, projections, positions, seeded splits.

``points`` is the working input of every fit and score.  These jobs are
single aggregations or projections; positions use the bucketed ordinal so
that a data set holding a large share of the points is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.functions.hashing import md5_u32, md5_unit, poisson1_quantile
from layercake.functions.vectors import has_nan, has_negative
from layercake.operators.ordinal import with_dense_ordinal
from layercake.operators.reshape import first_rows
from layercake.sources.tables import Tables


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Points per data set, split and label, with each label's share of its split."""
    counts = Tables(spark, root).points.groupBy("dataset_id", "split", "label").agg(F.count(F.lit(1)).alias("rows"))
    per_split = Window.partitionBy("dataset_id", "split")
    return counts.select(
        "dataset_id", "split", "label", "rows", (F.col("rows") / F.sum("rows").over(per_split)).alias("share")
    )


LABEL_DISTRIBUTION_SQL = """
SELECT dataset_id, split, label, count(*)::BIGINT AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY dataset_id, split) AS share
FROM points GROUP BY dataset_id, split, label
"""


def validate_points(spark: SparkSession, root: str) -> DataFrame:
    """Per data set and split, counts of points that training must reject, by reason."""
    t = Tables(spark, root)
    sets = t.datasets.select("dataset_id", "num_classes", "num_features", "feature_kind")
    rows = t.points.join(sets, "dataset_id", "left")
    f = F.col("features")
    label_ok = (
        (F.col("label") == F.floor("label")) & (F.col("label") >= 0) & (F.col("label") <= F.col("num_classes") - 1)
    )
    return rows.groupBy("dataset_id", "split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.coalesce(label_ok, F.lit(False))).alias("bad_label"),
        F.count_if(f.isNull()).alias("null_features"),
        F.count_if(f.isNotNull() & (F.size(f) != F.col("num_features"))).alias("ragged"),
        F.count_if(f.isNotNull() & has_nan(f)).alias("nan_rows"),
        F.count_if((F.col("feature_kind") == "nonnegative") & f.isNotNull() & has_negative(f)).alias("negative_rows"),
    )


VALIDATE_POINTS_SQL = """
SELECT p.dataset_id, p.split, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE NOT coalesce(p.label = floor(p.label) AND p.label >= 0 AND p.label <= d.num_classes - 1, false))::BIGINT AS bad_label,
  count(*) FILTER (WHERE p.features IS NULL)::BIGINT AS null_features,
  count(*) FILTER (WHERE p.features IS NOT NULL AND len(p.features) <> d.num_features)::BIGINT AS ragged,
  count(*) FILTER (WHERE p.features IS NOT NULL AND len(list_filter(p.features, lambda v: isnan(v))) > 0)::BIGINT AS nan_rows,
  count(*) FILTER (WHERE d.feature_kind = 'nonnegative' AND p.features IS NOT NULL
                   AND len(list_filter(p.features, lambda v: v < 0 AND NOT isnan(v))) > 0)::BIGINT AS negative_rows
FROM points p LEFT JOIN datasets d USING (dataset_id) GROUP BY p.dataset_id, p.split
"""


def project_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label of every point keyed by row_id: the first column of a meta table."""
    return Tables(spark, root).points.select("row_id", "dataset_id", "split", "label")


PROJECT_LABELS_SQL = "SELECT row_id, dataset_id, split, label FROM points"


def project_features_long(spark: SparkSession, root: str) -> DataFrame:
    """Every feature value of every point as its own row (position is 0-based)."""
    pts = Tables(spark, root).points.select("row_id", "dataset_id", "features")
    return pts.select("row_id", "dataset_id", F.posexplode("features").alias("position", "value")).select(
        "row_id", "dataset_id", F.col("position").cast("int"), "value"
    )


PROJECT_FEATURES_LONG_SQL = """
SELECT row_id, dataset_id, (generate_subscripts(features, 1) - 1)::INTEGER AS position, unnest(features) AS value
FROM points WHERE features IS NOT NULL
"""


def with_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Gapless 0-based position of each point within its data set, in row_id order."""
    pts = Tables(spark, root).points.select("row_id", "dataset_id")
    return with_dense_ordinal(pts, ["dataset_id"], ["row_id"]).select("row_id", "dataset_id", "ordinal")


WITH_ORDINAL_SQL = """
SELECT row_id, dataset_id, (row_number() OVER (PARTITION BY dataset_id ORDER BY row_id) - 1)::BIGINT AS ordinal
FROM points
"""


def take_first(spark: SparkSession, root: str, dataset_id: int = 1003, n: int = 100) -> DataFrame:
    """The first ``n`` points of one data set in row_id order."""
    pts = Tables(spark, root).points.filter(F.col("dataset_id") == F.lit(dataset_id))
    return first_rows(pts.select("row_id", "label", "features"), "row_id", n)


TAKE_FIRST_SQL = "SELECT row_id, label, features FROM points WHERE dataset_id = 1003 ORDER BY row_id LIMIT 100"


def hash_split(spark: SparkSession, root: str, seed: int = 42, weights: tuple[float, float] = (0.6, 0.4)) -> DataFrame:
    """Two disjoint parts from an MD5 draw of (seed, row_id): the same for any partitioning."""
    first = weights[0] / (weights[0] + weights[1])
    u = md5_u32(F.lit(str(seed)), F.col("row_id")).cast("double") / F.lit(4294967296.0)
    return Tables(spark, root).points.select(
        "row_id", "dataset_id", F.when(u < F.lit(first), F.lit(0)).otherwise(F.lit(1)).alias("part")
    )


HASH_SPLIT_SQL = """
SELECT row_id, dataset_id,
       CASE WHEN ('0x' || substr(md5('42:' || row_id), 1, 8))::BIGINT / 4294967296.0 < 0.6 THEN 0 ELSE 1 END AS part
FROM points
"""


def bootstrap_weights(spark: SparkSession, root: str, seed: int = 42, replicas: int = 10) -> DataFrame:
    """Poisson(1) weight per replica and training point, drawn from a seeded MD5 hash."""
    train = Tables(spark, root).points.filter(F.col("split") == "train").select("row_id")
    draws = train.select(F.explode(F.sequence(F.lit(0), F.lit(replicas - 1))).alias("replica"), "row_id")
    u = md5_unit(F.lit(str(seed)), F.col("replica"), F.col("row_id"))
    return draws.select(F.col("replica").cast("int"), "row_id", poisson1_quantile(u).alias("weight"))


def conflicting_duplicate_points(spark: SparkSession, root: str) -> DataFrame:
    """Groups of identical feature rows within a data set, with their labels and a conflict flag.

    Grouping keys are normalised by Spark (NaN equals NaN), and the per-group
    state is a count plus the set of labels, so a very large group of copies
    is combined inside each task before the shuffle.
    """
    pts = Tables(spark, root).points.filter(F.col("features").isNotNull())
    groups = pts.groupBy("dataset_id", "features").agg(
        F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_set("label")).alias("labels")
    )
    return groups.filter(F.col("copies") >= 2).select(
        "dataset_id", "features", "copies", "labels", (F.size("labels") > 1).alias("conflict")
    )


CONFLICTING_DUPLICATE_POINTS_SQL = """
SELECT dataset_id, features, count(*)::BIGINT AS copies, list_sort(list_distinct(list(label))) AS labels,
       count(DISTINCT label) > 1 AS conflict
FROM points WHERE features IS NOT NULL GROUP BY dataset_id, features HAVING count(*) >= 2
"""


def approx_distinct_feature_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact row count and an approximate (about 1% error) count of distinct feature rows per data set."""
    pts = Tables(spark, root).points.filter(F.col("features").isNotNull())
    return pts.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.xxhash64("features"), rsd=0.01).alias("distinct_rows"),
    )
