"""Meta tables: base-model predictions as features of a second-level model.

The long form has one row per (point, model).  The wide form has one row per
point with an array holding one prediction per model, in model order.  Wide
rows are built by grouping on ``row_id``, whose group is bounded by the number
of models of one data set (a registry size, not a data size).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.functions.vectors import one_hot


def meta_long(chosen: DataFrame, points: DataFrame) -> DataFrame:
    """Chosen predictions joined to their points (unmatched rows dropped)."""
    picked = chosen.select("row_id", "model_id", "prediction")
    return picked.join(points.select("row_id", "dataset_id", "split", "label"), "row_id", "inner").select(
        "row_id", "model_id", "dataset_id", "split", "label", "prediction"
    )


def one_hot_long(long_rows: DataFrame, models: DataFrame) -> DataFrame:
    """Each prediction as K indicator values (all 0 when null or outside 0..K-1)."""
    return long_rows.join(models.select("model_id", "num_classes"), "model_id", "inner").select(
        "row_id", "model_id", one_hot("prediction", F.col("num_classes")).alias("one_hot")
    )


def majority_vote(long_rows: DataFrame) -> DataFrame:
    """Hard vote per point over non-null predictions; ties go to the smallest class."""
    votes = (
        long_rows.filter(F.col("prediction").isNotNull())
        .groupBy("row_id", "prediction")
        .agg(F.count(F.lit(1)).alias("n"), F.first("label").alias("label"))
    )
    best = votes.groupBy("row_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("prediction")).alias("neg"))).alias("_best"),
        F.sum("n").alias("voters"),
        F.first("label").alias("label"),
    )
    return best.select(
        "row_id",
        "label",
        (-F.col("_best.neg")).alias("vote"),
        F.col("voters").cast("bigint").alias("voters"),
        F.col("_best.n").cast("bigint").alias("agree"),
    )


def model_positions(models: DataFrame) -> DataFrame:
    """Position (1-based, by model_id) and model count of each model within its data set."""
    by_set = Window.partitionBy("dataset_id")
    return models.select(
        "model_id",
        "dataset_id",
        F.row_number().over(by_set.orderBy("model_id")).alias("position"),
        F.count(F.lit(1)).over(by_set).alias("width"),
    )


def meta_wide(chosen: DataFrame, points: DataFrame, models: DataFrame) -> DataFrame:
    """One row per point with a prediction: label, split and the model-ordered prediction array."""
    placed = chosen.select("row_id", "model_id", "prediction").join(model_positions(models), "model_id", "inner")
    grouped = placed.groupBy("row_id").agg(
        F.map_from_entries(F.collect_list(F.struct("position", "prediction"))).alias("_by_pos"),
        F.max("width").alias("_width"),
    )
    wide = grouped.select(
        "row_id",
        F.transform(F.sequence(F.lit(1), F.col("_width")), lambda i: F.element_at(F.col("_by_pos"), i)).alias("meta"),
    )
    return wide.join(points.select("row_id", "split", "label"), "row_id", "inner").select(
        "row_id", "split", "label", "meta"
    )


AGREEMENT_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("model_a", T.LongType()),
        T.StructField("model_b", T.LongType()),
        T.StructField("common", T.LongType()),
        T.StructField("agree", T.LongType()),
    ]
)


def _pair_counts(batches):
    """Partial pair counts of one task: Gram matrices of presence and per-class indicators."""
    for pdf in batches:
        if pdf.empty:
            continue
        long = pdf.explode("votes", ignore_index=True)
        long = pd.concat(
            [long[["dataset_id", "row_id"]], pd.json_normalize(long["votes"].tolist())], axis=1
        )
        out = []
        for ds, grp in long.groupby("dataset_id", sort=False):
            wide = grp.pivot_table(index="row_id", columns="model_id", values="prediction", aggfunc="first", dropna=False)
            ids = np.asarray(wide.columns, dtype=np.int64)
            values = wide.to_numpy(dtype=float)
            present = (~np.isnan(values)).astype(np.int64)
            common = present.T @ present
            agree = np.zeros_like(common)
            for c in np.unique(values[~np.isnan(values)]):
                hit = (values == c).astype(np.int64)
                agree += hit.T @ hit
            a_idx, b_idx = np.triu_indices(len(ids), k=1)
            keep = common[a_idx, b_idx] > 0
            out.append(
                pd.DataFrame(
                    {
                        "dataset_id": np.int64(ds),
                        "model_a": ids[a_idx[keep]],
                        "model_b": ids[b_idx[keep]],
                        "common": common[a_idx[keep], b_idx[keep]],
                        "agree": agree[a_idx[keep], b_idx[keep]],
                    }
                )
            )
        if out:
            yield pd.concat(out, ignore_index=True)


def pairwise_agreement(long_rows: DataFrame, models: DataFrame) -> DataFrame:
    """Share of common points on which two models of one data set agree, for each model pair.

    Each task turns its points into a (points x models) matrix and adds up the
    Gram matrices of "has a prediction" and "predicts class c" indicators;
    only those per-task matrices (models^2 per data set) are shuffled.
    """
    placed = long_rows.select("row_id", "model_id", "prediction").join(
        models.select("model_id", "dataset_id"), "model_id", "inner"
    )
    per_point = placed.groupBy("dataset_id", "row_id").agg(
        F.collect_list(F.struct("model_id", "prediction")).alias("votes")
    )
    partial = per_point.mapInPandas(_pair_counts, AGREEMENT_SCHEMA)
    totals = partial.groupBy("dataset_id", "model_a", "model_b").agg(
        F.sum("common").alias("common"), F.sum("agree").alias("agree")
    )
    return totals.filter(F.col("common") > 0).select(
        "dataset_id", "model_a", "model_b", "common", "agree",
        (F.col("agree") / F.col("common")).alias("agreement"),
    )
