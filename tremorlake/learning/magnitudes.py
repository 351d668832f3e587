"""Predict the reviewed magnitude from an event's first automatic solution.

Each network and each magnitude scale has its own bias, so the correction is a linear regression on
the network, the scale, the automatic magnitude and the number of stations.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    greatest,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
)

from tremorlake.functions.measures import PLAUSIBLE_MAGNITUDES
from tremorlake.functions.text import is_automatic, is_reviewed
from tremorlake.session import create_small_dataframe
from tremorlake.sources.deliveries import flatten_deliveries

_CATEGORICAL_COLUMNS = ["net", "magtype"]


def build_review_pairs(deliveries: DataFrame) -> DataFrame:
    """Pair the first automatic solution with the latest reviewed magnitude, for ids with both."""
    feature_cols = [*_CATEGORICAL_COLUMNS, "nst"]
    versions = flatten_deliveries(
        deliveries, "delivery_id", *[f"properties.{name}" for name in feature_cols]
    ).filter(col("mag").between(*PLAUSIBLE_MAGNITUDES) & isnotnull("updated"))
    version = struct("updated", "delivery_id", "event_time", "mag", *feature_cols)
    status = col("status")
    return (
        versions.groupBy("id")
        .agg(
            F.min(when(is_automatic(status), version)).alias("automatic"),
            F.max(when(is_reviewed(status), version)).alias("reviewed"),
        )
        .dropna()
        .select(
            "id",
            col("automatic.mag").alias("automatic_mag"),
            col("reviewed.mag").alias("reviewed_mag"),
            *[f"automatic.{name}" for name in ("event_time", *feature_cols)],
        )
    )


def _with_features(solutions: DataFrame) -> DataFrame:
    # Prefix each category with its column name, since the encoder rejects nulls and empty strings.
    categories = {
        name: concat_ws("=", lit(name), name) for name in _CATEGORICAL_COLUMNS
    }
    return solutions.withColumns(
        {**categories, "stations": log1p(greatest("nst", lit(0)))}
    )


def train_magnitude_model(pairs: DataFrame, path: str) -> None:
    """Fit the correction on ``build_review_pairs`` output, and save the model to a new folder."""
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in _CATEGORICAL_COLUMNS]
        for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=_CATEGORICAL_COLUMNS, outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*one_hot_cols, "automatic_mag", "stations"], outputCol="features"
        ),
        LinearRegression(labelCol="correction", regParam=1e-3),
    ]
    if pairs.isEmpty():
        # If the feed has no reviews, fit on a placeholder row so the correction is zero.
        placeholder = create_small_dataframe(
            pairs.sparkSession, [[3, 3]], "automatic_mag int, reviewed_mag int"
        )
        pairs = pairs.unionByName(placeholder, allowMissingColumns=True)
    correction = col("reviewed_mag") - col("automatic_mag")
    Pipeline(stages=stages).fit(
        _with_features(pairs).withColumn("correction", correction)
    ).save(path)


def predict_magnitudes(solutions: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_mag`` to automatic solutions. An unseen network gets the mean correction."""
    scored = PipelineModel.load(path).transform(
        _with_features(solutions.withColumn("_solution", struct(*solutions.columns)))
    )
    predicted = col("automatic_mag") + col("prediction")
    return scored.select("_solution.*", predicted.alias("predicted_mag"))
