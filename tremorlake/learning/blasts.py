"""Classify events as quarry blasts or earthquakes before manual review.

Blasts are shallow, have low magnitudes, occur during working hours and recur at the same sites.
These features are only predictive in combination, and a random forest captures their interactions
without further feature engineering.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    cos,
    count_if,
    lit,
    try_divide,
    unix_millis,
    when,
)

from tremorlake.functions.text import is_reviewed
from tremorlake.functions.times import DAY_MS
from tremorlake.session import create_small_dataframe

# Imputed for null features. It is below all valid values, so a single tree split isolates it.
_MISSING_SENTINEL = -1000.0
_SCORE_DECIMALS = 5


def blast_label() -> Column:
    """Return true for a reviewed blast, false for a reviewed earthquake, and null otherwise."""
    is_labelled = is_reviewed(col("status")) & col("type").isin(
        "earthquake", "quarry blast"
    )
    return when(is_labelled, col("type") == "quarry blast")


def _feature_vector() -> Column:
    solar_day = unix_millis("event_time") / DAY_MS + col("longitude") / 360
    noon_proximity = -cos(2 * math.pi * solar_day)
    features = [noon_proximity, "mag", "depth_km", "latitude", "longitude"]
    imputed_features = [
        coalesce(feature, lit(_MISSING_SENTINEL)) for feature in features
    ]
    return array_to_vector(array(*imputed_features)).alias("features")


def train_blast_model(events: DataFrame, path: str, seed: int = 42) -> None:
    """Train a random forest on the labelled events and save it to a new folder at ``path``."""
    labelled = events.withColumn("label", blast_label().cast("double")).dropna(
        subset="label"
    )
    # Add one dummy earthquake with null features so training works without any reviewed events.
    dummy_event = create_small_dataframe(events.sparkSession, [[0.0]], "label double")
    train_df = labelled.unionByName(dummy_event, allowMissingColumns=True).select(
        _feature_vector(), "label"
    )
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    classifier = RandomForestClassifier(
        numTrees=12,
        maxDepth=7,
        maxBins=64,
        minInstancesPerNode=5,
        impurity="entropy",
        seed=seed,
    )
    classifier.fit(train_df.withMetadata("label", label_metadata)).save(path)


def score_blasts(events: DataFrame, path: str) -> DataFrame:
    """Score events with the saved model, returning ``blast_probability`` and any known label."""
    model = RandomForestClassificationModel.load(path)
    predictions = model.transform(
        events.select("id", blast_label().alias("is_blast"), _feature_vector())
    )
    probability = vector_to_array(col("probability"))[1]
    return predictions.select("id", "is_blast", probability.alias("blast_probability"))


def area_under_curve(predictions: DataFrame) -> float | None:
    """Compute ROC AUC over the labelled events, or return None if either class is absent.

    Scores are binned in steps of 0.00001 to bound the size of the unpartitioned window.
    """
    score_bins = predictions.groupBy(
        F.round("blast_probability", _SCORE_DECIMALS).alias("score")
    ).agg(
        count_if("is_blast").alias("blasts"), count_if(~col("is_blast")).alias("quakes")
    )
    negatives_below = F.sum("quakes").over(Window.orderBy("score")) - col("quakes") / 2
    total_pairs = F.sum("blasts").cast("double") * F.sum("quakes")
    concordant_pairs = score_bins.withColumn("won", col("blasts") * negatives_below)
    return concordant_pairs.agg(try_divide(F.sum("won"), total_pairs)).first()[0]
