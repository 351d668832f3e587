"""Entry points that train and run each model on a dataset folder.

Predictive models are trained on data before July 2018 and evaluated on the rest. Each run writes
its model and ``report.json``, where it has them, to ``output`` (by default a new scratch folder).
"""

from __future__ import annotations

import json
import logging
from dataclasses import asdict
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, isnotnull

from tremorlake import files
from tremorlake.functions.geo import has_position
from tremorlake.learning import blasts, depths, forecast, magnitudes, triggering, zones
from tremorlake.operators.filters import meets_min_magnitude
from tremorlake.scratch import create_scratch_folder, save
from tremorlake.sources import dataset

log = logging.getLogger(__name__)

HOLDOUT_START = datetime(2018, 7, 1, tzinfo=UTC)


def _is_before_holdout() -> Column:
    return col("event_time") < HOLDOUT_START


def _mean_absolute_error(prediction: Column | float, label_col: str) -> Column:
    return avg(F.abs(col(label_col) - prediction))


def _write_report(spark: SparkSession, output: str, **metrics: object) -> None:
    report_json = json.dumps(metrics)
    log.info("%s: %s", output, report_json)
    files.write_text(spark, f"{output}/report.json", report_json)


def blast_classifier(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the probability that each held-out event is a quarry blast."""
    events = dataset.raw_events(spark, folder)
    output = output or create_scratch_folder(spark, "blasts")
    blasts.train_blast_model(events.filter(_is_before_holdout()), f"{output}/model")
    scored = save(
        blasts.score_blasts(events.filter(~_is_before_holdout()), f"{output}/model")
    ).frame
    _write_report(spark, output, held_out_auc=blasts.area_under_curve(scored))
    return scored


def reviewed_magnitude_model(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return the predicted and actual reviewed magnitude of each held-out automatic solution."""
    output = output or create_scratch_folder(spark, "magnitudes")
    pairs = save(
        magnitudes.build_review_pairs(dataset.feed_features(spark, folder))
    ).frame
    magnitudes.train_magnitude_model(
        pairs.filter(_is_before_holdout()), f"{output}/model"
    )
    predictions = magnitudes.predict_magnitudes(
        pairs.filter(~_is_before_holdout()), f"{output}/model"
    )
    scored = save(
        predictions.select("id", "automatic_mag", "reviewed_mag", "predicted_mag"),
        model=_mean_absolute_error(col("predicted_mag"), "reviewed_mag"),
        uncorrected=_mean_absolute_error(col("automatic_mag"), "reviewed_mag"),
    )
    _write_report(spark, output, held_out_mean_error=scored.metrics)
    return scored.frame


def depth_imputation(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Predict the depth of each event that is held out or has no depth."""
    output = output or create_scratch_folder(spark, "depths")
    events = dataset.raw_events(spark, folder).filter(has_position())
    is_train = _is_before_holdout() & isnotnull("depth_km")
    depths.train_depth_model(events.filter(is_train), f"{output}/model")
    model = depths.DepthModel.load(spark, f"{output}/model")
    scored = save(
        model.predict(events.filter(~is_train)).select(
            "id", "depth_km", "predicted_depth_km"
        ),
        model=_mean_absolute_error(col("predicted_depth_km"), "depth_km"),
        median=_mean_absolute_error(model.overall_median, "depth_km"),
    )
    _write_report(spark, output, held_out_mean_error_km=scored.metrics)
    return scored.frame


def cell_rate_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    min_magnitude: float = 3.0,
) -> DataFrame:
    """Return the next-day forecast for each active cell on each day of July 2018."""
    events = dataset.raw_events(spark, folder).filter(
        meets_min_magnitude(min_magnitude)
    )
    scored = save(
        forecast.forecast_rates(
            events, date(2018, 3, 1), date(2018, 6, 30), date(2018, 7, 31)
        ),
        model=forecast.poisson_loss("expected_events"),
        baseline=forecast.poisson_loss("baseline"),
    )
    _write_report(
        spark,
        output or create_scratch_folder(spark, "forecast"),
        held_out_loss=scored.metrics,
    )
    return scored.frame.drop("baseline")


def source_zone_clustering(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Cluster all event positions into up to 32 zones, and return each event's zone."""
    events = dataset.raw_events(spark, folder)
    output = output or create_scratch_folder(spark, "zones")
    zones.train_zone_model(events, f"{output}/model")
    return zones.assign_zones(events, f"{output}/model")


def triggering_model_fit(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate the probability that each event is background activity rather than triggered."""
    fit = triggering.fit_triggering(dataset.raw_events(spark, folder))
    parameters = {name: values.tolist() for name, values in asdict(fit.trigger).items()}
    output = output or create_scratch_folder(spark, "triggering")
    _write_report(spark, output, **parameters, log_likelihoods=fit.log_likelihoods)
    return fit.events
