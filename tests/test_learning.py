"""Tests for model edge cases and performance against baselines on held-out events."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests import naive
from tests.compare import dataset_folder
from tests.rows import (
    utc_timestamp,
    collect_by_id,
    event,
    frame,
    parse_date,
    collect_dicts,
    collect_tuples,
)
from tremorlake.errors import ConvergenceError
from tremorlake.learning import (
    blasts,
    depths,
    forecast,
    magnitudes,
    queries,
    triggering,
    zones,
)
from tremorlake.scratch import save
from tremorlake.sources import dataset

PAIR_SCHEMA = (
    "automatic_mag double, reviewed_mag double, net string, magtype string, nst long"
)


@pytest.fixture(scope="module")
def folder() -> str:
    return dataset_folder("sf0.01")


@pytest.fixture(scope="module")
def catalog(spark, folder) -> list[dict]:
    return collect_dicts(dataset.raw_events(spark, folder))


def pairwise_auc(positives, negatives) -> float:
    return (
        np.sign(np.subtract.outer(np.array(positives), np.array(negatives))).mean() + 1
    ) / 2


def test_blast_classifier_meets_auc_threshold(spark, folder, catalog, tmp_path):
    rows = collect_by_id(queries.blast_classifier(spark, folder, str(tmp_path)))
    assert rows.keys() == {
        row["id"] for row in catalog if row["event_time"] >= utc_timestamp("07-01")
    }
    assert all(0 <= row["blast_probability"] <= 1 for row in rows.values())
    scores = [
        [row["blast_probability"] for row in rows.values() if row["is_blast"] is label]
        for label in (True, False)
    ]
    assert pairwise_auc(*scores) >= 0.94
    report = json.loads((tmp_path / "report.json").read_text())
    assert report["held_out_auc"] == pytest.approx(pairwise_auc(*scores), abs=1e-3)


def test_blast_model_handles_single_class_and_null_features(spark, tmp_path):
    blasts.train_blast_model(
        frame(spark, [event("a"), event("b", mag=4.0)]), f"{tmp_path}/model"
    )
    null_row = event(
        "c", mag=None, depth_km=None, latitude=None, longitude=None, status=None
    )
    scored_df = blasts.score_blasts(frame(spark, [null_row]), f"{tmp_path}/model")
    assert (
        collect_tuples(scored_df) == [("c", None, 0.0)]
        and blasts.area_under_curve(scored_df) is None
    )


def test_magnitude_model_outperforms_automatic_magnitudes(spark, folder):
    scored_pdf = queries.reviewed_magnitude_model(spark, folder).toPandas()
    assert len(scored_pdf) >= 150 and scored_pdf.predicted_mag.notna().all()
    model_mae, baseline_mae = (
        (scored_pdf[column] - scored_pdf.reviewed_mag).abs().mean()
        for column in ("predicted_mag", "automatic_mag")
    )
    assert model_mae <= 0.75 * baseline_mae


def test_magnitude_model_handles_unseen_and_null_categories(spark, tmp_path):
    train_rows = [
        {
            "automatic_mag": mag,
            "reviewed_mag": mag + bias,
            "net": net,
            "magtype": "",
            "nst": 5,
        }
        for mag in (2.0, 3.0, 4.0)
        for net, bias in [("qa", 0.4), ("qb", -0.2)]
    ]
    magnitudes.train_magnitude_model(
        frame(spark, train_rows, PAIR_SCHEMA), f"{tmp_path}/model"
    )
    test_rows = [{"automatic_mag": 3.0, "net": net} for net in ("qa", "zz", None)]
    scored_df = magnitudes.predict_magnitudes(
        frame(spark, test_rows, PAIR_SCHEMA), f"{tmp_path}/model"
    )
    expected = {"qa": 3.4, "zz": 3.1, None: 3.1}
    assert dict(
        collect_tuples(scored_df.select("net", "predicted_mag"))
    ) == pytest.approx(expected, abs=0.01)


def test_models_fall_back_to_priors_on_empty_training_data(spark, tmp_path):
    empty_df = frame(spark, [])
    test_df = frame(spark, [event("a")])
    blasts.train_blast_model(empty_df, f"{tmp_path}/blasts")
    assert collect_tuples(blasts.score_blasts(test_df, f"{tmp_path}/blasts")) == [
        ("a", False, 0.0)
    ]
    depths.train_depth_model(empty_df, f"{tmp_path}/depths")
    [row] = collect_dicts(
        depths.DepthModel.load(spark, f"{tmp_path}/depths").predict(test_df)
    )
    assert row["predicted_depth_km"] == depths.DEFAULT_DEPTH_KM
    magnitudes.train_magnitude_model(
        frame(spark, [], PAIR_SCHEMA), f"{tmp_path}/magnitudes"
    )
    automatic_df = frame(
        spark, [{"automatic_mag": 5.5, "net": "qa", "nst": 9}], PAIR_SCHEMA
    )
    [row] = collect_dicts(
        magnitudes.predict_magnitudes(automatic_df, f"{tmp_path}/magnitudes")
    )
    assert row["predicted_mag"] == 5.5


def test_depth_imputation_outperforms_median_baseline(spark, folder, catalog):
    located_ids = set(naive.Catalog(catalog).ids)
    train_depths = {
        row["id"]: row["depth_km"]
        for row in catalog
        if row["id"] in located_ids
        and row["depth_km"] is not None
        and row["event_time"] < utc_timestamp("07-01")
    }
    scored_pdf = queries.depth_imputation(spark, folder).toPandas()
    assert sorted(scored_pdf.id) == sorted(located_ids - train_depths.keys())
    assert scored_pdf.predicted_depth_km.notna().all()
    baseline_mae = (
        (scored_pdf.depth_km - np.median(list(train_depths.values()))).abs().mean()
    )
    assert (
        scored_pdf.depth_km - scored_pdf.predicted_depth_km
    ).abs().mean() <= 0.75 * baseline_mae


def test_depth_model_falls_back_to_coarser_cells(spark, tmp_path):
    train_rows = [event(f"a{n}", depth_km=5.0) for n in range(10)]
    train_rows += [event(f"b{n}", depth_km=300.0, latitude=-20.0) for n in range(11)]
    depths.train_depth_model(frame(spark, train_rows), f"{tmp_path}/model")
    test_rows = [
        event("near", latitude=38.0, type=None),
        event("far", latitude=80.0, depth_km=None),
    ]
    scored_df = depths.DepthModel.load(spark, f"{tmp_path}/model").predict(
        frame(spark, test_rows)
    )
    assert dict(collect_tuples(scored_df.select("id", "predicted_depth_km"))) == {
        "near": 5,
        "far": 300,
    }


def test_forecast_outperforms_cell_mean_rate_baseline(spark, folder, catalog):
    train_rows = [
        row
        for row in catalog
        if utc_timestamp("03-01") <= row["event_time"] < utc_timestamp("07-01")
    ]
    train_catalog = naive.Catalog(train_rows, min_mag=3.0)
    cell_counts = Counter(
        zip(np.floor(train_catalog.latitude), np.floor(train_catalog.longitude))
    )
    daily_pdf = queries.cell_rate_forecast(spark, folder).toPandas()
    assert (
        len(daily_pdf) == 31 * len(cell_counts)
        and (daily_pdf.expected_events > 0).all()
    )

    def poisson_loss(rates) -> float:
        return (rates - daily_pdf.events * np.log(rates)).sum()

    baseline = np.array(
        [
            cell_counts[cell] / 122
            for cell in zip(daily_pdf.cell_lat, daily_pdf.cell_lon)
        ]
    )
    assert poisson_loss(daily_pdf.expected_events) < poisson_loss(baseline)


def test_forecast_does_not_leak_same_day_or_future_events(spark, folder):
    events_df = dataset.raw_events(spark, folder).where("mag >= 3")

    def forecast_by_cell(input_df):
        daily_df = forecast.forecast_rates(
            input_df, parse_date("03-01"), parse_date("06-30"), parse_date("07-31")
        )
        target_day_df = daily_df.where(col("event_date") == parse_date("07-10"))
        return {
            row[:2]: row[2]
            for row in collect_tuples(target_day_df.drop("event_date", "events"))
        }

    history_df = events_df.where(col("event_time") < utc_timestamp("07-10"))
    assert forecast_by_cell(history_df) == pytest.approx(forecast_by_cell(events_df))


def test_zones_are_compact_and_events_are_assigned_to_nearest_center(
    spark, folder, catalog
):
    assigned_pdf = (
        queries.source_zone_clustering(spark, folder).toPandas().sort_values("id")
    )
    events = naive.Catalog(catalog)
    assert (
        list(assigned_pdf.id) == events.ids and assigned_pdf.zone.between(0, 31).all()
    )

    lat = np.radians(events.latitude)
    lon = np.radians(events.longitude)
    points = np.c_[np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    centers = assigned_pdf.drop_duplicates("zone")[zones.CENTER_COLUMNS].to_numpy()
    sq_distances = ((points - assigned_pdf[zones.CENTER_COLUMNS].to_numpy()) ** 2).sum(
        axis=1
    )
    assert sq_distances == pytest.approx(
        ((points[:, None] - centers) ** 2).sum(axis=2).min(axis=1)
    )
    assert sq_distances.sum() <= 0.01 * ((points - points.mean(axis=0)) ** 2).sum()


def test_assign_zones_uses_saved_centers_for_new_events(spark, tmp_path):
    train_rows = [event("a"), event("b", latitude=0.0, longitude=180.0)]
    zones.train_zone_model(frame(spark, train_rows), f"{tmp_path}/zones")
    test_rows = [event("c", latitude=1.0, longitude=-179.0), event("d", latitude=None)]
    [row] = collect_tuples(
        zones.assign_zones(frame(spark, test_rows), f"{tmp_path}/zones")
    )
    assert row[2:] == pytest.approx((-1, 0, 0))


def test_zone_centers_are_robust_to_outliers(spark, tmp_path):
    id_col = col("id")
    dense_df = spark.range(2_000_000).select(id_col, lit(10.0), id_col % 8 * 10.0)
    outliers_df = spark.range(-300, 0).select(
        id_col, id_col % 17 * 5.0, id_col % 36 * 5.0
    )
    events_df = dense_df.union(outliers_df).toDF("id", "latitude", "longitude")
    zones.train_zone_model(events_df, f"{tmp_path}/zones", zones=8)
    assigned_df = zones.assign_zones(
        events_df.where(id_col.between(0, 7)), f"{tmp_path}/zones"
    )
    assert len({row["zone"] for row in collect_dicts(assigned_df)}) == 8


def test_triggering_model_identifies_aftershocks_in_synthetic_catalog(spark):
    rng, rows = random.Random(12), []
    for n in range(1500):
        parent_time = utc_timestamp("03-01") + timedelta(
            seconds=rng.randrange(200 * 86400)
        )
        parent_mag = 3 + rng.expovariate(2.3)
        lat = rng.uniform(-1, 1)
        lon = rng.uniform(179, 181)
        sequence = [(f"background{n}", parent_time, parent_mag, lat, lon)]
        for child in range(int(0.2 * 10 ** (0.8 * (parent_mag - 3)) + rng.random())):
            child_time = parent_time + timedelta(
                seconds=round(120 * 700 ** rng.random())
            )
            child_coords = rng.gauss(lat, 0.04), rng.gauss(lon, 0.04)
            sequence.append((f"child{n}.{child}", child_time, 2.0, *child_coords))
        rows += [
            event(
                event_id,
                event_time,
                mag=mag,
                latitude=y,
                longitude=(x + 180) % 360 - 180,
            )
            for event_id, event_time, mag, y, x in sequence
        ]
    fit = triggering.fit_triggering(
        frame(spark, [*rows, event("nowhere", latitude=None)])
    )

    background_probs = dict(
        collect_tuples(fit.events.select("id", "background_probability"))
    )
    assert background_probs.keys() == {row["id"] for row in rows}
    assert fit.log_likelihoods == sorted(fit.log_likelihoods)
    assert sum(background_probs.values()) == pytest.approx(1500, rel=0.15)
    scores_by_class = [
        [p for event_id, p in background_probs.items() if event_id[0] == prefix]
        for prefix in "bc"
    ]
    assert pairwise_auc(*scores_by_class) >= 0.9


@pytest.mark.parametrize("rows", [[], [event("only", mag=None)]], ids=["none", "one"])
def test_event_without_predecessors_is_background(spark, rows):
    scored_df = triggering.fit_triggering(frame(spark, rows)).events
    assert collect_tuples(scored_df.select("background_probability")) == [(1.0,)] * len(
        rows
    )


def test_large_mainshock_triggers_immediate_distant_and_delayed_aftershocks(spark):
    epicenter = {"latitude": -55.0, "longitude": 30.0}
    rows = [
        event("shock", "05-01 12:00", mag=7.5, **epicenter),
        event("soon", "05-01 12:00:40", **epicenter),
        event("far", "05-01 12:10", latitude=-55.0, longitude=30.345),
        event("late", "05-21 12:00", **epicenter),
    ]
    fit = triggering.fit_triggering(frame(spark, rows))
    background_probs = dict(
        collect_tuples(fit.events.select("id", "background_probability"))
    )
    assert (
        background_probs.pop("shock") == 1 and max(background_probs.values()) < 0.5
    ), background_probs


def test_training_raises_on_non_convergence(spark, tmp_path, monkeypatch):
    events_df = frame(spark, [event("a")])
    with pytest.raises(ConvergenceError):
        triggering.fit_triggering(events_df, max_passes=1)
    monkeypatch.setattr(zones, "MAX_PASSES", 0)
    with pytest.raises(ConvergenceError):
        zones.train_zone_model(events_df, f"{tmp_path}/zones")
