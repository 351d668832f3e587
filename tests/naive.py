"""Brute-force reference implementations of the jobs in Python, and random test data generators."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable
from datetime import timedelta

import numpy as np

from tests.rows import utc_timestamp, delivery, epoch_ms, event

HOUR_MS, DAY_MS = 3_600_000, 86_400_000


def version_key(row: dict) -> list:
    """Return a sort key that orders event versions from lowest to highest precedence."""
    columns = ["updated", *[name for name in row if name not in ("id", "updated")]]
    return [(row[name] is not None, row[name]) for name in columns]


def upsert(table: dict[str, dict], batch: Iterable[dict]) -> tuple[int, int]:
    """Upsert a batch in place and return the counts of inserted and updated ids."""
    num_inserted = num_updated = 0
    for event_id, incoming in {
        row["id"]: row for row in sorted(batch, key=version_key)
    }.items():
        existing = table.get(event_id)
        if existing is None:
            num_inserted += 1
        elif (
            existing["updated"]
            and incoming["updated"]
            and incoming["updated"] > existing["updated"]
        ):
            num_updated += 1
        else:
            continue
        table[event_id] = incoming
    return num_inserted, num_updated


def random_versions(rng: random.Random, count: int, ids: int) -> list[dict]:
    """Generate versions with ties, duplicates, date changes and nulls.

    One hot key accounts for about a third of the rows.
    """
    return [
        event(
            (
                "hot"
                if rng.random() < 1 / 3
                else rng.choice("eE") + str(rng.randrange(ids // 2))
            ),
            rng.choice(
                ["05-01", "05-01 23:59:59.999", "05-02", "06-01", "1969-12-31 23:59"]
            ),
            rng.choice([None, *[f"06-{day:02}" for day in range(2, 9)]]),
            rng.choice([None, 3.0, 3.5, 4.5, 5.0]),
            rng.choice([None, -1.5, 10.0]),
            place=rng.choice([None, "", "Z", "é", "～", "\U0001f30b"]),
        )
        for _ in range(count)
    ]


def random_deliveries(count: int) -> list[dict]:
    """Generate out-of-order deliveries of ``random_versions`` with arrival ties and invalid rows."""
    rng = random.Random(8)
    rows = []
    for delivery_id, version in enumerate(random_versions(rng, count, ids=60)):
        version["event_time"] += timedelta(
            hours=rng.randrange(0, 36, 3), seconds=rng.randrange(2)
        )
        version["status"] = rng.choice(
            ["automatic", "AUTOMATIC", "reviewed", "Reviewed", None]
        )
        version["latitude"] = rng.choice([36.0, 36.9, 36.5, 0.0, -0.0, 95.0, None])
        version["id"] = None if delivery_id % 40 == 0 else version["id"]
        received_at = utc_timestamp("05-02") + timedelta(hours=84 * rng.randrange(9))
        rows.append(
            delivery(
                delivery_id, received_at, version, net=rng.choice(["qa", "QA", None])
            )
        )
    return rows


def random_catalog(seed: int, events_per_site: int = 110) -> list[dict]:
    """Generate sequences at edge-case locations and times, with duplicates, ties and invalid rows."""
    rng = random.Random(seed)
    sites = [
        (36.0, -120.0, "05-14"),
        (36.5, -120.4, "05-20"),
        (-17.0, 180.0, "05-31 22:00"),
        (0.0, 0.0, "1969-12-31 22:00"),
        (89.97, 10.0, "03-01"),
        (-70.0, -179.9, "03-01"),
    ]
    rows = []

    def add_event(time, mag, latitude, longitude):
        event_id = (
            f"{rng.choice(['qa', 'qb', 'Qa'])}{rng.randrange(10**6):06}{len(rows)}"
        )
        rows.append(
            event(event_id, time, mag=mag, latitude=latitude, longitude=longitude)
        )

    for latitude, longitude, start in sites:
        add_event(
            utc_timestamp(start), rng.choice([6.0, 6.49, 6.5, 7.2]), latitude, longitude
        )
        for _ in range(events_per_site):
            stddev = rng.choice([0.03, 0.03, 0.08, 0.4])
            delta_lon = rng.gauss(0, stddev) / math.cos(math.radians(latitude))
            hours = rng.expovariate(rng.choice([1, 1, 0.3, 0.005])) * rng.choice(
                [1, 1, 1, -1]
            )
            add_event(
                utc_timestamp(start) + timedelta(seconds=8 * round(hours * 450)),
                round(3 + rng.expovariate(1.6), 1),
                min(latitude + rng.gauss(0, stddev), 90.0),
                (longitude + delta_lon + 180) % 360 - 180,
            )
    for _ in range(events_per_site // 2):
        add_event(utc_timestamp("05-14 01:00"), 3.2, 36.05, -120.0)
    for latitude, longitude, mag in [
        (None, 1.0, 7.0),
        (-120.0, 36.0, 7.0),
        (36.0, -120.0, None),
    ]:
        add_event(utc_timestamp("05-14 00:30"), mag, latitude, longitude)
    rng.shuffle(rows)
    return rows


class Catalog:
    """Events with valid coordinates, sorted by id and stored as column arrays."""

    def __init__(self, rows: Iterable[dict], min_mag: float | None = None) -> None:
        valid_rows = [
            row
            for row in rows
            if None not in (row["latitude"], row["longitude"])
            and abs(row["latitude"]) <= 90
            and abs(row["longitude"]) <= 180
            and (min_mag is None or (row["mag"] is not None and row["mag"] >= min_mag))
        ]
        valid_rows.sort(key=lambda row: row["id"])
        self.ids = [row["id"] for row in valid_rows]
        self.ms = np.array([epoch_ms(row["event_time"]) for row in valid_rows])
        self.mag, self.latitude, self.longitude = (
            np.array([row[name] for row in valid_rows], dtype=float)
            for name in ("mag", "latitude", "longitude")
        )

    def km_to(self, latitude: float, longitude: float) -> np.ndarray:
        """Return the haversine distance in km from each event to the given coordinates."""
        delta_lat = np.radians(self.latitude - latitude)
        delta_lon = np.radians(self.longitude - longitude)
        cos_product = np.cos(np.radians(self.latitude)) * math.cos(
            math.radians(latitude)
        )
        haversine = (
            np.sin(delta_lat / 2) ** 2 + cos_product * np.sin(delta_lon / 2) ** 2
        )
        return 2 * 6371 * np.arcsin(np.sqrt(haversine.clip(max=1)))

    def km_from(self, index: int) -> np.ndarray:
        """Return the distance in km from the event at ``index`` to each event."""
        return self.km_to(self.latitude[index], self.longitude[index])


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node: dict = {}
    for src, dst in edges:
        larger, smaller = sorted(
            (component_by_node.setdefault(n, {n}) for n in (src, dst)), key=len
        )[::-1]
        if larger is not smaller:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return component_by_node


def dbscan(rows: Iterable[dict]) -> dict[str, tuple]:
    """Run DBSCAN and return the role and cluster for each event id."""
    events = Catalog(rows, min_mag=3.0)
    neighbours = [
        np.flatnonzero(
            (events.km_from(i) <= 10) & (abs(events.ms - events.ms[i]) <= HOUR_MS)
        )
        for i in range(len(events.ids))
    ]
    core_points = {i for i, indices in enumerate(neighbours) if len(indices) > 3}
    clusters = components(
        (i, j) for i in core_points for j in neighbours[i].tolist() if j in core_points
    )
    cluster_ids = {i: events.ids[min(clusters[i])] for i in core_points}
    result = {}
    for i, event_id in enumerate(events.ids):
        cluster_id = min(
            (cluster_ids[j] for j in neighbours[i] if j in core_points), default=None
        )
        result[event_id] = (
            "core" if i in core_points else "border" if cluster_id else "noise",
            cluster_id,
        )
    return result


def declustered(rows: Iterable[dict]) -> dict[str, tuple]:
    """Run sequential Gardner-Knopoff declustering and return each id's role and mainshock."""
    events = Catalog([row for row in rows if (row["mag"] or 0) <= 10], min_mag=3.0)
    result = {}
    for i in np.lexsort((events.ms, -events.mag)):
        event_id, mag = events.ids[i], events.mag[i]
        if event_id in result:
            continue
        result[event_id] = ("mainshock", event_id)
        window_days = 10 ** (
            0.5409 * mag - 0.547 if mag < 6.5 else 0.032 * mag + 2.7389
        )
        delta_ms = events.ms - events.ms[i]
        in_window = (events.km_from(i) <= 10 ** (0.1238 * mag + 0.983)) & (
            abs(delta_ms) <= window_days * DAY_MS
        )
        for j in np.flatnonzero(in_window):
            result.setdefault(
                events.ids[j],
                ("foreshock" if delta_ms[j] < 0 else "aftershock", event_id),
            )
    return result


def build_trigger_chains(rows: Iterable[dict]) -> dict[str, tuple]:
    """Return the parent, root, generation and family size for each event id."""
    events = Catalog(rows, min_mag=3.0)
    lineage = {}
    for i in np.argsort(events.ms):
        age_ms = events.ms[i] - events.ms
        is_eligible = (
            (age_ms > 0) & (age_ms <= 6 * HOUR_MS) & (events.mag >= events.mag[i])
        )
        candidates = np.flatnonzero(is_eligible & (events.km_from(i) <= 10))
        if len(candidates):
            parent = events.ids[candidates[np.argmin(age_ms[candidates])]]
            lineage[events.ids[i]] = (
                parent,
                lineage[parent][1],
                lineage[parent][2] + 1,
            )
        else:
            lineage[events.ids[i]] = (None, events.ids[i], 0)
    roots = [root for _, root, _ in lineage.values()]
    return {
        event_id: (*entry, roots.count(entry[1])) for event_id, entry in lineage.items()
    }


def fit_aftershock_decay(rows: Iterable[dict]) -> dict[str, tuple]:
    """Fit the modified Omori law by grid search over 140,000 exponents.

    Return the aftershock count, exponent and productivity for each M6+ event with at least
    20 aftershocks.
    """
    events = Catalog(rows, min_mag=-math.inf)
    exponents = np.linspace(0.2, 3, 140_000)
    integrals = (7.05 ** (1 - exponents) - 0.05 ** (1 - exponents)) / (1 - exponents)
    result = {}
    for i in np.flatnonzero(events.mag >= 6):
        days = (events.ms - events.ms[i]) / DAY_MS
        is_candidate = (events.mag < events.mag[i]) & (events.km_from(i) <= 50)
        days = days[is_candidate & (days > 0) & (days <= 7)]
        if len(days) >= 20:
            best = np.argmax(
                -exponents * np.log(days + 0.05).sum() - len(days) * np.log(integrals)
            )
            result[events.ids[i]] = (
                len(days),
                exponents[best],
                len(days) / integrals[best],
            )
    return result
