"""Isolated observations compared with distances between all pairs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from fieldtally.operators import places
from fieldtally.plans import common, surveys

ROW = "obs_id long, user_login string, taxon_id long, latitude double, longitude double"


def _by_all_pairs(rows, min_km):
    taxa, want = defaultdict(list), {}
    for r in rows:
        if r["taxon_id"] is not None and None not in (r["latitude"], r["longitude"]) and abs(r["latitude"]) <= 90 and abs(r["longitude"]) <= 180:
            taxa[r["taxon_id"]].append((r["obs_id"], r["latitude"], r["longitude"]))
    for found in taxa.values():
        ids, lat, lng = (np.array(x) for x in zip(*found, strict=True))
        lat, lng = np.radians(lat), np.radians(lng)
        for i in range(len(ids) if len(ids) > 1 else 0):
            h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lng - lng[i]) / 2) ** 2
            km = 2 * 6371 * np.arcsin(np.minimum(1, np.sqrt(h)))
            km[i] = np.inf
            if km.min() > min_km:
                want[int(ids[i])] = float(km.min())
    return want


def _check(got, rows, min_km):
    got, want = {r["obs_id"]: r["nearest_km"] for r in got.collect()}, _by_all_pairs(rows, min_km)
    assert got.keys() == want.keys()
    assert got == pytest.approx(want, rel=1e-6)
    return got


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_whole_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = common.observations(spark, tables).collect()
    _check(surveys.isolated_observations(spark, tables), rows, 200)


def test_seams_poles_copies_and_invalid_places(spark):
    # Made-up places; taxon 5 is scattered over the whole sphere.
    rnd = np.random.default_rng(3)
    rows = [
        (1, "a", 1, 0.0, 179.9), (2, "a", 1, 0.0, -179.9), (3, "a", 1, 10.0, 0.0),
        (4, "b", 2, 89.9, 0.0), (5, "b", 2, 89.9, 180.0), (6, None, 2, -90.0, 12.0),
        (7, "c", 3, 1.0, 1.0), (8, "c", 3, 91.0, 1.0), (9, "c", 3, None, 1.0), (10, "c", None, 50.0, 50.0),
        (11, "d", 4, 5.0, 5.0), (12, "d", 4, 5.0, 5.0), (13, "d", 4, -5.0, -175.0),
    ]
    sphere = zip(np.degrees(np.arcsin(rnd.uniform(-1, 1, 300))), rnd.uniform(-180, 180, 300), strict=True)
    rows += [(100 + i, "e", 5, float(a), float(b)) for i, (a, b) in enumerate(sphere)]
    frame = spark.createDataFrame(rows, ROW)
    got = _check(places.isolated_observations(frame, 500), frame.collect(), 500)
    assert {i for i in got if i < 100} == {3, 6, 13} and len(got) > 20


def test_no_observations(spark):
    assert places.isolated_observations(spark.createDataFrame([], ROW)).collect() == []
