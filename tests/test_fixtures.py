"""Hand-checkable fixtures: bucket edges, nulls, empty buckets, ties, known distances, malformed rows.

All rows here are made up for the tests. Offsets are seconds after
2024-01-01 00:00:00 UTC.
"""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from fleetpulse.functions import geo
from fleetpulse.operators import movement, profiling, reshape, rollups, targets
from fleetpulse.operators.normalize import (
    normalize_probes,
    normalize_readings,
    quarantine_readings,
    valid_readings,
)
from fleetpulse.schemas import DEVICE_READINGS_RAW, PROBE_READINGS_RAW

BASE = 1704067200
H0 = datetime.datetime(2024, 1, 1, 0, 0)


def at(offset):
    return H0 + datetime.timedelta(seconds=offset)


def raw(spark, rows):
    """Raw device rows from (device, offset, temperature, lat, lon); None offset means a null time."""
    out = []
    for device, offset, temp, lat, lon in rows:
        location = None if lat is None and lon is None else f'{{"latitude": "{lat}", "longitude": "{lon}"}}'
        out.append((device, temp, location, None if offset is None else str(BASE + offset)))
    return spark.createDataFrame(out, DEVICE_READINGS_RAW)


WALK = [("a", 3598, 10, 0, 0), ("a", 3599, 30, 0, 1), ("a", 3600, 20, 0, 2), ("a", 3601, None, 0, 2),
        ("a", 10800, 50, 1, 2), ("b", 1800, 25, 10, 20)]


def valid(spark, rows):
    return valid_readings(normalize_readings(raw(spark, rows)))


def test_walk_hourly_aggregates(spark):
    out = {(r.device_id, r.hour): r for r in rollups.hourly_rollup(movement.with_legs(valid(spark, WALK))).collect()}
    assert set(out) == {("a", at(0)), ("a", at(3600)), ("a", at(10800)), ("b", at(0))}
    a0, a1, a3, b0 = out[("a", at(0))], out[("a", at(3600))], out[("a", at(10800))], out[("b", at(0))]
    assert (a0.max_temperature, a0.data_points) == (30.0, 2)
    assert a0.distance == pytest.approx(111195.08, abs=0.01)
    assert (a1.max_temperature, a1.data_points) == (20.0, 1)
    assert a1.distance == pytest.approx(111195.08, abs=0.01)
    assert a3.distance == pytest.approx(111195.08, abs=0.01)
    assert (b0.max_temperature, b0.data_points, b0.distance) == (25.0, 1, 0.0)


def test_walk_sql_report_and_gaps(spark):
    legged = movement.with_legs(valid(spark, WALK), "cosine")
    stats = {(r.device_id, r.date_hour): r for r in rollups.hourly_device_stats(legged).collect()}
    assert (stats[("a", at(0))].min_temperature, stats[("a", at(0))].max_temperature) == (10, 30)
    assert stats[("a", at(3600))].datapointscount == 2
    assert stats[("b", at(0))].total_distance_km is None
    gaps = {(r.device_id, r.hour): (r.seconds, r.data_gaps, r.has_gap)
            for r in rollups.data_gaps(valid(spark, WALK)).collect()}
    assert gaps[("a", at(0))] == (2, 3598, True)
    assert gaps[("a", at(3600))] == (2, 3598, True)
    assert gaps[("a", at(7200))] == (0, 3600, True)
    assert gaps[("a", at(10800))] == (1, 3599, True)
    assert gaps[("b", at(0))] == (1, 3599, True)


def test_walk_resample_fills_the_empty_hour(spark):
    out = {(r.device_id, r.bucket): (r.max_temperature, r.data_points)
           for r in rollups.resample(valid(spark, WALK), 3600).collect()}
    assert out[("a", at(7200))] == (None, 0)
    assert len([k for k in out if k[0] == "a"]) == 4 and len([k for k in out if k[0] == "b"]) == 1


def test_walk_distance_summary(spark):
    out = {(r.device_id, r.hour): (r.distance, r["count"])
           for r in rollups.hourly_distance_summary(movement.with_legs(valid(spark, WALK))).collect()}
    assert out[("a", at(0))] == ("111.20 km", 1)
    assert out[("a", at(3600))] == ("111.20 km", 2)
    assert out[("a", at(7200))] == ("0.00 km", 0)
    assert out[("b", at(0))] == ("0.00 km", 0)


def test_describe(spark):
    out = {r.device_id: r for r in profiling.temperature_describe(valid(spark, WALK)).collect()}
    a, b = out["a"], out["b"]
    assert (a["count"], a["mean"], a["min"], a["p25"], a["p50"], a["p75"], a["max"]) == (4, 27.5, 10, 17.5, 25, 35, 50)
    assert a["std"] == pytest.approx(17.078251, abs=1e-6)
    assert b["std"] is None


DISTANCES = [((0, 0), (0, 1), 111.195084, 111.194927, 6371.000000),
             ((60, 0), (60, 1), 55.597013, 55.596934, 6042.030672),
             ((0, 179.5), (0, -179.5), 111.195084, 111.194927, 5469.105254),
             ((0, 0), (90, 0), 10007.557535, 10007.543398, 12967.569711),
             ((0, 0), (0, 180), 20015.115070, 20015.086796, 14095.034169)]


@pytest.mark.parametrize("a, b, great, cosine, legacy", DISTANCES)
def test_known_distances(spark, a, b, great, cosine, legacy):
    df = spark.createDataFrame([(float(a[0]), float(a[1]), float(b[0]), float(b[1]))], "p1 double, l1 double, p2 double, l2 double")
    args = [F.col("p1"), F.col("l1"), F.col("p2"), F.col("l2")]
    row = df.select(geo.great_circle_km(*args).alias("g"), geo.cosine_law_km(*args).alias("c"),
                    geo.legacy_cosine_law_km(*args).alias("l"),
                    geo.great_circle_km(F.col("p2"), F.col("l2"), F.col("p1"), F.col("l1")).alias("back")).first()
    assert row.g == pytest.approx(great, abs=1e-6)
    assert row.c == pytest.approx(cosine, abs=2e-4)
    assert row.l == pytest.approx(legacy, abs=1e-6)
    assert row.back == pytest.approx(row.g, abs=1e-9)


def test_equal_points_and_nulls(spark):
    df = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0), (None, 0.0, 0.0, 0.0)], "p1 double, l1 double, p2 double, l2 double")
    args = [F.col("p1"), F.col("l1"), F.col("p2"), F.col("l2")]
    rows = df.select(geo.great_circle_km(*args).alias("g"), geo.cosine_law_km(*args).alias("c"),
                     geo.legacy_cosine_law_km(*args).alias("l")).collect()
    assert rows[0].g == 0.0
    assert not math.isnan(rows[0].c) and rows[0].c < 2e-4
    assert not math.isnan(rows[0].l) and rows[0].l < 2e-4
    assert (rows[1].g, rows[1].c, rows[1].l) == (None, None, None)


def test_latest_keeps_the_tenth_leg(spark):
    rows = [("x", i * 10, 20, 0, i) for i in range(12)] + [("y", i * 10, 20, 1, i) for i in range(3)]
    typed = valid_readings(normalize_readings(raw(spark, rows), keep=("location", "time")))
    out = movement.latest_readings(typed, 10, "cosine").collect()
    x = [r for r in out if r.device_id == "x"]
    y = [r for r in out if r.device_id == "y"]
    assert len(x) == 10 and len(y) == 3
    assert x[0].time == str(BASE + 110) and x[-1].time == str(BASE + 20)
    assert x[-1].prev_location is not None and x[-1].distance_from_previous == pytest.approx(111.194927, abs=2e-4)
    assert y[-1].prev_location is None and y[-1].distance_from_previous is None


def test_ties_do_not_depend_on_input_order(spark):
    rows = [("t", 0, 20, 0, 0), ("t", 10, 21, 0, 1), ("t", 10, 22, 0, 2), ("t", 20, 23, 0, 3)]
    results = []
    for ordered in (rows, list(reversed(rows))):
        v = valid(spark, ordered)
        hourly = rollups.hourly_rollup(movement.with_legs(v)).first()
        gaps = rollups.data_gaps(v).first()
        results.append((round(hourly.distance, 6), hourly.data_points, gaps.seconds))
    assert results[0] == results[1]
    assert results[0][1:] == (4, 3)


def _probe_raw(spark, offsets):
    rows = [("p", BASE + o, 1.0, 90000.0, 100.0, 2.0, '{"latitude": "0", "longitude": "0"}') for o in offsets]
    return spark.createDataFrame(rows, PROBE_READINGS_RAW)


def test_probe_gaps_per_interval(spark):
    removed = {605, 700, 800, 900, 1000}
    offsets = list(range(0, 600)) + [o for o in range(600, 1200) if o not in removed] + [650, 1800]
    v = valid_readings(normalize_probes(_probe_raw(spark, offsets)))
    legged = movement.probe_legs(v, extra_carry=("ts",))
    out = {r.time_interval_end: (r.data_gaps, r.has_gap) for r in rollups.probe_rollup(legged, 600).collect()}
    assert out == {at(600): (0, False), at(1200): (5, True), at(1800): (600, True), at(2400): (599, True)}


def test_recent_window_is_strict(spark):
    rows = [("r", 1000 - 301, 1, 0, 0), ("r", 1000 - 300, 2, 0, 0), ("r", 1000 - 299, 3, 0, 0), ("r", 1000, 4, 0, 0)]
    kept = sorted(r.temperature for r in profiling.recent_readings(valid(spark, rows)).collect())
    assert kept == [3, 4]
    assert profiling.recent_readings(valid(spark, rows), as_of="now").count() == 0
    explicit = profiling.recent_readings(valid(spark, rows), as_of=at(1000 - 100))
    assert sorted(r.temperature for r in explicit.collect()) == [1, 2, 3, 4]


# Deliberately broken raw rows, made up for the test.
MALFORMED = [
    ("m1", 20, '{"latitude": "1.5", "longitude": "2', "1704067200"),
    ("m2", 20, '{"latitude": "x", "longitude": "2"}', "1704067200"),
    ("m3", 20, '{"latitude": "1", "longitude": "2"}', "x"),
    ("m4", 20, '{"latitude": "1"}', "1704067200"),
    ("m5", 20, '{"latitude": 1.5, "longitude": -2}', " 1704067200\t"),
    ("m6", 20, '  {"longitude":"2","latitude":"1", "accuracy_m": "5"}\n', "1704067200"),
    ("m7", 20, '{"latitude": "nan", "longitude": "2"}', "1.7e9"),
]


def test_malformed_rows(spark):
    df = spark.createDataFrame(MALFORMED, DEVICE_READINGS_RAW)
    q = {r.device_id: r.reasons for r in quarantine_readings(df).collect()}
    assert q == {"m1": ["bad_json"], "m2": ["bad_number"], "m3": ["bad_time"], "m7": ["bad_number", "bad_time"]}
    typed = {r.device_id: (r.ts, r.latitude, r.longitude) for r in normalize_readings(df).collect()}
    assert typed["m1"] == (at(0), None, None)
    assert typed["m4"] == (at(0), 1.0, None)
    assert typed["m5"] == (at(0), 1.5, -2.0)
    assert typed["m6"] == (at(0), 1.0, 2.0)
    assert typed["m7"][0] is None
    with pytest.raises(Exception):
        normalize_readings(df, strict=True).collect()
    clean = df.where(F.col("device_id").isin("m4", "m5", "m6"))
    assert normalize_readings(clean, strict=True).count() == 3


def test_labels_stay_with_their_devices(spark):
    rows = [("z", 0, 40, 0, 0), ("a", 10, 11, 0, 0), ("z", 3700, 41, 0, 0)]
    resampled = rollups.resample(valid(spark, rows), 3600)
    wide = {r.bucket: (r.device_1, r.device_2) for r in reshape.wide_by_device(resampled, ["a", "z"], "max_temperature").collect()}
    assert wide == {at(0): (11.0, 40.0), at(3600): (None, 41.0)}
    counts = {r.bucket: (r.device_1, r.device_2, r.device_3)
              for r in reshape.wide_by_device(resampled, ["a", "z", "none"], "data_points").collect()}
    assert counts == {at(0): (1, 1, None), at(3600): (None, 1, None)}
    long = sorted((r.device_id, r.max_temperature) for r in reshape.long_non_empty(resampled).collect())
    assert long == [("a", 11.0), ("z", 40.0), ("z", 41.0)]
    wide_df = reshape.wide_by_device(resampled, ["a", "z"], "max_temperature")
    back = sorted((r.bucket, r.device_id, r.max_temperature)
                  for r in reshape.wide_to_long(wide_df, ["a", "z"], "max_temperature").collect())
    assert back == [(at(0), "a", 11.0), (at(0), "z", 40.0), (at(3600), "z", 41.0)]


def test_empty_inputs_keep_their_schemas(spark):
    empty = spark.createDataFrame([], DEVICE_READINGS_RAW)
    v = valid_readings(normalize_readings(empty))
    assert rollups.hourly_rollup(movement.with_legs(v)).count() == 0
    assert rollups.resample(v, 60).count() == 0
    target = spark.createDataFrame([], "id bigint, device_id string, hour timestamp, max_temperature double, "
                                       "data_points bigint, distance double")
    mark = targets.high_water_mark(target).collect()
    assert len(mark) == 1 and mark[0].last_hour is None and mark[0].last_hour_text is None


def test_split_tables_hold_every_row_once(spark, scratch):
    from fleetpulse.plans import etl

    df = spark.createDataFrame(MALFORMED, DEVICE_READINGS_RAW)
    readings, quarantine = etl.store_device_readings(df, f"{scratch}/devices")
    kept = spark.read.parquet(readings)
    rejected = spark.read.parquet(quarantine)
    assert kept.count() + rejected.count() == len(MALFORMED)
    assert sorted(r.device_id for r in rejected.collect()) == ["m1", "m2", "m3", "m7"]
    assert kept.columns == ["device_id", "ts", "temperature", "latitude", "longitude"]

    probes = spark.createDataFrame(
        [("p", BASE, 1.0, 2.0, 3.0, 4.0, '{"latitude": "1", "longitude": "2"}'),
         ("p", BASE + 1, 1.0, 2.0, 3.0, 4.0, '{"latitude": "1", "longit'),
         ("p", BASE + 2, 1.0, 2.0, 3.0, 4.0, '{"longitude": 2, "latitude": "x"}')], PROBE_READINGS_RAW)
    readings, quarantine = etl.store_probe_readings(probes, f"{scratch}/probes")
    assert spark.read.parquet(readings).count() == 1
    reasons = sorted(tuple(r.reasons) for r in spark.read.parquet(quarantine).collect())
    assert reasons == [("bad_json",), ("bad_number",)]


def test_latest_readings_leaves_old_rows_out_before_sorting(spark):
    """Made-up devices: one with a reading a second, one with few; only the first has rows that can't count."""
    rows = spark.sql("""select 'busy' as device_id, timestamp_seconds(id) as ts from range(3600)
                        union all select 'rare', timestamp_seconds(id * 86400) from range(11)""")
    kept = movement._without_older(rows, 11).groupBy("device_id").agg(F.count("*"), F.min(F.unix_seconds("ts"))).collect()
    assert {row[0]: tuple(row[1:]) for row in kept} == {"busy": (60, 3540), "rare": (11, 0)}
