"""Laws of the stored rollups: incremental equals full, a re-run changes nothing, lookback repairs late rows.

Rows are made up for the tests; offsets are seconds after 2024-01-01 00:00:00 UTC.
"""

import datetime
import uuid

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import movement, rollups
from fleetpulse.operators.normalize import normalize_probes, normalize_readings, valid_readings
from fleetpulse.operators.profiling import hour_tails
from fleetpulse.plans import etl
from fleetpulse.schemas import DEVICE_READINGS_RAW, PROBE_READINGS_RAW

BASE = 1704067200
WALK = [("a", 3598, 10, 0, 0), ("a", 3599, 30, 0, 1), ("a", 3600, 20, 0, 2), ("a", 3601, None, 0, 2),
        ("a", 10800, 50, 1, 2), ("b", 1800, 25, 10, 20)]


def raw(spark, rows):
    out = [(d, t, f'{{"latitude": "{la}", "longitude": "{lo}"}}', str(BASE + o)) for d, o, t, la, lo in rows]
    return spark.createDataFrame(out, DEVICE_READINGS_RAW)


def rows_of(df):
    return sorted((r.device_id, r.hour, r.max_temperature, r.data_points, round(r.distance, 6)) for r in df.collect())


def full(spark, rows):
    return rollups.hourly_rollup(movement.with_legs(valid_readings(normalize_readings(raw(spark, rows)))))


def test_incremental_equals_full_and_rerun_changes_nothing(spark, scratch):
    target = f"{scratch}/target"
    etl.refresh_hourly_target(spark, raw(spark, [r for r in WALK if r[1] <= 3600]), target)
    for _ in range(2):
        etl.refresh_hourly_target(spark, raw(spark, WALK), target)
    stored = etl.read_hourly_target(spark, target)
    assert rows_of(stored) == rows_of(full(spark, WALK))
    assert stored.groupBy("device_id", "hour").count().where("count > 1").count() == 0
    hour1 = [r for r in stored.collect() if r.device_id == "a" and r.hour == datetime.datetime(2024, 1, 1, 1)]
    assert round(hour1[0].distance, 2) == 111195.08


def test_a_late_reading_before_the_cut_starts_the_next_leg(spark, scratch):
    target = f"{scratch}/target"
    etl.refresh_hourly_target(spark, raw(spark, WALK), target)
    late = WALK + [("a", 10000, 40, 0.5, 2)]
    etl.refresh_hourly_target(spark, raw(spark, late), target)
    hour3 = [r for r in rows_of(etl.read_hourly_target(spark, target)) if r[1] == datetime.datetime(2024, 1, 1, 3)]
    assert hour3 == [r for r in rows_of(full(spark, late)) if r[1] == datetime.datetime(2024, 1, 1, 3)]
    assert round(hour3[0][4]) == 55598


def test_backfill_replaces_whole_hours_from_its_start(spark, scratch):
    target = f"{scratch}/target"
    made_up = [("gone", 3600 * h, 10, 0, 0) for h in range(4)]
    etl.refresh_hourly_target(spark, raw(spark, WALK + made_up), target)
    # From 00:30 on: the hour from 00:00 stays, later hours without readings disappear.
    etl.refresh_hourly_target(spark, raw(spark, WALK), target, backfill_start=BASE + 1800)
    stored = rows_of(etl.read_hourly_target(spark, target))
    assert [r[1].hour for r in stored if r[0] == "gone"] == [0]
    assert [r for r in stored if r[0] != "gone"] == rows_of(full(spark, WALK))
    # A start before the first reading replaces everything.
    etl.refresh_hourly_target(spark, raw(spark, WALK), target, backfill_start=BASE - 86400)
    assert rows_of(etl.read_hourly_target(spark, target)) == rows_of(full(spark, WALK))


def test_lookback_picks_up_late_rows(spark, scratch):
    target = f"{scratch}/target"
    etl.refresh_hourly_target(spark, raw(spark, WALK), target)
    late = WALK + [("a", 7000, 44, 0.5, 2)]
    etl.refresh_hourly_target(spark, raw(spark, late), target)
    stored = {(r.device_id, r.hour): r for r in etl.read_hourly_target(spark, target).collect()}
    assert (("a", datetime.datetime(2024, 1, 1, 1))) in stored
    assert stored[("a", datetime.datetime(2024, 1, 1, 1))].data_points == 1
    etl.refresh_hourly_target(spark, raw(spark, late), target, lookback_hours=2)
    assert rows_of(etl.read_hourly_target(spark, target)) == rows_of(full(spark, late))


def test_hour_tails_hold_each_hours_last_reading(spark):
    tails = hour_tails(valid_readings(normalize_readings(raw(spark, WALK)))).collect()
    at = lambda seconds: datetime.datetime(2024, 1, 1) + datetime.timedelta(seconds=seconds)
    assert sorted((r.device_id, r.hour, r.ts, r.temperature) for r in tails) == [
        ("a", at(0), at(3599), 30), ("a", at(3600), at(3601), None), ("a", at(10800), at(10800), 50), ("b", at(0), at(1800), 25)]


def test_adopting_a_legacy_target_keeps_the_latest_id(spark, scratch):
    legacy = spark.createDataFrame(
        [(1, "a", datetime.datetime(2024, 1, 1, 0), 1.0, 1, 1.0),
         (2, "a", datetime.datetime(2024, 1, 1, 0), 2.0, 2, 2.0),
         (3, "b", datetime.datetime(2024, 1, 1, 0), 3.0, 3, 3.0)],
        "id bigint, device_id string, hour timestamp, max_temperature double, data_points bigint, distance double")
    target = f"{scratch}/target"
    etl.adopt_legacy_target(legacy, target)
    stored = sorted((r.device_id, r.max_temperature) for r in etl.read_hourly_target(spark, target).collect())
    assert stored == [("a", 2.0), ("b", 3.0)]


def probes_raw(spark, offsets):
    rows = [("p", BASE + o, float(o % 7), 90000.0, float(o), 2.0,
             f'{{"latitude": "{o / 1000}", "longitude": "0"}}') for o in offsets]
    return spark.createDataFrame(rows, PROBE_READINGS_RAW)


def batch_probe_rows(spark, raw_probes, as_of=None):
    valid = valid_readings(normalize_probes(raw_probes))
    out = []
    for minutes, rows in etl.probe_rollups_from(valid).items():
        if as_of is not None:
            rows = rows.where(F.unix_seconds("time_interval_end") <= as_of)
        out += [(minutes,) + tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows.collect()]
    return sorted(out, key=repr)


def store_rows(spark, store):
    df = etl.read_probe_store(spark, store)
    cols = ["interval_minutes"] + [c for c in df.columns if c != "interval_minutes"]
    return sorted([tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.select(cols).collect()],
                  key=repr)


OFFSETS = [o for o in range(0, 5400) if o % 97 != 0] + [1200, 1200]


def test_scheduled_refresh_stores_each_interval_once(spark, scratch):
    store = f"{scratch}/store"
    raw_probes = probes_raw(spark, OFFSETS)
    for run in (1500, 3000, 3000, 4200):
        etl.refresh_probe_rollups(spark, raw_probes, store, BASE + run)
    assert store_rows(spark, store) == batch_probe_rows(spark, raw_probes, BASE + 4200)


def test_upsert_twice_changes_nothing_and_backfill_repairs(spark, scratch):
    store = f"{scratch}/store"
    raw_probes = probes_raw(spark, OFFSETS)
    etl.upsert_probe_rollups(spark, raw_probes, store)
    once = store_rows(spark, store)
    etl.upsert_probe_rollups(spark, raw_probes, store)
    assert store_rows(spark, store) == once == batch_probe_rows(spark, raw_probes)
    more = probes_raw(spark, OFFSETS + [2000, 4000])
    etl.probe_rollup_backfill_into(spark, more, store, BASE + 1800)
    assert store_rows(spark, store) == batch_probe_rows(spark, more)


def test_refresh_fills_a_silence_that_crosses_a_run(spark, scratch):
    store = f"{scratch}/store"
    offsets = [0, 1, 2, 2400, 2401, 9000]
    for run in (1200, 2000, 3000, 9600):
        seen = probes_raw(spark, [o for o in offsets if o <= run])
        etl.refresh_probe_rollups(spark, seen, store, BASE + run)
    assert store_rows(spark, store) == batch_probe_rows(spark, probes_raw(spark, offsets), BASE + 9600)
