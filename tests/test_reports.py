"""Fleet and flight reports, and parsing of unusual texts, on hand-made rows with known answers.

Offsets are seconds after 2024-01-01 00:00:00 UTC.
"""

import datetime
import random

import pytest

from fleetpulse.operators import fleet, movement, profiling, reshape, rollups, summaries
from fleetpulse.operators.normalize import normalize_probes, normalize_readings, quarantine_readings, valid_readings
from fleetpulse.schemas import DEVICE_READINGS_RAW, PROBE_READINGS_RAW

BASE = 1704067200
DEGREE = 111195.08  # metres


def at(seconds):
    return datetime.datetime(2024, 1, 1) + datetime.timedelta(seconds=seconds)


def readings(spark, rows):
    raw = [(d, t, f'{{"latitude": "{la}", "longitude": "{lo}"}}', str(BASE + s)) for d, s, t, la, lo in rows]
    return valid_readings(normalize_readings(spark.createDataFrame(raw, DEVICE_READINGS_RAW)))


def one_time(spark, time, location='{"latitude": "1", "longitude": "2"}'):
    return spark.createDataFrame([("a", 1, location, time)], DEVICE_READINGS_RAW)


@pytest.mark.parametrize("time, seconds", [
    ("0000001704067200", 1704067200), ("1704067200000", 1704067200000), (" 5\t", 5), ("5 ", None), ("9" * 30, None), ("", None)])
def test_times(spark, time, seconds):
    typed = normalize_readings(one_time(spark, time)).selectExpr("unix_seconds(ts) AS s").first()
    assert typed.s == seconds


def test_coordinates_and_repeated_keys(spark):
    typed = normalize_readings(one_time(spark, "1", '{"x": 1, "x": 2, "latitude": "1.5", "longitude": "2"}')).first()
    assert (typed.latitude, typed.longitude) == (1.5, 2)
    for text in ("1.5\\n", "1.5 ", "x"):
        location = f'{{"latitude": "{text}", "longitude": 2}}'
        assert normalize_readings(one_time(spark, "1", location)).first().latitude is None
        assert quarantine_readings(one_time(spark, "1", location)).first().reasons == ["bad_number"]


def test_an_endless_coordinate_is_quarantined(spark):
    location = f'{{"latitude": "{"9" * 400}", "longitude": "2"}}'
    assert normalize_readings(one_time(spark, "1", location)).first().latitude is None
    assert quarantine_readings(one_time(spark, "1", location)).first().reasons == ["bad_number"]


def test_strict_mode_fails_whatever_is_read(spark):
    with pytest.raises(Exception, match="malformed device reading"):
        normalize_readings(one_time(spark, "x"), strict=True).count()


def test_a_probe_time_beyond_timestamps_is_null(spark):
    raw = spark.createDataFrame([("p", BASE * 10**6, None, None, None, None, None), ("p", BASE, None, None, None, None, None)], PROBE_READINGS_RAW)
    assert sorted(str(r.ts) for r in normalize_probes(raw).collect()) == ["2024-01-01 00:00:00", "None"]


def test_approximate_quartiles_stand_at_nearest_ranks(spark):
    rows = [(f"d{n}", s, s, 0, 0) for n in (1, 2, 4, 17, 49, 128, 300) for s in range(n)]
    for row in profiling.temperature_describe(readings(spark, rows), exact=False).collect():
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert abs(value - (row["count"] - 1) * q) <= max(0.5, 0.01 * row["count"])


def test_wide_table_always_has_the_listed_columns(spark):
    resampled = rollups.resample(readings(spark, [("a", 0, 5, 0, 0)]), 3600)
    wide = reshape.wide_by_device(resampled, ["a", None, None], "max_temperature")
    assert wide.columns == ["bucket", "device_1", "device_2", "device_3"]
    assert [tuple(r)[1:] for r in wide.collect()] == [(5, None, None)]


def test_daily_distance(spark):
    rows = [("a", 0, 1, 0, 0), ("a", 3600, None, 0, 1), ("a", 86400, 3, 0, 3), ("b", 5, None, 0, 0)]
    daily = fleet.daily_distance(rollups.hourly_rollup(movement.with_legs(readings(spark, rows)))).collect()
    day = datetime.date(2024, 1, 1)
    assert sorted((r.device_id, r.day, round(r.distance_km), r.active_hours, r.data_points) for r in daily) == [
        ("a", day, 111, 2, 1), ("a", day + datetime.timedelta(1), 222, 1, 1), ("b", day, 0, 1, 0)]


def test_heatmap_and_jumps(spark):
    rows = [("a", 0, 10, 41.53, -0.1), ("a", 10, 20, 41.6, -0.01), ("b", 20, None, 41.5, -0.25), ("b", 30, 5, 0, 0),
            ("b", 40, 5, 10, 180), ("b", 50, 7, 95, 0)]
    cells = fleet.position_heatmap(readings(spark, rows)).collect()
    assert sorted(tuple(r)[1:] for r in cells) == [(10.0, -180.0, 1, 1, 5.0), (41.5, -0.25, 2, 3, 15.0)]
    walk = readings(spark, [("a", 0, 1, 0, 0), ("a", 1000, 1, 0, 1), ("a", 2000, 1, 0, 1.1), ("a", 2000, 1, 0, 1.1)])
    jumps = fleet.position_jumps(walk, 100.0).collect()
    assert [(r.ts, r.seconds, round(r.speed)) for r in jumps] == [(at(1000), 1000, 111)]


def test_daily_temperatures_come_from_hourly_summaries(spark):
    pick = random.Random(6)
    rows = [(f"d{pick.randrange(30)}", pick.randrange(3 * 86400), pick.choice([None, *range(-20, 60)]), 0, 0) for _ in range(9000)]
    rows = [(d, s, t if s < 2 * 86400 else None, la, lo) for d, s, t, la, lo in rows]
    stored = summaries.hourly_summaries(readings(spark, rows))
    for row in summaries.daily_distribution(stored).collect():
        day = (row.day - datetime.date(2024, 1, 1)).days
        seen = sorted(t for _, s, t, _, _ in rows if s // 86400 == day and t is not None)
        assert row.devices == len({d for d, s, *_ in rows if s // 86400 == day}) and row.data_points == len(seen)
        if not seen:
            assert (row.min_temperature, row.p50, row.avg_temperature) == (None, None, None)
            continue
        assert (row.min_temperature, row.max_temperature) == (seen[0], seen[-1])
        assert row.avg_temperature == pytest.approx(sum(seen) / len(seen))
        for share, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            ranks = [rank for rank, t in enumerate(seen) if t == value]
            target = (len(seen) - 1) * share
            assert ranks and max(ranks[0] - target, target - ranks[-1], 0) <= 0.02 * len(seen)
