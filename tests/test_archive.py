"""The archive and its side tables equal ones built at once, and a refresh reads only the days it touches.

Rows are made up for the tests; offsets are seconds after 2024-01-01 00:00:00 UTC.
"""

import datetime
import glob
import random

from fleetpulse.operators import movement, rollups
from fleetpulse.operators.normalize import normalize_readings, valid_readings
from fleetpulse.plans import archive
from fleetpulse.plans.etl import read_hourly_target
from fleetpulse.schemas import DEVICE_READINGS_RAW

BASE, DAY = 1704067200, 86400


def raw(spark, rows):
    out = [(d, t, f'{{"latitude": "{la}", "longitude": "{lo}"}}', str(BASE + o)) for d, o, t, la, lo in rows]
    return spark.createDataFrame(out, DEVICE_READINGS_RAW)


def rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in df.collect()), key=repr)


def test_a_refresh_reads_only_the_days_it_touches(spark, scratch):
    """The files of the first days are overwritten with junk, which a refresh of later days must not notice."""
    log = [("a", day * DAY + hour * 3600, 20, day, hour) for day in range(4) for hour in (1, 5)]
    archive.refresh_archive(spark, raw(spark, log), scratch)
    for day in ("01", "02", "03"):
        for file in glob.glob(f"{scratch}/readings/*/day=2024-01-{day}/*.parquet"):
            with open(file, "wb") as junk:
                junk.write(b"not a table")
    late = [("a", 3 * DAY + 2 * 3600, 30, 9, 9), ("a", 9 * DAY, 30, 1, 1)]
    archive.refresh_archive(spark, raw(spark, late), scratch)
    readings = valid_readings(normalize_readings(raw(spark, log + late)))
    assert rounded(read_hourly_target(spark, scratch)) == rounded(rollups.hourly_rollup(movement.with_legs(readings)))
    assert archive.archived_readings(spark, scratch, datetime.date(2024, 1, 4)).count() == 4
    assert archive.archived_readings(spark, scratch, "2024-01-04", "2024-01-04").count() == 3


def test_finding_repeats_adds_no_shuffle_to_the_legs(spark):
    valid = valid_readings(normalize_readings(raw(spark, [("a", 0, 10, 1, 1), ("a", 0, 10, 1, 1), ("a", 9, 10, 1, 2)])))
    shuffles = lambda rows: movement.with_legs(rows)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    distinct = archive._distinct_in_chunks(valid)
    assert distinct.count() == 2
    assert shuffles(distinct.drop("day")) == shuffles(valid)
