"""The chunked previous-row operator equals a plain per-key lag, whatever the chunking."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.operators.normalize import READING_ORDER
from fleetpulse.operators.sequence import with_previous

SCHEMA = "device_id string, ts timestamp, temperature int, latitude double, longitude double"


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    base = 1748736000
    # One hot device with most rows, a few quiet ones, long silences, repeated
    # seconds, exact repeats and null coordinates.
    for device, n in (("hot", 600), ("quiet", 40), ("lone", 1), ("gappy", 30)):
        t = base + rnd.randint(0, 50)
        for _ in range(n):
            t += rnd.choice([0, 0, 1, 1, 2, 5, 13, 400, 90000]) if device == "gappy" else rnd.choice([0, 1, 1, 2, 3])
            lat = None if rnd.random() < 0.05 else round(rnd.uniform(-1, 1), 3)
            lon = None if rnd.random() < 0.05 else round(rnd.uniform(-1, 1), 3)
            temp = None if rnd.random() < 0.05 else rnd.randint(10, 50)
            row = (device, t, temp, lat, lon)
            rows.append(row)
            if rnd.random() < 0.03:
                rows.append(row)
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "device_id string, sec long, temperature int, latitude double, longitude double")
    return df.select("device_id", F.timestamp_seconds("sec").alias("ts"), "temperature", "latitude", "longitude")


@pytest.mark.parametrize("chunk, block", [(60, 86400), (7, 35), (1, 3), (3600, 7200)])
@pytest.mark.parametrize("seed", [1, 2])
def test_equals_plain_lag(spark, chunk, block, seed):
    df = _frame(spark, _rows(seed)).repartition(5)
    ours = with_previous(df, ["device_id"], READING_ORDER, ["latitude", "longitude"],
                         chunk_seconds=chunk, block_seconds=block)
    w = Window.partitionBy("device_id").orderBy(*READING_ORDER)
    plain = df.withColumns({"prev_latitude": F.lag("latitude").over(w),
                            "prev_longitude": F.lag("longitude").over(w)})
    cols = ["device_id", "ts", "temperature", "latitude", "longitude", "prev_latitude", "prev_longitude"]
    assert sorted(map(tuple, ours.select(cols).collect()), key=repr) == \
        sorted(map(tuple, plain.select(cols).collect()), key=repr)


def test_first_row_of_each_device_has_no_previous(spark):
    df = _frame(spark, [("a", 100, 1, 0.0, 0.0), ("a", 200, 2, 1.0, 1.0), ("b", 50, 3, 5.0, 5.0)])
    out = {(r.device_id, r.temperature): (r.prev_latitude, r.prev_longitude)
           for r in with_previous(df, ["device_id"], READING_ORDER, ["latitude", "longitude"]).collect()}
    assert out == {("a", 1): (None, None), ("a", 2): (0.0, 0.0), ("b", 3): (None, None)}


def test_order_must_start_with_time(spark):
    df = _frame(spark, [("a", 100, 1, 0.0, 0.0)])
    with pytest.raises(ValueError):
        with_previous(df, ["device_id"], ["latitude", "ts"], ["latitude"])
