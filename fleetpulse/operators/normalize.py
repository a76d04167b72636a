"""Raw telemetry to typed time series, and the quarantine of rows that fail parsing.

Lenient mode turns unparseable values into nulls; strict mode fails the job on
the first row the quarantine would list. Both are one narrow projection, so the
scan is read once and no shuffle is involved.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.parsing import (
    EPOCH_DIGITS_PATTERN,
    canonical_position,
    coordinate_fault,
    coordinate_value,
    epoch_text_fault,
    epoch_text_seconds,
    holdable_seconds,
    position_object,
)

READING_COLUMNS = ["device_id", "ts", "temperature", "latitude", "longitude"]
PROBE_COLUMNS = ["device_id", "ts", "temperature", "air_pressure", "height", "wind_speed",
                 "latitude", "longitude"]

# Order w of one device's valid readings, and order p of one probe's.
READING_ORDER = ["ts", "latitude", "longitude", "temperature"]
PROBE_ORDER = ["ts", "latitude", "longitude", "temperature", "air_pressure", "height", "wind_speed"]


def _parsed(raw: DataFrame, position: str, time_text: str | None) -> DataFrame:
    """Raw columns plus the parsed position object and, for text times, the stripped time.

    A separate projection, so each row's JSON is parsed once however many
    expressions read the result. Keys that occur twice are let through, as other JSON readers do.
    """
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    extra = [position_object(F.col(position)).alias("_pos")]
    if time_text is not None:
        extra.append(epoch_text_seconds(F.col(time_text)).alias("_seconds"))
    return raw.select("*", *extra)


def _position_faults(position: str):
    obj = F.col("_pos")
    bad_json = F.col(position).isNotNull() & obj.isNull()
    bad_number = obj.isNotNull() & (coordinate_fault(obj["latitude"]) | coordinate_fault(obj["longitude"]))
    return obj, bad_json, F.coalesce(bad_number, F.lit(False))


def _time_fault() -> Column:
    return epoch_text_fault(F.col("time"))


def _time_seconds() -> Column:
    return F.col("_seconds")


def _reasons(*flags) -> Column:
    return F.array_compact(F.array(*[F.when(flag, F.lit(name)) for name, flag in flags]))


def _fail_on(rows: DataFrame, faulty: Column, message: str, shown: str) -> DataFrame:
    """Fails the job on a faulty row. A filter, so it runs whichever columns are read later."""
    error = F.raise_error(F.concat(F.lit(message), F.coalesce(F.col(shown), F.lit("")))).cast("boolean")
    return rows.where(F.when(F.coalesce(faulty, F.lit(False)), error).otherwise(F.lit(True)))


def normalize_readings(raw: DataFrame, strict: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed device readings: device_id, ts, temperature, latitude, longitude.

    One row per input row. ``ts`` comes from digit-only time text (white space
    around it allowed); coordinates come from a JSON object's ``latitude`` and
    ``longitude`` given as numbers or as strings holding finite decimal numbers.
    ``keep`` names raw columns (``location``, ``time``) passed through as stored.
    """
    obj, bad_json, bad_number = _position_faults("location")
    ts = F.timestamp_seconds(_time_seconds())
    parsed = _parsed(raw, "location", "time")
    if strict:
        parsed = _fail_on(parsed, bad_json | bad_number | _time_fault(), "malformed device reading: ", "location")
    return parsed.select(
        F.col("device_id"),
        ts.alias("ts"),
        F.col("temperature"),
        coordinate_value(obj["latitude"]).alias("latitude"),
        coordinate_value(obj["longitude"]).alias("longitude"),
        *keep,
    )


def _certainly_good_reading() -> Column:
    """True for canonical rows, which cannot be faulty.

    The cheap test short-circuits the full checks, which the optimizer inlines
    into filters, for nearly every row.
    """
    return canonical_position(F.col("location")) & F.coalesce(F.col("time").rlike(EPOCH_DIGITS_PATTERN), F.lit(False))


def quarantine_readings(raw: DataFrame) -> DataFrame:
    """Raw device rows that strict parsing rejects, as stored, with their reasons."""
    _, bad_json, bad_number = _position_faults("location")
    bad_time = _time_fault()
    return (_parsed(raw, "location", "time")
            .where(~_certainly_good_reading() & (bad_json | bad_number | bad_time))
            .select("device_id", "temperature", "location", "time",
                    _reasons(("bad_json", bad_json), ("bad_number", bad_number),
                             ("bad_time", bad_time)).alias("reasons")))


def split_readings(raw: DataFrame):
    """Both outputs of strict parsing: (typed rows strict mode accepts, quarantined raw rows).

    Accepted rows include those with a null device_id or time; they are typed,
    not rejected.
    """
    obj, bad_json, bad_number = _position_faults("location")
    accepted = (_parsed(raw, "location", "time")
                .where(_certainly_good_reading() | ~(bad_json | bad_number | _time_fault()))
                .select(F.col("device_id"), F.timestamp_seconds(_time_seconds()).alias("ts"), F.col("temperature"),
                        coordinate_value(obj["latitude"]).alias("latitude"),
                        coordinate_value(obj["longitude"]).alias("longitude")))
    return accepted, quarantine_readings(raw)


def valid_readings(readings: DataFrame) -> DataFrame:
    """Typed rows that can be placed in a device's series: non-null device and time."""
    return readings.where(F.col("device_id").isNotNull() & F.col("ts").isNotNull())


def normalize_probes(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Typed probe readings: device_id, ts, the four measures, latitude, longitude."""
    obj, bad_json, bad_number = _position_faults("position")
    ts = F.timestamp_seconds(holdable_seconds(F.col("time")))
    parsed = _parsed(raw, "position", None)
    if strict:
        parsed = _fail_on(parsed, bad_json | bad_number, "malformed probe position: ", "position")
    return parsed.select(
        F.col("device_id"),
        ts.alias("ts"),
        "temperature", "air_pressure", "height", "wind_speed",
        coordinate_value(obj["latitude"]).alias("latitude"),
        coordinate_value(obj["longitude"]).alias("longitude"),
    )


def quarantine_probes(raw: DataFrame) -> DataFrame:
    """Raw probe rows whose position strict parsing rejects, as stored, with their reasons."""
    _, bad_json, bad_number = _position_faults("position")
    return (_parsed(raw, "position", None)
            .where(~canonical_position(F.col("position")) & (bad_json | bad_number))
            .select("device_id", "time", "temperature", "air_pressure", "height", "wind_speed", "position",
                    _reasons(("bad_json", bad_json), ("bad_number", bad_number)).alias("reasons")))


def split_probes(raw: DataFrame):
    """Both outputs of strict probe parsing: (typed rows strict mode accepts, quarantined raw rows)."""
    obj, bad_json, bad_number = _position_faults("position")
    flagged = _parsed(raw, "position", None).select(
        "*", _reasons(("bad_json", bad_json), ("bad_number", bad_number)).alias("reasons"))
    accepted = (flagged
                .where(F.size("reasons") == 0)
                .select(F.col("device_id"), F.timestamp_seconds(holdable_seconds(F.col("time"))).alias("ts"),
                        "temperature", "air_pressure", "height", "wind_speed",
                        coordinate_value(obj["latitude"]).alias("latitude"),
                        coordinate_value(obj["longitude"]).alias("longitude")))
    rejected = (flagged
                .where(F.size("reasons") > 0)
                .select("device_id", "time", "temperature", "air_pressure", "height", "wind_speed", "position",
                        "reasons"))
    return accepted, rejected
