"""Reference SQL for DuckDB that states what each batch job returns.

Each constant is one self-contained query over the stored tables registered as
views named ``device_readings``, ``probe_readings`` and ``aggregated_data``.
They are written from the job definitions, independently of the Spark plans,
and the tests compare every job with its constant. Timestamps are naive UTC.
"""

# Digits-only time text and decimal coordinate text, as the parsers define them.
_DIGITS = "[0-9]+"
_DECIMAL = "[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def _coordinate(text: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{_DECIMAL}') AND isfinite(TRY_CAST({text} AS DOUBLE)) "
            f"THEN TRY_CAST({text} AS DOUBLE) END")


def _coordinate_fault(text: str) -> str:
    return f"({text} IS NOT NULL AND ({_coordinate(text)}) IS NULL)"


def _is_object(col: str) -> str:
    return f"coalesce(CASE WHEN json_valid({col}) THEN json_type({col}) END = 'OBJECT', false)"


# Device readings parsed: raw columns, stripped time, coordinate texts and fault flags.
_DEVICE_PARSED = f"""
device_fields AS (
    SELECT device_id, temperature, location, time,
           regexp_replace(time, '^\\s+|\\s+$', '', 'g') AS _t,
           {_is_object('location')} AS _obj
    FROM device_readings
),
device_parsed AS (
    SELECT *,
           CASE WHEN _obj THEN json_extract_string(location, '$.latitude') END AS _lat_t,
           CASE WHEN _obj THEN json_extract_string(location, '$.longitude') END AS _lon_t,
           CASE WHEN regexp_full_match(_t, '{_DIGITS}') AND TRY_CAST(_t AS HUGEINT) <= 9223372036854 THEN TRY_CAST(_t AS BIGINT) END AS _sec0
    FROM device_fields
),
readings AS (
    SELECT device_id,
           make_timestamp(_sec0 * 1000000) AS ts,
           _sec0 AS sec,
           temperature,
           {_coordinate('_lat_t')} AS latitude,
           {_coordinate('_lon_t')} AS longitude,
           location, time
    FROM device_parsed
),
valid AS (
    SELECT * FROM readings WHERE device_id IS NOT NULL AND ts IS NOT NULL
)"""

_ORDER_W = "ts NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST, temperature NULLS FIRST"
_ORDER_W_DESC = "ts DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST, temperature DESC NULLS LAST"


def _great_circle(la1, lo1, la2, lo2, radius=6371.009):
    p1, p2 = f"radians({la1})", f"radians({la2})"
    dl = f"(radians({lo2}) - radians({lo1}))"
    y = (f"sqrt(pow(cos({p2}) * sin({dl}), 2) + "
         f"pow(cos({p1}) * sin({p2}) - sin({p1}) * cos({p2}) * cos({dl}), 2))")
    x = f"(sin({p1}) * sin({p2}) + cos({p1}) * cos({p2}) * cos({dl}))"
    return f"(atan2({y}, {x}) * {radius})"


def _clamped_acos(c):
    return f"acos(CASE WHEN {c} > 1 THEN 1.0 WHEN {c} < -1 THEN -1.0 ELSE {c} END)"


def _cosine(la1, lo1, la2, lo2):
    c = (f"(sin(radians({la1})) * sin(radians({la2})) + cos(radians({la1})) * cos(radians({la2})) "
         f"* cos(radians({lo1}) - radians({lo2})))")
    return f"({_clamped_acos(c)} * 6371.0)"


def _legacy(la1, lo1, la2, lo2):
    c = f"(sin({la1}) * sin({la2}) + cos({la1}) * cos({la2}) * cos({lo1} - {lo2}))"
    return f"({_clamped_acos(c)} * 6371.0)"


_FORMULA = {"great_circle": _great_circle, "cosine": _cosine, "legacy": _legacy}


def _legs(formula: str) -> str:
    leg = _FORMULA[formula]("prev_latitude", "prev_longitude", "latitude", "longitude")
    return f"""
prev AS (
    SELECT *, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude
    FROM valid
    WINDOW w AS (PARTITION BY device_id ORDER BY {_ORDER_W})
),
legs AS (
    SELECT *, {leg} AS leg FROM prev
)"""


def _grid(agg: str, width: int, suffix: str = "") -> str:
    """Every bucket start from each device's first to last bucket ``b`` of ``agg``."""
    return f"""
spans{suffix} AS (SELECT device_id, min(b) AS f, max(b) AS l FROM {agg} GROUP BY device_id),
grid{suffix} AS (SELECT device_id, unnest(generate_series(f, l, {width})) AS b FROM spans{suffix})"""


READINGS_NORMALIZED_SQL = f"""WITH {_DEVICE_PARSED}
SELECT device_id, ts, temperature, latitude, longitude FROM readings"""

READINGS_QUARANTINE_SQL = f"""WITH {_DEVICE_PARSED},
flags AS (
    SELECT device_id, temperature, location, time,
           (location IS NOT NULL AND NOT _obj) AS bad_json,
           (_obj AND ({_coordinate_fault('_lat_t')} OR {_coordinate_fault('_lon_t')})) AS bad_number,
           (time IS NOT NULL AND NOT coalesce(regexp_full_match(_t, '{_DIGITS}'), false)) AS bad_time
    FROM device_parsed
)
SELECT device_id, temperature, location, time,
       list_filter([CASE WHEN bad_json THEN 'bad_json' END,
                    CASE WHEN bad_number THEN 'bad_number' END,
                    CASE WHEN bad_time THEN 'bad_time' END], lambda x: x IS NOT NULL) AS reasons
FROM flags WHERE bad_json OR bad_number OR bad_time"""

PREVIOUS_POSITION_SQL = f"""WITH {_DEVICE_PARSED}, {_legs('great_circle')}
SELECT device_id, ts, temperature, latitude, longitude, prev_latitude, prev_longitude FROM legs"""

LEG_DISTANCES_SQL = f"""WITH {_DEVICE_PARSED}, {_legs('great_circle')}
SELECT device_id, ts, leg AS distance FROM legs"""

LEG_DISTANCES_COSINE_SQL = f"""WITH {_DEVICE_PARSED}, {_legs('cosine')}
SELECT device_id, ts, leg AS distance_from_previous_km FROM legs"""

HOURLY_AGGREGATES_SQL = f"""WITH {_DEVICE_PARSED}, {_legs('great_circle')}
SELECT device_id, make_timestamp((sec // 3600) * 3600 * 1000000) AS hour,
       CAST(max(temperature) AS DOUBLE) AS max_temperature,
       count(temperature) AS data_points,
       sum(coalesce(leg * 1000, 0)) AS distance
FROM legs GROUP BY device_id, sec // 3600"""


def _hourly_stats(formula: str) -> str:
    return f"""WITH {_DEVICE_PARSED}, {_legs(formula)}
SELECT device_id, make_timestamp((sec // 3600) * 3600 * 1000000) AS date_hour,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       round(sum(leg), 2) AS total_distance_km, count(*) AS datapointscount
FROM legs GROUP BY device_id, sec // 3600
ORDER BY device_id, date_hour"""


HOURLY_DEVICE_STATS_SQL = _hourly_stats("cosine")
HOURLY_DEVICE_STATS_LEGACY_SQL = _hourly_stats("legacy")


def _latest(formula: str) -> str:
    leg = _FORMULA[formula]("prev_latitude", "prev_longitude", "latitude", "longitude")
    return f"""WITH {_DEVICE_PARSED},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY {_ORDER_W_DESC}) AS rn FROM valid
),
top AS (
    SELECT *, lead(location) OVER (PARTITION BY device_id ORDER BY rn) AS prev_location,
           lead(latitude) OVER (PARTITION BY device_id ORDER BY rn) AS prev_latitude,
           lead(longitude) OVER (PARTITION BY device_id ORDER BY rn) AS prev_longitude
    FROM ranked WHERE rn <= 11
)
SELECT device_id, time, location, prev_location, {leg} AS distance_from_previous
FROM top WHERE rn <= 10 ORDER BY device_id, rn"""


LATEST_READINGS_SQL = _latest("cosine")
LATEST_READINGS_LEGACY_SQL = _latest("legacy")

DEVICE_DATA_GAPS_HOURLY_SQL = f"""WITH {_DEVICE_PARSED},
agg AS (SELECT device_id, (sec // 3600) * 3600 AS b, count(DISTINCT sec) AS seconds FROM valid GROUP BY 1, 2),
{_grid('agg', 3600)}
SELECT g.device_id, make_timestamp(g.b * 1000000) AS hour, coalesce(a.seconds, 0) AS seconds,
       3600 - coalesce(a.seconds, 0) AS data_gaps, 3600 - coalesce(a.seconds, 0) > 0 AS has_gap
FROM grid g LEFT JOIN agg a ON a.device_id = g.device_id AND a.b = g.b"""

HOURLY_DISTANCE_SUMMARY_SQL = f"""WITH {_DEVICE_PARSED}, {_legs('great_circle')},
agg AS (SELECT device_id, (sec // 3600) * 3600 AS b, sum(leg) AS km, count(leg) AS n FROM legs GROUP BY 1, 2),
{_grid('agg', 3600)}
SELECT g.device_id, make_timestamp(g.b * 1000000) AS hour,
       CAST(CAST(coalesce(a.km, 0) AS DECIMAL(38, 2)) AS VARCHAR) || ' km' AS distance,
       coalesce(a.n, 0) AS count
FROM grid g LEFT JOIN agg a ON a.device_id = g.device_id AND a.b = g.b"""

TEMPERATURE_DESCRIBE_SQL = f"""WITH {_DEVICE_PARSED}
SELECT device_id, count(temperature) AS count, avg(temperature) AS mean, stddev_samp(temperature) AS std,
       CAST(min(temperature) AS DOUBLE) AS min,
       quantile_cont(temperature, 0.25) AS p25, quantile_cont(temperature, 0.5) AS p50,
       quantile_cont(temperature, 0.75) AS p75, CAST(max(temperature) AS DOUBLE) AS max
FROM valid GROUP BY device_id"""

TABLE_PROFILE_SQL = f"""WITH {_DEVICE_PARSED},
counts AS (
    SELECT count(*) AS row_count, count(device_id) AS c_device_id, count(ts) AS c_ts,
           count(temperature) AS c_temperature, count(location) AS c_location,
           count(latitude) AS c_latitude, count(longitude) AS c_longitude
    FROM readings
)
SELECT 'device_id' AS column_name, c_device_id AS non_null_count, row_count FROM counts
UNION ALL SELECT 'ts', c_ts, row_count FROM counts
UNION ALL SELECT 'temperature', c_temperature, row_count FROM counts
UNION ALL SELECT 'location', c_location, row_count FROM counts
UNION ALL SELECT 'latitude', c_latitude, row_count FROM counts
UNION ALL SELECT 'longitude', c_longitude, row_count FROM counts"""

DISTINCT_DEVICES_SQL = """SELECT DISTINCT device_id FROM device_readings WHERE device_id IS NOT NULL"""

RECENT_READINGS_SQL = f"""WITH {_DEVICE_PARSED}
SELECT device_id, ts, temperature, latitude, longitude FROM valid
WHERE ts > (SELECT max(ts) FROM valid) - INTERVAL 5 MINUTE"""

RECENT_TEMPERATURE_SERIES_SQL = f"""WITH {_DEVICE_PARSED},
recent AS (SELECT * FROM valid WHERE ts > (SELECT max(ts) FROM valid) - INTERVAL 5 MINUTE)
SELECT device_id, ts, avg(temperature) AS temperature FROM recent GROUP BY device_id, ts"""


def _resample_body(width: int, source: str = "valid") -> str:
    return f"""
agg AS (SELECT device_id, (sec // {width}) * {width} AS b, CAST(max(temperature) AS DOUBLE) AS mx,
               count(temperature) AS n FROM {source} GROUP BY 1, 2),
{_grid('agg', width)},
resampled AS (
    SELECT g.device_id, make_timestamp(g.b * 1000000) AS bucket, a.mx AS max_temperature,
           coalesce(a.n, 0) AS data_points
    FROM grid g LEFT JOIN agg a ON a.device_id = g.device_id AND a.b = g.b
)"""


def _resample(width: int) -> str:
    return f"""WITH {_DEVICE_PARSED}, {_resample_body(width)}
SELECT device_id, bucket, max_temperature, data_points FROM resampled"""


RESAMPLE_HOURLY_SQL = _resample(3600)
RESAMPLE_10MIN_SQL = _resample(600)
RESAMPLE_MINUTE_SQL = _resample(60)


def _long(width: int) -> str:
    return f"""WITH {_DEVICE_PARSED}, {_resample_body(width)}
SELECT bucket, device_id, max_temperature FROM resampled WHERE max_temperature IS NOT NULL"""


HOURLY_MAX_LONG_SQL = _long(3600)
MINUTE_MAX_LONG_SQL = _long(60)


def _wide(width: int, value: str) -> str:
    """The listed devices are the three with the most valid readings, ties by id."""
    return f"""WITH {_DEVICE_PARSED},
listed AS (
    SELECT device_id, row_number() OVER (ORDER BY count(*) DESC, device_id) AS pos
    FROM valid GROUP BY device_id QUALIFY pos <= 3
),
listed_valid AS (SELECT v.* FROM valid v JOIN listed USING (device_id)),
{_resample_body(width, 'listed_valid')}
SELECT r.bucket,
       max(CASE WHEN l.pos = 1 THEN r.{value} END) AS device_1,
       max(CASE WHEN l.pos = 2 THEN r.{value} END) AS device_2,
       max(CASE WHEN l.pos = 3 THEN r.{value} END) AS device_3
FROM resampled r JOIN listed l USING (device_id)
GROUP BY r.bucket"""


HOURLY_MAX_WIDE_SQL = _wide(3600, "max_temperature")
MINUTE_MAX_WIDE_SQL = _wide(60, "max_temperature")
HOURLY_COUNT_WIDE_SQL = _wide(3600, "data_points")
MINUTE_COUNT_WIDE_SQL = _wide(60, "data_points")

DEVICE_LAST_READING_SQL = f"""WITH {_DEVICE_PARSED}
SELECT device_id, ts, temperature, latitude, longitude FROM valid
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY {_ORDER_W_DESC}) = 1"""

REPEATED_SECONDS_SQL = f"""WITH {_DEVICE_PARSED}
SELECT device_id, ts, count(*) AS readings FROM valid GROUP BY device_id, ts HAVING count(*) > 1"""

READINGS_ARCHIVE_SQL = f"""WITH {_DEVICE_PARSED}
SELECT DISTINCT device_id, ts, temperature, latitude + 0.0 AS latitude, longitude + 0.0 AS longitude, CAST(ts AS DATE) AS day
FROM valid"""

DEVICE_HOUR_TAILS_SQL = f"""WITH {_DEVICE_PARSED}
SELECT device_id, date_trunc('hour', ts) AS hour, ts, temperature, latitude, longitude FROM valid
QUALIFY row_number() OVER (PARTITION BY device_id, date_trunc('hour', ts) ORDER BY {_ORDER_W_DESC}) = 1"""

_TARGET = """
target AS (
    SELECT id, device_id, timezone('UTC', hour) AS hour, max_temperature, data_points, distance
    FROM aggregated_data
),
dedup AS (
    SELECT * FROM target QUALIFY row_number() OVER (PARTITION BY device_id, hour ORDER BY id DESC) = 1
)"""

HIGH_WATER_MARK_SQL = f"""WITH {_TARGET}
SELECT max(hour) AS last_hour, strftime(max(hour), '%Y-%m-%d %H:%M:%S') AS last_hour_text FROM target"""

AGGREGATED_DATA_DEDUP_SQL = f"""WITH {_TARGET}
SELECT id, device_id, hour, max_temperature, data_points, distance FROM dedup"""

NEW_READINGS_SQL = f"""WITH {_DEVICE_PARSED}, mark AS (SELECT epoch(max(hour)) AS since FROM aggregated_data),
fresh AS (SELECT * FROM valid, mark WHERE sec >= coalesce(since, 0)),
seeds AS (
    SELECT * FROM valid, mark WHERE sec < since AND device_id IN (SELECT device_id FROM fresh)
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY {_ORDER_W_DESC}) = 1
)
SELECT device_id, ts, temperature, latitude, longitude, false AS is_seed FROM fresh
UNION ALL SELECT device_id, ts, temperature, latitude, longitude, true FROM seeds"""

HOURLY_AGGREGATES_RECONCILE_SQL = f"""WITH {_DEVICE_PARSED}, {_legs('great_circle')}, {_TARGET},
recomputed AS (
    SELECT device_id, make_timestamp((sec // 3600) * 3600 * 1000000) AS hour,
           CAST(max(temperature) AS DOUBLE) AS max_temperature, count(temperature) AS data_points,
           sum(coalesce(leg * 1000, 0)) AS distance
    FROM legs GROUP BY device_id, sec // 3600
),
mark AS (SELECT max(hour) AS m FROM target),
l AS (SELECT * FROM dedup WHERE hour <= (SELECT m FROM mark)),
r AS (SELECT * FROM recomputed WHERE hour <= (SELECT m FROM mark))
SELECT coalesce(l.device_id, r.device_id) AS device_id, coalesce(l.hour, r.hour) AS hour,
       l.max_temperature AS target_max_temperature, l.data_points AS target_data_points,
       l.distance AS target_distance, r.max_temperature, r.data_points, r.distance,
       CASE WHEN r.device_id IS NULL THEN 'extra'
            WHEN l.device_id IS NULL THEN 'missing'
            WHEN l.data_points = r.data_points
                 AND l.max_temperature IS NOT DISTINCT FROM r.max_temperature
                 AND abs(l.distance - r.distance) <= 0.01 + 1e-6 * abs(r.distance) THEN 'equal'
            ELSE 'different' END AS status
FROM l FULL OUTER JOIN r ON l.device_id = r.device_id AND l.hour = r.hour"""

# Probe readings parsed and typed.
_PROBE_PARSED = f"""
probe_fields AS (
    SELECT *, {_is_object('position')} AS _obj FROM probe_readings
),
probe_parsed AS (
    SELECT *,
           CASE WHEN _obj THEN json_extract_string(position, '$.latitude') END AS _lat_t,
           CASE WHEN _obj THEN json_extract_string(position, '$.longitude') END AS _lon_t
    FROM probe_fields
),
probes AS (
    SELECT device_id, CASE WHEN time IS NOT NULL THEN make_timestamp(time * 1000000) END AS ts, time AS sec,
           temperature, air_pressure, height, wind_speed,
           {_coordinate('_lat_t')} AS latitude, {_coordinate('_lon_t')} AS longitude
    FROM probe_parsed
),
valid_probes AS (SELECT * FROM probes WHERE device_id IS NOT NULL AND ts IS NOT NULL),
probe_legs AS (
    SELECT *, {_great_circle('lag(latitude) OVER w', 'lag(longitude) OVER w', 'latitude', 'longitude')} * 1000
              AS leg
    FROM valid_probes
    WINDOW w AS (PARTITION BY device_id ORDER BY ts NULLS FIRST, latitude NULLS FIRST, longitude NULLS FIRST,
                 temperature NULLS FIRST, air_pressure NULLS FIRST, height NULLS FIRST, wind_speed NULLS FIRST)
)"""

PROBE_READINGS_NORMALIZED_SQL = f"""WITH {_PROBE_PARSED}
SELECT device_id, ts, temperature, air_pressure, height, wind_speed, latitude, longitude FROM probes"""

PROBE_READINGS_QUARANTINE_SQL = f"""WITH {_PROBE_PARSED},
flags AS (
    SELECT device_id, time, temperature, air_pressure, height, wind_speed, position,
           (position IS NOT NULL AND NOT _obj) AS bad_json,
           (_obj AND ({_coordinate_fault('_lat_t')} OR {_coordinate_fault('_lon_t')})) AS bad_number
    FROM probe_parsed
)
SELECT device_id, time, temperature, air_pressure, height, wind_speed, position,
       list_filter([CASE WHEN bad_json THEN 'bad_json' END, CASE WHEN bad_number THEN 'bad_number' END],
                   lambda x: x IS NOT NULL) AS reasons
FROM flags WHERE bad_json OR bad_number"""

PROBE_VERTICAL_PROFILE_SQL = f"""WITH {_PROBE_PARSED},
launches AS (
    SELECT *, coalesce(sec - lag(sec) OVER (PARTITION BY device_id ORDER BY sec) > 1800, true) AS launch FROM valid_probes
),
flights AS (
    SELECT *, sum(launch::INT) OVER (PARTITION BY device_id ORDER BY sec RANGE UNBOUNDED PRECEDING) AS flight FROM launches
),
bursts AS (
    SELECT device_id, flight, min(ts) AS launch_time, max(height) AS top FROM flights GROUP BY ALL
),
burst_times AS (
    SELECT device_id, flight, launch_time, min(ts) AS burst
    FROM flights JOIN bursts USING (device_id, flight) WHERE height = top GROUP BY ALL
)
SELECT device_id, launch_time, CASE WHEN ts <= burst THEN 'ascent' ELSE 'descent' END AS phase,
       CAST(floor(height / 500) * 500 AS BIGINT) AS layer_base, count(*) AS readings, avg(temperature) AS avg_temperature,
       avg(air_pressure) AS avg_pressure, avg(wind_speed) AS avg_wind_speed
FROM flights JOIN burst_times USING (device_id, flight) WHERE height IS NOT NULL GROUP BY ALL"""

PROBE_LEG_DISTANCES_SQL = f"""WITH {_PROBE_PARSED}
SELECT device_id, ts, leg AS distance FROM probe_legs"""


def _probe_rollup_body(width: int) -> str:
    measures = []
    for source, name in (("temperature", "temperature"), ("air_pressure", "pressure"),
                         ("height", "height"), ("wind_speed", "wind_speed")):
        measures += [f"min({source}) AS min_{name}", f"max({source}) AS max_{name}", f"avg({source}) AS avg_{name}"]
    columns = ", ".join(f"a.{m.split(' AS ')[1]}" for m in measures)
    w = width
    return f"""
agg_{w} AS (
    SELECT device_id, (sec // {w}) * {w} AS b, {', '.join(measures)},
           sum(coalesce(leg, 0)) AS distance_travelled, count(DISTINCT sec) AS seconds
    FROM probe_legs GROUP BY 1, 2
),
{_grid(f'agg_{w}', w, f'_{w}')},
rollup_{w} AS (
    SELECT g.device_id, make_timestamp((g.b + {w}) * 1000000) AS time_interval_end, {columns},
           coalesce(a.distance_travelled, 0.0) AS distance_travelled,
           {w} - coalesce(a.seconds, 0) AS data_gaps, {w} - coalesce(a.seconds, 0) > 0 AS has_gap
    FROM grid_{w} g LEFT JOIN agg_{w} a ON a.device_id = g.device_id AND a.b = g.b
)"""


def _probe_rollup(width: int) -> str:
    return f"""WITH {_PROBE_PARSED}, {_probe_rollup_body(width)}
SELECT * FROM rollup_{width}"""


PROBE_AGGREGATES_10MIN_SQL = _probe_rollup(600)
PROBE_AGGREGATES_1HOUR_SQL = _probe_rollup(3600)

# Both probe rollups in one table, told apart by interval_minutes.
PROBE_AGGREGATES_BOTH_SQL = f"""WITH {_PROBE_PARSED}, {_probe_rollup_body(600)}, {_probe_rollup_body(3600)}
SELECT *, 10 AS interval_minutes FROM rollup_600
UNION ALL SELECT *, 60 AS interval_minutes FROM rollup_3600"""

# The probe rollups of intervals closed by the latest valid probe reading.
PROBE_ROLLUP_REFRESH_SQL = f"""WITH {_PROBE_PARSED}, {_probe_rollup_body(600)}, {_probe_rollup_body(3600)},
as_of AS (SELECT max(ts) AS t FROM valid_probes)
SELECT *, 10 AS interval_minutes FROM rollup_600 WHERE time_interval_end <= (SELECT t FROM as_of)
UNION ALL SELECT *, 60 AS interval_minutes FROM rollup_3600 WHERE time_interval_end <= (SELECT t FROM as_of)"""

# The hourly target after one incremental run over the legacy table: stored rows
# before the mark (latest id per key), recomputed rows from the mark on.
INCREMENTAL_HOURLY_AGGREGATES_SQL = f"""WITH {_DEVICE_PARSED}, {_legs('great_circle')}, {_TARGET},
recomputed AS (
    SELECT device_id, make_timestamp((sec // 3600) * 3600 * 1000000) AS hour,
           CAST(max(temperature) AS DOUBLE) AS max_temperature, count(temperature) AS data_points,
           sum(coalesce(leg * 1000, 0)) AS distance
    FROM legs GROUP BY device_id, sec // 3600
),
mark AS (SELECT max(hour) AS m FROM target)
SELECT device_id, hour, max_temperature, data_points, distance FROM dedup
WHERE hour < (SELECT m FROM mark) OR hour IS NULL
UNION ALL
SELECT device_id, hour, max_temperature, data_points, distance FROM recomputed
WHERE (SELECT m FROM mark) IS NULL OR hour >= (SELECT m FROM mark)"""

# Valid readings, typed: what the raw-layout round trip must give back.
READINGS_RAW_ROUNDTRIP_SQL = f"""WITH {_DEVICE_PARSED}
SELECT device_id, ts, temperature, latitude, longitude FROM valid"""

# Closed hours of the streamed hourly ETL: end at or before the latest valid time minus 10 minutes.
STREAM_HOURLY_AGGREGATES_SQL = f"""WITH {_DEVICE_PARSED}, {_legs('great_circle')},
hourly AS (
    SELECT device_id, (sec // 3600) * 3600 AS b, CAST(max(temperature) AS DOUBLE) AS max_temperature,
           count(temperature) AS data_points, sum(coalesce(leg * 1000, 0)) AS distance
    FROM legs GROUP BY device_id, sec // 3600
)
SELECT device_id, make_timestamp(b * 1000000) AS hour, max_temperature, data_points, distance FROM hourly
WHERE b + 3600 <= (SELECT max(sec) FROM valid) - 600"""


def _stream_probe(width: int) -> str:
    return f"""WITH {_PROBE_PARSED}, {_probe_rollup_body(width)}
SELECT * FROM rollup_{width}
WHERE data_gaps < {width}
  AND time_interval_end <= (SELECT max(ts) FROM valid_probes) - INTERVAL 10 MINUTE"""


STREAM_PROBE_AGGREGATES_10MIN_SQL = _stream_probe(600)
STREAM_PROBE_AGGREGATES_1HOUR_SQL = _stream_probe(3600)

# The readings sink of the streaming ingest: typed rows of every raw row strict parsing accepts.
STREAM_READINGS_INGEST_SQL = f"""WITH {_DEVICE_PARSED},
flags AS (
    SELECT *, (location IS NOT NULL AND NOT _obj)
              OR (_obj AND ({_coordinate_fault('_lat_t')} OR {_coordinate_fault('_lon_t')}))
              OR (time IS NOT NULL AND NOT coalesce(regexp_full_match(_t, '{_DIGITS}'), false)) AS faulty
    FROM device_parsed
)
SELECT device_id,
       make_timestamp(_sec0 * 1000000) AS ts,
       temperature, {_coordinate('_lat_t')} AS latitude, {_coordinate('_lon_t')} AS longitude
FROM flags WHERE NOT faulty"""
