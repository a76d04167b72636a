"""Previous positions, leg distances and the latest readings per device."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.buckets import MINUTE
from fleetpulse.functions.geo import FORMULAS
from fleetpulse.operators.normalize import PROBE_ORDER, READING_ORDER
from fleetpulse.operators.profiling import last_reading
from fleetpulse.operators.sequence import time_chunk, with_previous

#: Groups of devices that share a time from which on their readings are looked at.
SLOTS = 2**20


def previous_position(valid: DataFrame, order: list[str] = READING_ORDER,
                      key: str = "device_id") -> DataFrame:
    """Each valid reading with ``prev_latitude`` and ``prev_longitude`` of the reading before it.

    The previous reading is the one just before in ``order`` within the same
    device, whatever the time between them; null for a device's first reading.
    """
    return with_previous(valid, [key], order, ["latitude", "longitude"])


def leg_distance(formula: str = "great_circle"):
    """The leg distance in km from the ``prev_`` position to the current one."""
    fn = FORMULAS[formula]
    return fn(F.col("prev_latitude"), F.col("prev_longitude"), F.col("latitude"), F.col("longitude"))


def with_legs(valid: DataFrame, formula: str = "great_circle", order: list[str] = READING_ORDER,
              extra_carry: tuple[str, ...] = (), column: str = "leg_km") -> DataFrame:
    """Valid readings plus the km from the previous reading (null at a device's first)."""
    prev = with_previous(valid, ["device_id"], order, ["latitude", "longitude", *extra_carry])
    return prev.withColumn(column, leg_distance(formula)).drop("prev_latitude", "prev_longitude")


def probe_legs(valid_probes: DataFrame, extra_carry: tuple[str, ...] = ()) -> DataFrame:
    """Valid probe readings plus ``leg_m``, metres along a great circle from the previous reading."""
    prev = with_previous(valid_probes, ["device_id"], PROBE_ORDER, ["latitude", "longitude", *extra_carry])
    return prev.withColumn("leg_m", leg_distance("great_circle") * F.lit(1000.0)).drop(
        "prev_latitude", "prev_longitude")


def _without_older(valid: DataFrame, k: int) -> DataFrame:
    """The readings without most of those that are not among their device's ``k`` newest.

    Readings are counted per device and minute, and a device's rows count from the minute that holds
    its ``k``-th newest. Devices share ``SLOTS`` slots, each with the earliest such minute of its
    devices, so that the table sent to all tasks is bounded however many devices there are.
    """
    slot, minute = F.pmod(F.xxhash64("device_id"), F.lit(SLOTS)), time_chunk("ts", MINUTE)
    newer = Window.partitionBy("device_id").orderBy(F.desc("_minute")).rowsBetween(Window.unboundedPreceding, -1)
    since = (valid.groupBy("device_id", minute.alias("_minute")).agg(F.count("*").alias("_n"))
             .withColumn("_newer", F.coalesce(F.sum("_n").over(newer), F.lit(0)))
             .where(F.col("_newer") < k)
             .groupBy(slot.alias("_slot")).agg(F.min("_minute").alias("_since")))
    return (valid.withColumn("_slot", slot).join(F.broadcast(since), "_slot")
            .where(minute >= F.col("_since")).drop("_slot", "_since"))


def latest_readings(valid_with_raw: DataFrame, k: int = 10, formula: str = "cosine") -> DataFrame:
    """Each device's ``k`` newest readings in order w, newest first, with raw texts.

    ``valid_with_raw`` holds the typed columns plus the stored ``time`` and
    ``location`` texts. Rows too old to count are left out first, so no task
    sorts all its texts. Ranking then lets Spark prune every task's rows to the
    top ``k + 1`` per device before the shuffle; the ``k + 1``-th row only
    supplies the previous location of the ``k``-th.
    """
    newest_first = Window.partitionBy("device_id").orderBy(
        *[F.col(c).desc_nulls_last() for c in READING_ORDER])
    top = (_without_older(valid_with_raw, k + 1)
           .withColumn("_rank", F.row_number().over(newest_first))
           .where(F.col("_rank") <= k + 1))
    by_rank = Window.partitionBy("device_id").orderBy("_rank")
    fn = FORMULAS[formula]
    with_prev = top.withColumns({
        "prev_location": F.lead("location").over(by_rank),
        "_prev_lat": F.lead("latitude").over(by_rank),
        "_prev_lon": F.lead("longitude").over(by_rank),
    })
    return (with_prev
            .where(F.col("_rank") <= k)
            .withColumn("distance_from_previous",
                        fn(F.col("_prev_lat"), F.col("_prev_lon"), F.col("latitude"), F.col("longitude")))
            .orderBy("device_id", "_rank")
            .select("device_id", "time", "location", "prev_location", "distance_from_previous"))


def seeded_from(valid: DataFrame, lower, order: list[str] = READING_ORDER, seeds: DataFrame | None = None) -> DataFrame:
    """Rows at or after ``lower`` plus, per device, its last earlier row flagged ``_is_seed``.

    Legs computed over the result equal those computed over all rows, for every
    row at or after ``lower``; the seeds are dropped after the legs. ``seeds``
    may be given (a side table of last readings) instead of being derived from
    the earlier rows.
    """
    recent = valid.where(F.col("ts") >= lower).withColumn("_is_seed", F.lit(False))
    if seeds is None:
        seeds = last_reading(valid.where(F.col("ts") < lower), order)
    seeds = seeds.where(F.col("ts") < lower).select(*valid.columns)
    return recent.unionByName(seeds.withColumn("_is_seed", F.lit(True)))
