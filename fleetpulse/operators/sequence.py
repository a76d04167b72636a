"""The previous row of each row in a per-key time order, without a per-key task.

A plain ``lag`` over ``Window.partitionBy(key)`` sends every row of a key to one
task; one busy device (a gateway sending a tenth of all rows, or more) then
becomes one straggler task that must sort all of its rows. Here the order is
cut into short time chunks instead:

1. ``lag`` runs over ``partitionBy(key, chunk)``; chunks hash across all tasks,
   so a hot key spreads over as many tasks as it has chunks. The same window
   marks each chunk's last row (its *tail*) with a ``lead``, so the tails come
   from the one shuffle of the rows and the input is read once.
2. A chunk's first row takes the tail of the key's previous non-empty chunk.
   Those are found on the small tail table: a ``lag`` over chunks within a
   block (a day), then over blocks within the key. Those windows hold one row
   per chunk or per block, never the readings themselves.
3. The seeds join back on ``(key, chunk)``, the partitioning the rows already
   have, so the big side is not shuffled again.

The result equals ``lag(c).over(Window.partitionBy(key).orderBy(order))``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SECONDS = 60
BLOCK_SECONDS = 86400


def time_chunk(time_col: str = "ts", chunk_seconds: int = CHUNK_SECONDS) -> Column:
    """The number of the time chunk that a row falls in."""
    return F.floor(F.unix_seconds(F.col(time_col)) / F.lit(chunk_seconds))


def with_previous(df: DataFrame, key: list[str], order: list[str], carry: list[str],
                  prefix: str = "prev_", time_col: str = "ts",
                  chunk_seconds: int = CHUNK_SECONDS, block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Adds ``prefix + c`` for every ``c`` in ``carry``: its value on the row just before, in ``order``.

    ``order`` must start with ``time_col`` (a timestamp); it is ascending with
    nulls first. Rows tied on every order column may come in either order. The
    first row of a key gets nulls. Rows with a null key or time must be
    filtered out before. Rows that bring their ``time_chunk`` as ``_chunk`` and
    are partitioned by key and chunk already are not shuffled again.
    """
    if order[0] != time_col:
        raise ValueError("the order must start with the time column")
    if block_seconds % chunk_seconds:
        raise ValueError("the block width must be a multiple of the chunk width")
    chunks_per_block = block_seconds // chunk_seconds

    chunked = df if "_chunk" in df.columns else df.withColumn("_chunk", time_chunk(time_col, chunk_seconds))
    in_chunk = Window.partitionBy(*key, "_chunk").orderBy(*order)
    lagged = chunked.withColumns({
        **{f"_lag_{c}": F.lag(c).over(in_chunk) for c in carry},
        "_first_in_chunk": F.row_number().over(in_chunk) == 1,
        "_last_in_chunk": F.lead(F.lit(1)).over(in_chunk).isNull(),
    })

    tails = (lagged
             .where(F.col("_last_in_chunk"))
             .select(*key, "_chunk",
                     F.floor(F.col("_chunk") / F.lit(chunks_per_block)).alias("_block"),
                     F.struct(*carry).alias("_tail")))
    in_block = Window.partitionBy(*key, "_block").orderBy("_chunk")
    tails = tails.withColumns({
        "_prev_tail": F.lag("_tail").over(in_block),
        "_last_in_block": F.lead(F.lit(1)).over(in_block).isNull(),
    })

    blocks = Window.partitionBy(*key).orderBy("_block")
    block_seeds = (tails
                   .where(F.col("_last_in_block"))
                   .select(*key, "_block", F.lag("_tail").over(blocks).alias("_prev_block_tail")))

    seeds = (tails
             .join(block_seeds, [*key, "_block"], "left")
             .select(*key, "_chunk", F.coalesce("_prev_tail", "_prev_block_tail").alias("_seed")))

    joined = lagged.join(seeds, [*key, "_chunk"], "left")
    previous = {
        f"{prefix}{c}": F.when(F.col("_first_in_chunk"), F.col("_seed")[c]).otherwise(F.col(f"_lag_{c}"))
        for c in carry
    }
    helpers = ["_chunk", "_first_in_chunk", "_last_in_chunk", "_seed"] + [f"_lag_{c}" for c in carry]
    return joined.withColumns(previous).drop(*helpers)
