"""Helpers for functions that Spark runs over Arrow batches.

Texts are handled as UTF-8 bytes. ``bytes.split()`` splits exactly at the ASCII white
space ``[\\x20\\x09-\\x0D]`` and ``bytes.lower()`` lower-cases exactly A-Z, which is how
all operators of this package define words and letter case.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows turned into Python objects at a time, so that a batch of long texts is not held twice.
SLICE = 256


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, under fixed names, whatever else ``docs`` holds."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))


def text_bytes(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text in an Arrow column, None for null."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    for start in range(0, len(column), SLICE):
        yield from column.slice(start, SLICE).cast(kind).to_pylist()


def rechunk(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Joins consecutive batches into tables of at least ``rows`` rows (the last may be smaller), none empty."""
    held, count = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count >= rows:
            yield pa.Table.from_batches(held)
            held, count = [], 0
    if held:
        yield pa.Table.from_batches(held)
