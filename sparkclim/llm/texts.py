"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def fold(id_column: str, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo ``folds``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % folds


def lower_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased and other letters as they are."""
    return text.encode().lower().split() if text else []


def bounded_slices(batch: pa.RecordBatch, column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose texts hold about ``max_bytes``, one row at least.

    ``column`` has the texts or their sizes.
    """
    sizes = batch.column(column)
    if not pa.types.is_integer(sizes.type):
        sizes = pc.binary_length(sizes)
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str, text: str,
                max_bytes: int = 4_000_000) -> DataFrame:
    """Apply ``function`` to small Arrow batches; it returns a column name to values mapping.

    Batches are cut by the size of their texts, so memory stays bounded when
    some texts are very long.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded_slices(batch, text, max_bytes):
                out = function(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out[f.name], type=f.type, from_pandas=False) for f in arrow], schema=arrow
                )

    return df.mapInArrow(run, schema)
