"""Bounded samples of labelled rows, for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(rows: DataFrame, label: str, per_label: int, id_column: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label, all of them where there are fewer.

    A row is taken by a hash of its id, so the same rows come back on every
    run and no sort or shuffle of texts is needed. Rows without a label are
    left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    drawn = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_column)), F.lit(1 << 30)) / (1 << 30)
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == value, per_label / n).otherwise(share)
    return rows.where(drawn < share)
