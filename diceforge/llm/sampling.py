"""Bounded, repeatable samples of labelled rows, for models that are fitted on one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: Column, key: Column, most: int) -> DataFrame:
    """About ``most`` rows of each label, or all if there are fewer; rows with a null label go.

    A row stays if the hash of its ``key`` lies under its label's share, so the sample is the same
    on every run and however the rows are spread.
    """
    labelled = rows.filter(label.isNotNull())
    counts = {row[0]: row[1] for row in labelled.groupBy(label).count().collect()}
    if not counts:
        return labelled
    share = F.create_map(*(F.lit(x) for value, n in counts.items() for x in (value, min(1.0, most / n))))
    drawn = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return labelled.filter(drawn < share[label])
