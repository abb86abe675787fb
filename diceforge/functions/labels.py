"""Comparison keys for scraped rule-system labels.

Stored labels are not cleaned: case, padding, Unicode forms and undecoded
``&amp;`` make one system appear under several labels.  ``label_norm`` maps a
label to a key that ignores exactly those differences, so variants can be
reviewed before counting.  It runs on distinct labels only (a small set), as
an Arrow-batched pandas UDF, because Spark has no NFKC normalization or full
case folding built in.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_SPACE_RUNS = re.compile(r"\s+")


def clean_spelling(label: str | None) -> str | None:
    """NFKC, ``&amp;`` -> ``&``, white-space runs to one space, trimmed."""
    if label is None:
        return None
    text = unicodedata.normalize("NFKC", label).replace("&amp;", "&")
    return _SPACE_RUNS.sub(" ", text).strip()


def normalize_label(label: str | None) -> str | None:
    """:func:`clean_spelling`, then case-folded."""
    return None if label is None else clean_spelling(label).casefold()


@F.pandas_udf(StringType())
def _label_norm_udf(labels: pd.Series) -> pd.Series:
    return labels.map(normalize_label)


def label_norm(col) -> Column:
    return _label_norm_udf(F.col(col) if isinstance(col, str) else col)


@F.pandas_udf(StringType())
def _label_spelling_udf(labels: pd.Series) -> pd.Series:
    return labels.map(clean_spelling)


def label_spelling(col) -> Column:
    return _label_spelling_udf(F.col(col) if isinstance(col, str) else col)
