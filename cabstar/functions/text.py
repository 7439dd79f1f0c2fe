"""Text normalisation that Spark SQL has no built-in for.

Spark has no Unicode normalisation function, so canonical names use a
vectorised pandas UDF.  Callers apply it after aggregating to distinct names,
so it runs once per name, not once per row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_text(value: str | None) -> str | None:
    """Unicode NFC, spaces trimmed at both ends, lower-cased."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value).strip(" ").lower()


def _canonical_series(values: pd.Series) -> pd.Series:
    return values.map(canonical_text, na_action="ignore")


def canonical_name(col: Column) -> Column:
    """Column of canonical names (see :func:`canonical_text`)."""
    return F.pandas_udf(_canonical_series, "string")(col)
