"""Content digests: group rows by what they hold without shuffling what they hold.

Duplicate and conflict statistics group export lines by their whole content, summaries
included.  Grouping by a SHA-256 digest of the content instead moves 32 bytes per distinct
content through the shuffle.  The digest is taken over a JSON array of the values as text, so
NULL and '' differ, and doubles are normalised first so that 0.0 and -0.0 are one value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_text(name: str, dtype: T.DataType) -> Column:
    col = F.col(name)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def content_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 (hex) of the named columns' values; equal exactly when the values are equal."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.sha2(F.to_json(F.array(*[_as_text(c, types[c]) for c in columns])), 256)
