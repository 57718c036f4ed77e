"""Typed parsing of raw export lines and per-file parse diagnostics.

Parsing keeps every line: a field that is absent or exactly empty becomes NULL, text fields are
otherwise kept as written (padding included), and a date or number that does not convert
becomes NULL rather than failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.config import NUMERIC_COLUMNS, STRING_COLUMNS, TIMESTAMP_COLUMNS
from ticketlens.functions.parsing import blank_to_null, parse_number, parse_timestamp
from ticketlens.functions.text import strip_whitespace
from ticketlens.sources.exports import ORDER_COLUMNS, RAW_FIELDS
from ticketlens.operators.sql_common import FILE_CHECK, LINE_COLUMNS, PARSED, TYPED, failed as failed_sql, parsed_value

TYPED_FIELDS = RAW_FIELDS  # same names and order as the raw fields


def parsed_field(name: str) -> F.Column:
    """The parsed value of one raw field."""
    raw = blank_to_null(F.col(name))
    if name in TIMESTAMP_COLUMNS:
        return parse_timestamp(raw)
    if name in NUMERIC_COLUMNS:
        return parse_number(raw)
    return raw


def failed_field(name: str) -> F.Column:
    """True when a date or number field holds text that is not blank yet does not convert."""
    if name not in TIMESTAMP_COLUMNS and name not in NUMERIC_COLUMNS:
        return F.lit(False)
    return F.coalesce(strip_whitespace(F.col(name)) != "", F.lit(False)) & parsed_field(name).isNull()


def data_type_of(name: str) -> str:
    if name in TIMESTAMP_COLUMNS:
        return "timestamp"
    if name in NUMERIC_COLUMNS:
        return "double"
    return "string"


def typed_parse(lines: DataFrame) -> DataFrame:
    """Raw lines (with ordering columns) to typed rows, one per line, in the same columns."""
    keep = [c for c in lines.columns if c not in RAW_FIELDS]
    return lines.select(*keep, *[parsed_field(c).alias(c) for c in TYPED_FIELDS])


def parse_diagnostics(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Per accepted file and header column: type, NULLs after parsing and failed conversions.

    ``lines`` are raw lines of accepted files; ``accepted`` has one row per file with its header
    (files without lines drop out in the join).  One aggregation pass counts every column of
    every file.
    """
    counts = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(parsed_field(c).isNull()).alias(f"null__{c}") for c in TYPED_FIELDS],
        *[F.count_if(failed_field(c)).alias(f"failed__{c}") for c in TYPED_FIELDS],
    )
    per_column = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(data_type_of(c)).alias("data_type"),
                F.col(f"null__{c}").alias("null_count"),
                F.col(f"failed__{c}").alias("failed_count"),
            )
            for c in TYPED_FIELDS
        ]
    )
    return (
        accepted.select("file_name", "header")
        .join(counts, "file_name")
        .select("file_name", "header", "row_count", F.inline(per_column))
        .filter(F.array_contains("header", F.col("column_name")))
        .select(
            "file_name",
            "column_name",
            "data_type",
            "null_count",
            "failed_count",
            "row_count",
            F.size("header").cast("bigint").alias("column_count"),
        )
    )


def typed_columns(df: DataFrame, with_order: bool = False) -> DataFrame:
    """Project the typed-line columns (optionally keeping ``exported_at``)."""
    cols = (["exported_at"] if with_order else []) + ["file_name", "line_no", *TYPED_FIELDS]
    return df.select(*cols)


__all__ = [
    "ORDER_COLUMNS",
    "STRING_COLUMNS",
    "TYPED_FIELDS",
    "data_type_of",
    "failed_field",
    "parse_diagnostics",
    "parsed_field",
    "typed_columns",
    "typed_parse",
]


# ---------------------------------------------------------------- oracle SQL (DuckDB test oracle)

TYPED_PARSE_SQL = f"SELECT {LINE_COLUMNS} FROM ({PARSED})"


def _diagnostic_sql(c: str, kind: str) -> str:
    value = parsed_value(c, kind)
    fail = failed_sql(f"r.{c}", value) if kind != "s" else "false"
    dtype = {"t": "timestamp", "n": "double", "s": "string"}[kind]
    return f"""SELECT r.file_name, '{c}' AS column_name, '{dtype}' AS data_type,
       count(*) FILTER (WHERE {value} IS NULL) AS null_count, count(*) FILTER (WHERE {fail}) AS failed_count,
       count(*) AS row_count
FROM export_rows r GROUP BY r.file_name"""


PARSE_DIAGNOSTICS_SQL = f"""
SELECT d.file_name, d.column_name, d.data_type, d.null_count, d.failed_count, d.row_count,
       CAST(len(a.header) AS BIGINT) AS column_count
FROM ({" UNION ALL ".join(_diagnostic_sql(c, k) for c, k in TYPED)}) d
JOIN ({FILE_CHECK}) a ON a.file_name = d.file_name AND a.accepted
WHERE list_contains(a.header, d.column_name)"""
