"""Received CSV exports, one row per data line, and the files they came in.

``export_files`` has one row per received file (name, export time, header, declared row count);
``export_rows`` holds the raw text of every field of every data line.  File order, which decides
which copy of a ticket is first or last, is (``exported_at``, ``file_name``, ``line_no``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, EXTRA_COLUMNS, TicketConfig
from ticketlens.functions.ordering import rank_by_time
from ticketlens.operators.sql_common import FILE_CHECK

# Columns that order export lines in file order.
ORDER_COLUMNS: tuple[str, ...] = ("exported_at", "file_name", "line_no")

RAW_FIELDS: tuple[str, ...] = DEFAULT_CONFIG.required_columns + EXTRA_COLUMNS


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_export_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def line_counts(rows: DataFrame) -> DataFrame:
    """Lines per file: one row per file that has lines (partial aggregation before the shuffle)."""
    return rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))


def missing_columns(config: TicketConfig = DEFAULT_CONFIG) -> Column:
    """Required columns that ``header`` lacks, in required order."""
    required = F.array(*[F.lit(c) for c in config.required_columns])
    return F.filter(required, lambda c: ~F.array_contains(F.col("header"), c))


def checked_files(files: DataFrame, per_file: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Files with the columns of ``per_file`` (``file_name, line_count, ...``), missing columns and acceptance.

    A file is accepted when its header names every required column exactly and it has at least
    one data line.
    """
    return (
        files.join(per_file, "file_name", "left")
        .withColumn("line_count", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint"))
        .withColumn("missing_columns", missing_columns(config))
        .withColumn("accepted", (F.size("missing_columns") == 0) & (F.col("line_count") > 0))
    )


def file_acceptance(files: DataFrame, rows: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per file: file_name, exported_at, header, declared_rows, missing_columns, line_count, accepted."""
    return checked_files(files, line_counts(rows), config)


def required_columns_check(files: DataFrame, rows: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per file and required column: is the column in the header, can the file load."""
    checked = file_acceptance(files, rows, config)
    required = F.array(*[F.lit(c) for c in config.required_columns])
    return checked.select(
        "file_name",
        F.explode(required).alias("column_name"),
        "header",
        F.col("accepted").alias("file_accepted"),
    ).select(
        "file_name",
        "column_name",
        F.array_contains("header", F.col("column_name")).alias("present"),
        "file_accepted",
    )


def accepted_files(files: DataFrame, rows: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    return file_acceptance(files, rows, config).filter("accepted").select("file_name", "exported_at", "header")


def complete_headers(files: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Files whose header names every required column.

    Joined with their lines this gives exactly the lines of accepted files (a file without lines
    adds none), without counting every file's lines first.
    """
    return files.filter(F.size(missing_columns(config)) == 0).select("file_name", "exported_at", "header")


def rejected_files(files: DataFrame, rows: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Files that cannot load, with the required columns their header lacks."""
    return (
        file_acceptance(files, rows, config)
        .filter(~F.col("accepted"))
        .select("file_name", "exported_at", "missing_columns", "line_count")
    )


def accepted_lines(files: DataFrame, rows: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw lines of accepted files, carrying their file's ``exported_at`` for file order."""
    keep = complete_headers(files, config).select("file_name", "exported_at")
    return rows.join(keep, "file_name").select("exported_at", "file_name", "line_no", *RAW_FIELDS)


def export_scan(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Every line of a listed file, untouched, with its file's 1-based arrival rank."""
    ranked = rank_by_time(files.select("file_name", "exported_at"), "exported_at", "file_name", "file_rank")
    return rows.join(ranked.select("file_name", "file_rank"), "file_name").select(
        "file_name", "line_no", "file_rank", *RAW_FIELDS
    )


# ---------------------------------------------------------------- oracle SQL (DuckDB test oracle)

EXPORT_SCAN_SQL = f"""
SELECT r.file_name, r.line_no, f.file_rank, {", ".join("r." + c for c in RAW_FIELDS)}
FROM export_rows r JOIN (
  SELECT file_name, row_number() OVER (ORDER BY exported_at, file_name) AS file_rank FROM export_files) f
ON r.file_name = f.file_name"""

REQUIRED_COLUMNS_CHECK_SQL = f"""
SELECT c.file_name, c.column_name, list_contains(c.header, c.column_name) AS present, c.accepted AS file_accepted
FROM (SELECT *, unnest([{", ".join("'" + x + "'" for x in DEFAULT_CONFIG.required_columns)}]) AS column_name
      FROM ({FILE_CHECK})) c"""
