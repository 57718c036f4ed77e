"""Validation of parsed export lines: duplicates, conflicts, domain counters, load constraints.

Validation counts problems and never drops or repairs rows.  Duplicate statistics come from two
stacked aggregations: first one row per distinct line content (exact copies collapse in the
map-side partial aggregate), then one row per ticket id.  Neither needs all lines of a ticket in
one task, so a hot id costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, NUMERIC_COLUMNS, TIMESTAMP_COLUMNS, TicketConfig
from ticketlens.operators.parse import TYPED_FIELDS, failed_field, parsed_field
from ticketlens.functions.digest import content_digest
from ticketlens.functions.text import strip_whitespace
from ticketlens.sources.exports import RAW_FIELDS, checked_files
from ticketlens.operators import sql_common as S

# Row content: the typed columns and channel; file position is not content.
CONTENT_COLUMNS = TYPED_FIELDS

# Columns the ticket table declares NOT NULL among the typed ones, in table order.
NOT_NULL_COLUMNS = ("ticket_id", "created_at", "category", "priority", "status", "response_time_hrs", "agent_id", "issue_summary")


def _versions_by_id(lines: DataFrame) -> DataFrame:
    """One row per ticket id (NULL ids one group): its line count and distinct contents.

    Contents are grouped by digest, so the first shuffle carries (id, digest, count) rather than
    whole lines.
    """
    others = [c for c in CONTENT_COLUMNS if c != "ticket_id"]
    keyed = lines.select("ticket_id", content_digest(lines, others).alias("_content"))
    contents = keyed.groupBy("ticket_id", "_content").agg(F.count(F.lit(1)).alias("_lines"))
    return contents.groupBy("ticket_id").agg(
        F.sum("_lines").alias("lines"), F.count(F.lit(1)).alias("versions")
    )


def duplicate_counts(lines: DataFrame) -> DataFrame:
    """Line count, lines beyond the first per id, exact copies, and ids with conflicting contents."""
    by_id = _versions_by_id(lines)
    return by_id.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.col("lines") - 1), F.lit(0)).cast("bigint").alias("duplicate_ticket_ids"),
        F.coalesce(F.sum(F.col("lines") - F.col("versions")), F.lit(0)).cast("bigint").alias("exact_duplicate_rows"),
        F.count_if(F.col("ticket_id").isNotNull() & (F.col("versions") > 1)).alias("conflicting_ticket_ids"),
    )


def conflicting_ids(lines: DataFrame) -> DataFrame:
    """Non-NULL ids whose lines disagree in content: distinct contents and line count."""
    return (
        _versions_by_id(lines.filter(F.col("ticket_id").isNotNull()))
        .filter(F.col("versions") > 1)
        .select("ticket_id", "versions", "lines")
    )


def _comparable_text(name: str, dtype: str) -> Column:
    """A text form of a value in which equal values (and only those) look alike; NULL stays NULL."""
    col = F.col(name)
    if dtype == "double":
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)  # 0.0 and -0.0 are one value
    return col.cast("string")


def conflict_details(lines: DataFrame) -> DataFrame:
    """Per conflicting id, each column with two or more distinct values (NULL is a value)."""
    types = dict(lines.select(*CONTENT_COLUMNS).dtypes)
    others = [c for c in CONTENT_COLUMNS if c != "ticket_id"]
    cells = F.array(
        *[F.struct(F.lit(c).alias("column_name"), _comparable_text(c, types[c]).alias("value")) for c in others]
    )
    # Only lines of conflicting ids (found from content digests) are expanded cell by cell.
    conflicting = conflicting_ids(lines).select("ticket_id")
    return (
        lines.join(conflicting, "ticket_id", "left_semi")
        .select("ticket_id", F.inline(cells))
        .distinct()
        .groupBy("ticket_id", "column_name")
        .agg(F.count(F.lit(1)).alias("value_count"))
        .filter(F.col("value_count") >= 2)
    )


def domain_counters(rows: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> list[Column]:
    """The eight named validation counters as aggregate expressions."""

    def outside(col: str, values: tuple[str, ...]) -> Column:
        return F.count_if(F.col(col).isNull() | ~F.col(col).isin(*values))

    response, resolution, rating = F.col("response_time_hrs"), F.col("resolution_time_hrs"), F.col("customer_rating")
    return [
        outside("category", config.categories).alias("invalid_categories"),
        outside("priority", config.priorities).alias("invalid_priorities"),
        outside("status", config.statuses).alias("invalid_statuses"),
        F.count_if(response.isNull() | (response < 0)).alias("invalid_response_times"),
        F.count_if(resolution < 0).alias("invalid_resolution_times"),
        F.count_if(~rating.between(config.rating_min, config.rating_max)).alias("invalid_ratings"),
        F.count_if(F.col("created_at").isNull()).alias("invalid_dates"),
        F.count_if((F.col("status") == config.resolved_status) & resolution.isNull()).alias("cross_field_issues"),
    ]


def missing_counters(rows: DataFrame) -> list[Column]:
    return [F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c in CONTENT_COLUMNS]


def _melt(one_row: DataFrame) -> DataFrame:
    """A one-row frame of counters to ``metric, value`` rows."""
    rows = F.array(
        *[F.struct(F.lit(c).alias("metric"), F.col(c).cast("bigint").alias("value")) for c in one_row.columns]
    )
    return one_row.select(F.inline(rows))


def validation_report(lines: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Counters over uncleaned parsed lines; nothing is removed, so rows before equal rows after."""
    main = lines.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.lit(0).cast("bigint").alias("duplicate_rows_removed"),
        *domain_counters(lines, config),
        *missing_counters(lines),
    )
    ids = (
        lines.groupBy("ticket_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_ticket_ids"))
    )
    return _melt(main.crossJoin(ids))


def cleaned_validation_report(
    normalized: DataFrame, cleaned: DataFrame, config: TicketConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Counters after cleaning: ``normalized`` are all parsed lines after normalisation, ``cleaned`` the kept rows."""
    before = duplicate_counts(normalized).select(F.col("lines").alias("rows_before"), "conflicting_ticket_ids")
    after = cleaned.agg(
        F.count(F.lit(1)).alias("rows_after"),
        *domain_counters(cleaned, config),
        *missing_counters(cleaned),
    )
    removed = F.col("rows_before") - F.col("rows_after")
    combined = before.crossJoin(after).select(
        "rows_before",
        "rows_after",
        removed.alias("duplicate_rows_removed"),
        removed.alias("duplicate_ticket_ids"),
        "conflicting_ticket_ids",
        *[c for c in after.columns if c != "rows_after"],
    )
    return _melt(combined)


def row_rules(config: TicketConfig = DEFAULT_CONFIG) -> Column:
    """Names of the not-null and known-priority rules a normalised row breaks, as an array."""
    checks = [F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in NOT_NULL_COLUMNS]
    unknown = F.when(F.col("priority").isNotNull() & ~F.col("priority").isin(*config.priorities), F.lit("unknown_priority"))
    checks.insert(NOT_NULL_COLUMNS.index("priority") + 1, unknown)
    return F.array_compact(F.array(*checks))


def load_constraint_violations(
    cleaned: DataFrame, stored_ids: DataFrame | None = None, config: TicketConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per cleaned row and broken load rule; ``already_stored`` when ``stored_ids`` is given."""
    rules = row_rules(config)
    if stored_ids is not None:
        known = stored_ids.select("ticket_id").distinct().withColumn("_stored", F.lit(True))
        cleaned = cleaned.join(known, "ticket_id", "left")
        rules = F.array_compact(F.concat(rules, F.array(F.when(F.col("_stored"), F.lit("already_stored")))))
    return cleaned.select("file_name", "line_no", "ticket_id", F.explode(rules).alias("rule"))


def quarantine_reasons(scanned: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every line that cannot load, once per reason.

    ``scanned`` holds raw lines with an ``accepted`` flag for their file.  A rejected file's lines
    get ``file_rejected`` only; other lines get the failed conversions and, after normalisation,
    the not-null and known-priority rules.
    """
    from ticketlens.operators.cleaning import normalize

    parsed = scanned.select(
        "file_name",
        "line_no",
        "accepted",
        F.when(strip_whitespace(F.col("ticket_id")) != "", strip_whitespace(F.col("ticket_id"))).alias("_raw_id"),
        *[failed_field(c).alias(f"_failed_{c}") for c in (*TIMESTAMP_COLUMNS, *NUMERIC_COLUMNS)],
        *[parsed_field(c).alias(c) for c in TYPED_FIELDS],
    )
    normalized = normalize(parsed, config)
    conversion = [F.when(F.col(f"_failed_{c}"), F.lit(f"bad_{c}")) for c in (*TIMESTAMP_COLUMNS, *NUMERIC_COLUMNS)]
    reasons = F.when(
        F.col("accepted"), F.array_compact(F.concat(F.array(*conversion), row_rules(config)))
    ).otherwise(F.array(F.lit("file_rejected")))
    return normalized.select(
        "file_name", "line_no", F.col("_raw_id").alias("ticket_id"), F.explode(reasons).alias("reason")
    )


def export_file_quality(files: DataFrame, rows: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per export file: acceptance, missing columns, line counts, failed conversions, duplicate lines.

    All counts come from one pass over the lines, grouped by content first and then by file.
    """
    failures = sum(
        (F.count_if(failed_field(c)) for c in (*TIMESTAMP_COLUMNS, *NUMERIC_COLUMNS)), F.lit(0)
    )
    per_file = (
        rows.groupBy("file_name", content_digest(rows, RAW_FIELDS).alias("_content"))
        .agg(F.count(F.lit(1)).alias("_n"), failures.alias("_failed"))
        .groupBy("file_name")
        .agg(
            F.sum("_n").alias("line_count"),
            F.sum(F.col("_n") - 1).alias("duplicate_lines"),
            F.sum("_failed").alias("failed_conversions"),
        )
    )
    declared = F.col("declared_rows")
    return checked_files(files, per_file, config).select(
        "file_name",
        "exported_at",
        "accepted",
        "missing_columns",
        "line_count",
        declared.alias("declared_rows"),
        F.coalesce(declared.isNotNull() & (declared != F.col("line_count")), F.lit(False)).alias("count_mismatch"),
        F.coalesce(F.col("failed_conversions"), F.lit(0)).cast("bigint").alias("failed_conversions"),
        F.coalesce(F.col("duplicate_lines"), F.lit(0)).cast("bigint").alias("duplicate_lines"),
    )


# ---------------------------------------------------------------- oracle SQL (DuckDB test oracle)

_C = DEFAULT_CONFIG


def _versions_sql(src: str) -> str:
    return f"""SELECT ticket_id, sum(n) AS lines, count(*) AS versions
FROM (SELECT {S.TYPED_NAMES}, count(*) AS n FROM ({src}) GROUP BY ALL) GROUP BY ticket_id"""


DUPLICATE_COUNTS_SQL = f"""
SELECT CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(lines - 1), 0) AS BIGINT) AS duplicate_ticket_ids,
       CAST(coalesce(sum(lines - versions), 0) AS BIGINT) AS exact_duplicate_rows,
       count(*) FILTER (WHERE ticket_id IS NOT NULL AND versions > 1) AS conflicting_ticket_ids
FROM ({_versions_sql(S.NORMALIZED)})"""

CONFLICTING_IDS_SQL = f"""
SELECT ticket_id, versions, CAST(lines AS BIGINT) AS lines FROM ({_versions_sql(S.NORMALIZED)})
WHERE ticket_id IS NOT NULL AND versions > 1"""

CONFLICT_DETAILS_SQL = " UNION ALL ".join(
    f"""SELECT ticket_id, '{c}' AS column_name,
       count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS value_count
FROM ({S.NORMALIZED}) WHERE ticket_id IS NOT NULL GROUP BY ticket_id
HAVING count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) >= 2"""
    for c, _ in S.TYPED
    if c != "ticket_id"
)


def _counters_sql() -> str:
    def outside(c, values):
        return f"count(*) FILTER (WHERE {c} IS NULL OR {c} NOT IN ({S.q(values)}))"

    parts = [
        f"{outside('category', _C.categories)} AS invalid_categories",
        f"{outside('priority', _C.priorities)} AS invalid_priorities",
        f"{outside('status', _C.statuses)} AS invalid_statuses",
        "count(*) FILTER (WHERE response_time_hrs IS NULL OR response_time_hrs < 0) AS invalid_response_times",
        "count(*) FILTER (WHERE resolution_time_hrs < 0) AS invalid_resolution_times",
        f"count(*) FILTER (WHERE customer_rating < {_C.rating_min} OR customer_rating > {_C.rating_max}) AS invalid_ratings",
        "count(*) FILTER (WHERE created_at IS NULL) AS invalid_dates",
        f"count(*) FILTER (WHERE status = '{_C.resolved_status}' AND resolution_time_hrs IS NULL) AS cross_field_issues",
    ]
    parts += [f"count(*) FILTER (WHERE {c} IS NULL) AS missing_{c}" for c, _ in S.TYPED]
    return ", ".join(parts)


def _unpivot(one_row: str) -> str:
    return f"UNPIVOT (SELECT COLUMNS(*)::BIGINT FROM ({one_row})) ON COLUMNS(*) INTO NAME metric VALUE value"


VALIDATION_REPORT_SQL = _unpivot(
    f"""SELECT count(*) AS rows_before, count(*) AS rows_after, 0 AS duplicate_rows_removed,
       (SELECT coalesce(sum(n - 1), 0) FROM (SELECT ticket_id, count(*) AS n FROM ({S.PARSED}) GROUP BY ticket_id)) AS duplicate_ticket_ids,
       {_counters_sql()}
FROM ({S.PARSED})"""
)

CLEANED_VALIDATION_REPORT_SQL = _unpivot(
    f"""SELECT (SELECT count(*) FROM ({S.NORMALIZED})) AS rows_before, count(*) AS rows_after,
       (SELECT count(*) FROM ({S.NORMALIZED})) - count(*) AS duplicate_rows_removed,
       (SELECT count(*) FROM ({S.NORMALIZED})) - count(*) AS duplicate_ticket_ids,
       (SELECT count(*) FROM ({_versions_sql(S.NORMALIZED)}) WHERE ticket_id IS NOT NULL AND versions > 1) AS conflicting_ticket_ids,
       {_counters_sql()}
FROM ({S.CLEANED})"""
)

LOAD_CONSTRAINT_VIOLATIONS_SQL = f"""
SELECT file_name, line_no, ticket_id, unnest({S.ROW_RULES}) AS rule FROM ({S.CLEANED})
UNION ALL
SELECT file_name, line_no, ticket_id, 'already_stored' FROM ({S.CLEANED})
WHERE ticket_id IN (SELECT ticket_id FROM ticket_store)"""

_CONVERTED = [(c, k) for c, k in S.TYPED if k != "s"]

_QUARANTINE_LINES = f"""
SELECT r.file_name, r.line_no, coalesce(a.accepted, false) AS accepted,
       nullif({S.strip("r.ticket_id")}, '') AS raw_id,
       {", ".join(f"{S.failed('r.' + c, S.parsed_value(c, k))} AS failed_{c}" for c, k in _CONVERTED)},
       {", ".join(f"{S.parsed_value(c, k)} AS {c}" for c, k in S.TYPED)}
FROM export_rows r LEFT JOIN ({S.FILE_CHECK}) a ON a.file_name = r.file_name"""

_QUARANTINE_NORMALIZED = S.normalized_from(
    _QUARANTINE_LINES, keep=("accepted", "raw_id", *[f"failed_{c}" for c, _ in _CONVERTED])
)

INVALID_ROW_QUARANTINE_SQL = f"""
SELECT file_name, line_no, raw_id AS ticket_id, 'file_rejected' AS reason FROM ({_QUARANTINE_NORMALIZED}) WHERE NOT accepted
UNION ALL
SELECT file_name, line_no, raw_id, unnest(list_filter([
  {", ".join(f"CASE WHEN failed_{c} THEN 'bad_{c}' END" for c, _ in _CONVERTED)}], lambda x: x IS NOT NULL))
FROM ({_QUARANTINE_NORMALIZED}) WHERE accepted
UNION ALL
SELECT file_name, line_no, raw_id, unnest({S.ROW_RULES}) FROM ({_QUARANTINE_NORMALIZED}) WHERE accepted"""

EXPORT_FILE_QUALITY_SQL = f"""
SELECT a.file_name, a.exported_at, a.accepted, a.missing_columns, CAST(a.line_count AS BIGINT) AS line_count,
       a.declared_rows, coalesce(a.declared_rows IS NOT NULL AND a.declared_rows <> a.line_count, false) AS count_mismatch,
       CAST(coalesce(f.failed, 0) AS BIGINT) AS failed_conversions, CAST(coalesce(d.dups, 0) AS BIGINT) AS duplicate_lines
FROM ({S.FILE_CHECK}) a
LEFT JOIN (SELECT r.file_name, {" + ".join(f"count(*) FILTER (WHERE {S.failed('r.' + c, S.parsed_value(c, k))})" for c, k in _CONVERTED)} AS failed
           FROM export_rows r GROUP BY r.file_name) f ON f.file_name = a.file_name
LEFT JOIN (SELECT file_name, sum(n - 1) AS dups FROM (
             SELECT file_name, {", ".join(c for c, _ in S.TYPED)}, count(*) AS n FROM export_rows GROUP BY ALL)
           GROUP BY file_name) d ON d.file_name = a.file_name"""
