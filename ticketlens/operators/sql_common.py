"""Building blocks of the DuckDB oracle SQL that the tests compare the Spark jobs with.

The SQL states what each job returns in the plainest relational form, over the tables
registered as views under their own names (``export_files``, ``export_rows``,
``ticket_store``).  It is a test oracle only; the jobs never run it.
"""

from __future__ import annotations

from ticketlens.config import DEFAULT_CONFIG as C
from ticketlens.functions.parsing import NUMBER_PATTERN, TIMESTAMP_PATTERN

# The white-space class of ticketlens.functions.text, in RE2 syntax.
WS = r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def q(values) -> str:
    """A SQL list of string literals."""
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def collapse(x: str) -> str:
    return strip(f"regexp_replace({x}, '{WS}+', ' ', 'g')")


def mean(x: str, digits: int) -> str:
    """Exact decimal mean rounded half away from zero, in integer arithmetic."""
    units = f"CAST(sum(CAST({x} AS DECIMAL(24,6))) * 1000000 AS HUGEINT)"
    n = f"count({x})"
    scale = 10**digits
    return (
        f"CASE WHEN {n} > 0 THEN sign({units}) * "
        f"((abs({units}) * {2 * scale} + {n} * 1000000) // ({n} * 2000000)) / {float(scale)} END"
    )


def fixed(x: str, digits: int) -> str:
    """Round a double by its exact binary value, as fixed-point printing does."""
    return f"CAST(printf('%.{digits}f', {x}) AS DOUBLE)"


def parse_ts(x: str) -> str:
    t = strip(f"nullif({x}, '')")
    return f"CASE WHEN regexp_full_match({t}, '{TIMESTAMP_PATTERN[1:-1]}') THEN TRY_CAST(replace({t}, 'T', ' ') AS TIMESTAMP) END"


def parse_num(x: str) -> str:
    t = strip(f"nullif({x}, '')")
    v = f"TRY_CAST({t} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({t}, '{NUMBER_PATTERN[1:-1]}') AND NOT isinf({v}) THEN {v} END"


def failed(x: str, parsed: str) -> str:
    return f"(coalesce({strip(x)} <> '', false) AND {parsed} IS NULL)"


REQUIRED = q(C.required_columns)

LINE_COUNTS = "SELECT file_name, count(*) AS line_count FROM export_rows GROUP BY file_name"

FILE_CHECK = f"""
SELECT f.file_name, f.exported_at, f.header, f.declared_rows,
       coalesce(lc.line_count, 0) AS line_count,
       list_filter([{REQUIRED}], lambda c: NOT list_contains(f.header, c)) AS missing_columns,
       len(list_filter([{REQUIRED}], lambda c: NOT list_contains(f.header, c))) = 0
         AND coalesce(lc.line_count, 0) > 0 AS accepted
FROM export_files f LEFT JOIN ({LINE_COUNTS}) lc USING (file_name)
"""

TYPED = (
    ("ticket_id", "s"),
    ("created_at", "t"),
    ("category", "s"),
    ("priority", "s"),
    ("status", "s"),
    ("response_time_hrs", "n"),
    ("resolution_time_hrs", "n"),
    ("agent_id", "s"),
    ("customer_rating", "n"),
    ("issue_summary", "s"),
    ("channel", "s"),
)
TYPED_NAMES = ", ".join(c for c, _ in TYPED)


def parsed_value(c: str, kind: str, prefix: str = "r.") -> str:
    x = f"{prefix}{c}"
    if kind == "t":
        return parse_ts(x)
    if kind == "n":
        return parse_num(x)
    return f"nullif({x}, '')"


PARSED = f"""
SELECT a.exported_at, r.file_name, r.line_no,
       {", ".join(f"{parsed_value(c, k)} AS {c}" for c, k in TYPED)}
FROM export_rows r JOIN ({FILE_CHECK}) a ON a.file_name = r.file_name AND a.accepted
"""


def _case_map(x: str, values) -> str:
    whens = " ".join(f"WHEN '{v.lower()}' THEN '{v}'" for v in values)
    return f"CASE lower({strip(x)}) {whens} ELSE {strip(x)} END"


def normalized_from(src: str, keep: tuple[str, ...] = ("exported_at",)) -> str:
    cols = []
    for c, k in TYPED:
        if c == "issue_summary":
            cols.append(f"{collapse(c)} AS {c}")
        elif c in ("category", "priority", "status"):
            cols.append(f"{_case_map(c, C.canonical_values[c])} AS {c}")
        elif k == "s":
            cols.append(f"{strip(c)} AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(keep)}, file_name, line_no, {', '.join(cols)} FROM ({src})"


NORMALIZED = normalized_from(PARSED)

WHITESPACE_ONLY = f"""
SELECT exported_at, file_name, line_no,
       {", ".join((collapse(c) if c == "issue_summary" else strip(c)) + f" AS {c}" if k == "s" else c for c, k in TYPED)}
FROM ({PARSED})
"""

CASING_ONLY = f"""
SELECT exported_at, file_name, line_no,
       {", ".join(_case_map(c, C.canonical_values[c]) + f" AS {c}" if c in ("category", "priority", "status") else c for c, _ in TYPED)}
FROM ({PARSED})
"""


def first_per_id(src: str, last: bool = False) -> str:
    d = " DESC" if last else ""
    return f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY ticket_id ORDER BY exported_at{d}, file_name{d}, line_no{d}) AS _rn
  FROM ({src})) WHERE _rn = 1
"""


CLEANED = first_per_id(NORMALIZED)

LINE_COLUMNS = f"file_name, line_no, {TYPED_NAMES}"

ROW_RULES = f"""list_filter([
  CASE WHEN ticket_id IS NULL THEN 'null_ticket_id' END,
  CASE WHEN created_at IS NULL THEN 'null_created_at' END,
  CASE WHEN category IS NULL THEN 'null_category' END,
  CASE WHEN priority IS NULL THEN 'null_priority' END,
  CASE WHEN priority IS NOT NULL AND priority NOT IN ({q(C.priorities)}) THEN 'unknown_priority' END,
  CASE WHEN status IS NULL THEN 'null_status' END,
  CASE WHEN response_time_hrs IS NULL THEN 'null_response_time_hrs' END,
  CASE WHEN agent_id IS NULL THEN 'null_agent_id' END,
  CASE WHEN issue_summary IS NULL THEN 'null_issue_summary' END], lambda x: x IS NOT NULL)"""

BASE_COLUMNS = ", ".join(C.required_columns)


def _bucket(x: str, edges, labels) -> str:
    parts = [f"WHEN {x} < {edges[0]} THEN '{labels[0]}'"]
    parts += [f"WHEN {x} < {e} THEN '{lab}'" for e, lab in zip(edges[1:], labels[1:-1])]
    parts.append(f"WHEN {x} >= {edges[-1]} THEN '{labels[-1]}'")
    return "CASE " + " ".join(parts) + " END"


def features_from(src: str) -> str:
    """The ten typed columns of ``src`` and the sixteen features, aged against its largest created_at."""
    age = "(CASE WHEN _age < 0 THEN 0.0 ELSE _age END)"
    return f"""
SELECT {BASE_COLUMNS},
  coalesce(status = '{C.resolved_status}', false) AS is_resolved,
  coalesce(status IN ({q(C.unresolved_statuses)}), false) AS is_unresolved,
  coalesce(priority IN ({q(C.high_priorities)}), false) AS is_high_priority,
  coalesce(priority = '{C.critical_priority}', false) AS is_critical,
  CAST(CASE priority {" ".join(f"WHEN '{p}' THEN {lv}" for p, lv in C.priority_levels)} END AS INTEGER) AS priority_level,
  {_bucket("response_time_hrs", C.response_edges, C.response_labels)} AS response_time_bucket,
  {_bucket("resolution_time_hrs", C.resolution_edges, C.resolution_labels)} AS resolution_time_bucket,
  {age} AS ticket_age_hours,
  CASE WHEN coalesce(status IN ({q(C.unresolved_statuses)}), false) THEN {age} END AS unresolved_age_hours,
  coalesce(status IN ({q(C.unresolved_statuses)}) AND {age} > {C.sla_hours}, false) AS is_unresolved_over_24h,
  coalesce(priority = '{C.critical_priority}' AND status IN ({q(C.unresolved_statuses)}), false) AS is_critical_unresolved,
  customer_rating IS NOT NULL AS has_customer_rating,
  coalesce(customer_rating < {C.low_rating_below}, false) AS low_customer_rating,
  resolution_time_hrs IS NOT NULL AS has_resolution_time,
  coalesce(resolution_time_hrs > {C.long_resolution_hours}, false) AS long_resolution,
  priority || '_' || category AS priority_category
FROM (SELECT *, (epoch_us((SELECT max(created_at) FROM ({src}))) - epoch_us(created_at)) / 3600000000.0 AS _age
      FROM ({src}))
"""


FEATURED = features_from("SELECT * FROM ticket_store")

THRESHOLDS_OF = """
SELECT {by_cols} count({x}) AS n,
       quantile_cont({x}, 0.25) AS q1u, quantile_cont({x}, 0.75) AS q3u
FROM ({src}) WHERE {x} IS NOT NULL AND NOT isnan({x}) {group}
"""


def thresholds(src: str, x: str, by: str | None = None) -> str:
    by_cols = f"{by}," if by else ""
    group = f"GROUP BY {by}" if by else ""
    base = THRESHOLDS_OF.format(by_cols=by_cols, x=x, src=src, group=group)
    f = C.iqr_factor
    ok = f"n >= {C.iqr_min_sample}"
    return f"""
SELECT {by_cols}
  CASE WHEN {ok} THEN {fixed("q1u", 4)} END AS q1,
  CASE WHEN {ok} THEN {fixed("q3u", 4)} END AS q3,
  CASE WHEN {ok} THEN {fixed("q3u - q1u", 4)} END AS iqr,
  CASE WHEN {ok} THEN {fixed(f"q3u + {f} * (q3u - q1u)", 4)} END AS upper_bound,
  CASE WHEN {ok} THEN {fixed(f"greatest(0.0, q1u - {f} * (q3u - q1u))", 4)} END AS lower_bound,
  n AS sample_size, {ok} AS has_sufficient_data
FROM ({base})
"""
