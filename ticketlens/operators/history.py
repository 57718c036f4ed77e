"""What exports tell about tickets over time: versions, reopened tickets, and past days' headline figures.

All work on normalised lines that can be stored, per ticket and in file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, REQUIRED_COLUMNS, TicketConfig
from ticketlens.operators import sql_common as S
from ticketlens.sources.exports import ORDER_COLUMNS


def _in_file_order(value: Column) -> Column:
    """A window function over the lines of each ticket in file order."""
    return value.over(Window.partitionBy("ticket_id").orderBy(*ORDER_COLUMNS))


def ticket_history(lines: DataFrame) -> DataFrame:
    """One row for each version of a ticket, with the span of time in which it held.

    A line starts a version unless it equals the ticket's line before it in all typed columns.
    """
    state = F.struct(*REQUIRED_COLUMNS)
    started = lines.withColumn("_before", _in_file_order(F.lag(state))).where(~F.col("_before").eqNullSafe(state))
    return started.select(
        *REQUIRED_COLUMNS,
        _in_file_order(F.row_number()).cast("bigint").alias("version"),
        F.col("exported_at").alias("valid_from"),
        _in_file_order(F.lead("exported_at")).alias("valid_to"),
        "file_name",
        "line_no",
    )


def reopened_tickets(lines: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each pair of following lines in which a ticket goes from resolved back to unresolved.

    Lines with an unknown status are passed over.
    """
    before = _in_file_order(F.lag(F.struct("status", "file_name", "line_no")))
    known = lines.where(F.col("status").isin(config.resolved_status, *config.unresolved_statuses)).withColumn("_before", before)
    return known.where((F.col("_before.status") == config.resolved_status) & (F.col("status") != config.resolved_status)).select(
        "ticket_id",
        F.col("_before.file_name").alias("resolved_file"),
        F.col("_before.line_no").alias("resolved_line_no"),
        F.col("file_name").alias("reopened_file"),
        F.col("line_no").alias("reopened_line_no"),
        "status",
        F.col("exported_at").alias("reopened_at"),
    )


def dashboard_history(stored: DataFrame, lines: DataFrame, files: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """Headline figures of the ticket table as it stood at the end of each day.

    ``stored`` are tickets with ``loaded_at``, ``lines`` the storable lines of accepted exports, and ``files``
    those exports.  A stored ticket holds from its load until an export names it, and an exported version until
    the next one.  Each version adds to the figures on the first day that ends with it and takes that back on
    the day that ends without it, so a running sum over days replaces a table for each day.
    Days run from the first load or export to the last.
    """
    columns = ("ticket_id", "created_at", "priority", "status")
    versions = lines.select(*columns, F.to_date("exported_at").alias("exported_on"), *ORDER_COLUMNS).withColumn("day", F.col("exported_on"))
    versions = versions.unionByName(stored.select(*columns, F.to_date("loaded_at").alias("day")), allowMissingColumns=True)
    # Stored rows have no export time and come first.
    until = F.expr(f"lead(exported_on) IGNORE NULLS OVER (PARTITION BY ticket_id ORDER BY {', '.join(ORDER_COLUMNS)})")
    versions = versions.withColumn("until", until).where("until IS NULL OR day < until")

    unresolved = F.coalesce(F.col("status").isin(*config.unresolved_statuses), F.lit(False))
    critical = unresolved & F.coalesce(F.col("priority") == config.critical_priority, F.lit(False))
    # A ticket created on one day is over 24 hours old at the end of the next.
    late_from = F.greatest("day", F.date_add(F.to_date("created_at"), 1))
    late = unresolved & F.col("created_at").isNotNull() & (F.col("until").isNull() | (late_from < F.col("until")))

    figures = ("total_tickets", "unresolved_tickets", "critical_unresolved", "unresolved_over_24h")

    def change(day: Column, sign: int, *counted: Column) -> Column:
        return F.struct(day.alias("day"), *[(sign * c.cast("int")).alias(n) for n, c in zip(figures, counted)])

    no, yes = F.lit(False), F.lit(True)
    changes = F.array(
        change(F.col("day"), 1, yes, unresolved, critical, no),
        change(F.col("until"), -1, yes, unresolved, critical, late),
        change(late_from, 1, no, no, no, late),
    )
    daily = versions.select(F.inline(changes)).groupBy("day").agg(*[F.sum(c).alias(c) for c in figures])
    times = stored.select(F.col("loaded_at").alias("at")).unionByName(files.select(F.col("exported_at").alias("at")))
    days = times.agg(F.to_date(F.min("at")).alias("first"), F.to_date(F.max("at")).alias("last")).where("first IS NOT NULL")
    calendar = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)  # one row for each day
    total, unsolved, urgent, old = (F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(c) for c in figures)
    return calendar.join(daily, "day", "left").select("day", total, unsolved, urgent, old).select(
        "day", *figures[:3], (F.col("total_tickets") - F.col("unresolved_tickets")).alias("resolved_tickets"), figures[3]
    )


# ---------------------------------------------------------------- reference SQL

_LOADABLE = f"SELECT * FROM ({S.NORMALIZED}) WHERE len({S.ROW_RULES}) = 0"
_PER_TICKET = "PARTITION BY ticket_id ORDER BY exported_at, file_name, line_no"

TICKET_HISTORY_SQL = f"""
SELECT {S.BASE_COLUMNS}, row_number() OVER ({_PER_TICKET}) AS version, exported_at AS valid_from,
       lead(exported_at) OVER ({_PER_TICKET}) AS valid_to, file_name, line_no
FROM (SELECT *, row({S.BASE_COLUMNS}) AS state, lag(row({S.BASE_COLUMNS})) OVER ({_PER_TICKET}) AS before FROM ({_LOADABLE}))
WHERE before IS DISTINCT FROM state"""

REOPENED_TICKETS_SQL = f"""
SELECT ticket_id, old_file AS resolved_file, old_line AS resolved_line_no, file_name AS reopened_file,
       line_no AS reopened_line_no, status, exported_at AS reopened_at
FROM (SELECT *, lag(status) OVER ({_PER_TICKET}) AS old_status, lag(file_name) OVER ({_PER_TICKET}) AS old_file,
             lag(line_no) OVER ({_PER_TICKET}) AS old_line
      FROM ({_LOADABLE}) WHERE status IN ('Resolved', 'Open', 'Escalated'))
WHERE old_status = 'Resolved' AND status <> 'Resolved'"""

# The table of each day is built anew from all loads and exports up to then.
DASHBOARD_HISTORY_SQL = f"""
WITH lines AS ({_LOADABLE}),
times AS (SELECT loaded_at AS t FROM ticket_store UNION ALL SELECT exported_at FROM ({S.FILE_CHECK}) WHERE accepted),
days AS (SELECT CAST(unnest(generate_series(CAST(min(t) AS DATE), CAST(max(t) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM times),
exported AS (
  SELECT day, ticket_id, created_at, priority, status FROM days JOIN lines ON exported_at < day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (PARTITION BY day, ticket_id ORDER BY exported_at DESC, file_name DESC, line_no DESC) = 1),
tickets AS (
  SELECT * FROM exported UNION ALL
  SELECT day, s.ticket_id, s.created_at, s.priority, s.status FROM days JOIN ticket_store s ON s.loaded_at < day + INTERVAL 1 DAY
  ANTI JOIN exported e ON e.day = days.day AND e.ticket_id = s.ticket_id)
SELECT day, count(ticket_id) AS total_tickets,
       count(*) FILTER (status IN ('Open', 'Escalated')) AS unresolved_tickets,
       count(*) FILTER (status IN ('Open', 'Escalated') AND priority = 'Critical') AS critical_unresolved,
       count(ticket_id) - count(*) FILTER (status IN ('Open', 'Escalated')) AS resolved_tickets,
       count(*) FILTER (status IN ('Open', 'Escalated') AND created_at < day + INTERVAL 1 DAY - INTERVAL 24 HOUR) AS unresolved_over_24h
FROM days LEFT JOIN tickets USING (day) GROUP BY day"""
