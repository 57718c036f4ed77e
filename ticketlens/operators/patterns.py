"""Combinations of ticket attributes that go with late first responses."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.operators.service_levels import RESPONSE_TARGETS

ATTRIBUTES = ("category", "priority", "agent_id", "weekday", "hour")
MIN_SUPPORT = 0.01


def late_response_patterns(tickets: DataFrame, min_support: float = MIN_SUPPORT, targets: Mapping[str, float] = RESPONSE_TARGETS) -> DataFrame:
    """Every choice of one to five attribute values that at least ``min_support`` of the late tickets share.

    ``lift`` says how many times as often tickets with the pattern are late as all tickets.  Tickets are
    counted once by all five attributes; the patterns only add up those counts.
    """
    hours = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
    timed = tickets.withColumn("_target", F.try_element_at(hours, F.col("priority"))).where("_target IS NOT NULL AND response_time_hrs IS NOT NULL")
    timed = timed.withColumns({"weekday": F.weekday("created_at") + 1, "hour": F.hour("created_at")})
    counts = timed.groupBy(*ATTRIBUTES).agg(F.count("*").alias("n"), F.count_if(F.col("response_time_hrs") > F.col("_target")).alias("late"))
    every = counts.agg(F.sum("n").alias("all_tickets"), F.sum("late").alias("all_late"))
    found = counts.cube(*ATTRIBUTES).agg(F.sum("n").alias("tickets"), F.sum("late").alias("late_tickets"), F.grouping_id().alias("_free"))
    found = found.where(F.col("_free") < 2 ** len(ATTRIBUTES) - 1).crossJoin(F.broadcast(every)).where("late_tickets > 0")
    support = F.col("late_tickets") / F.col("all_late")
    lift = F.col("late_tickets") / F.col("tickets") / (F.col("all_late") / F.col("all_tickets"))
    return found.where(support >= min_support).select(*ATTRIBUTES, "tickets", "late_tickets", support.alias("support"), lift.alias("lift"))


# ---------------------------------------------------------------- reference SQL

_TARGET = "CASE priority " + " ".join(f"WHEN '{p}' THEN {h}" for p, h in RESPONSE_TARGETS.items()) + " END"
LATE_RESPONSE_PATTERNS_SQL = f"""
WITH t AS (SELECT *, CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour, response_time_hrs > {_TARGET} AS late
           FROM ticket_store WHERE {_TARGET} IS NOT NULL AND response_time_hrs IS NOT NULL),
p AS (SELECT {", ".join(ATTRIBUTES)}, count(*) AS tickets, count(*) FILTER (late) AS late_tickets, grouping({", ".join(ATTRIBUTES)}) AS free
      FROM t GROUP BY CUBE ({", ".join(ATTRIBUTES)})),
e AS (SELECT count(*) AS n, count(*) FILTER (late) AS late FROM t)
SELECT {", ".join(ATTRIBUTES)}, tickets, late_tickets, late_tickets / late AS support, late_tickets / tickets / (late / n) AS lift
FROM p, e WHERE free < {2 ** len(ATTRIBUTES) - 1} AND late_tickets > 0 AND late_tickets / late >= {MIN_SUPPORT}"""
