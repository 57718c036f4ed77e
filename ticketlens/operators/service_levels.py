"""How well the desk keeps its promises: first responses in time, and the chance of a quick solution."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, TicketConfig
from ticketlens.operators.features import reference_time

RESPONSE_TARGETS = {"Critical": 1.0, "High": 4.0, "Medium": 12.0, "Low": 24.0}  # hours
HORIZONS = (4, 12, 24, 48)  # hours


def sla_first_response_by_agent(tickets: DataFrame, targets: Mapping[str, float] = RESPONSE_TARGETS) -> DataFrame:
    """Per agent: tickets with a target and a first response, and how many of them met the target."""
    hours = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
    answered = tickets.withColumn("_target", F.try_element_at(hours, F.col("priority")))
    answered = answered.where(F.col("_target").isNotNull() & F.col("response_time_hrs").isNotNull())
    counted = answered.groupBy("agent_id").agg(
        F.count("*").alias("tickets"), F.count_if(F.col("response_time_hrs") <= F.col("_target")).alias("met")
    )
    return counted.withColumn("met_share", F.col("met") / F.col("tickets"))


def resolution_chance_by_priority(
    tickets: DataFrame, at: _dt.datetime | None = None, horizons: Sequence[int] = HORIZONS, config: TicketConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Kaplan-Meier estimate per priority of being resolved within each horizon.

    Open tickets count as unresolved up to their age at the reference time.  Times are counted within
    their minute and the minutes are added up, so no task sees all times of a priority.
    """
    age = F.timestamp_diff("MICROSECOND", F.col("created_at"), reference_time(tickets, at)) / F.lit(3_600_000_000.0)
    resolved = F.col("status") == config.resolved_status
    hours = F.when(resolved & (F.col("resolution_time_hrs") >= 0), F.col("resolution_time_hrs"))
    hours = hours.when(F.col("status").isin(*config.unresolved_statuses), F.greatest(age, F.lit(0.0)))
    timed = tickets.select("priority", hours.alias("hours"), resolved.alias("resolved")).where("hours IS NOT NULL")

    longest = F.lit(float(max(horizons)))
    minute = F.when(F.col("hours") <= longest, F.floor(F.col("hours") * 60))  # null beyond the horizons
    times = timed.groupBy("priority", minute.alias("minute"), F.when(F.col("hours") <= longest, F.col("hours")).alias("hours")).agg(
        F.count("*").alias("ended"), F.count_if("resolved").alias("solved")
    )
    earlier = Window.partitionBy("priority").orderBy(F.col("minute").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    minutes = times.groupBy("priority", "minute").agg(F.sum("ended").alias("ended"))
    minutes = minutes.select(
        "priority",
        "minute",
        F.coalesce(F.sum("ended").over(earlier), F.lit(0)).alias("before_minute"),
        F.sum("ended").over(Window.partitionBy("priority")).alias("tickets"),
    )
    within = Window.partitionBy("priority", "minute").orderBy("hours").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("before_minute") + F.coalesce(F.sum("ended").over(within), F.lit(0))
    unsolved = times.join(minutes, ["priority", "minute"]).withColumn("unsolved", 1 - F.col("solved") / (F.col("tickets") - before))

    every = F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon_hrs")
    chances = unsolved.select("priority", "hours", "unsolved", every).where("hours <= horizon_hrs")
    chances = chances.groupBy("priority", "horizon_hrs").agg((1 - F.product("unsolved")).alias("share"))
    totals = timed.groupBy("priority").agg(F.count("*").alias("tickets")).select("priority", "tickets", every)
    return totals.join(chances, ["priority", "horizon_hrs"], "left").select(
        "priority", "horizon_hrs", "tickets", F.coalesce("share", F.lit(0.0)).alias("resolved_share")
    )


# ---------------------------------------------------------------- reference SQL

SLA_FIRST_RESPONSE_BY_AGENT_SQL = """
SELECT agent_id, count(*) AS tickets, count(*) FILTER (response_time_hrs <= target) AS met,
       count(*) FILTER (response_time_hrs <= target) / count(*) AS met_share
FROM ticket_store JOIN (VALUES ('Critical', 1), ('High', 4), ('Medium', 12), ('Low', 24)) t(priority, target) USING (priority)
WHERE response_time_hrs IS NOT NULL GROUP BY agent_id"""

RESOLUTION_CHANCE_BY_PRIORITY_SQL = """
WITH timed AS (
  SELECT priority, status = 'Resolved' AS resolved,
         CASE WHEN status = 'Resolved' THEN CASE WHEN resolution_time_hrs >= 0 THEN resolution_time_hrs END
              WHEN status IN ('Open', 'Escalated') THEN
                greatest(0, (epoch_us((SELECT max(created_at) FROM ticket_store)) - epoch_us(created_at)) / 3600000000.0) END AS hours
  FROM ticket_store),
counted AS (SELECT priority, hours, count(*) AS ended, count(*) FILTER (resolved) AS solved FROM timed WHERE hours IS NOT NULL GROUP BY ALL),
risk AS (SELECT *, sum(ended) OVER (PARTITION BY priority ORDER BY hours DESC) AS n FROM counted)
SELECT priority, horizon_hrs, CAST(sum(ended) AS BIGINT) AS tickets,
       coalesce(1 - product(1 - solved / n) FILTER (hours <= horizon_hrs), 0) AS resolved_share
FROM risk, (VALUES (4), (12), (24), (48)) h(horizon_hrs) GROUP BY priority, horizon_hrs"""
