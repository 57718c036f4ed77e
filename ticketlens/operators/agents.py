"""Fair comparisons of agents: ratings that allow for their number, and the most tickets open at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.config import DEFAULT_CONFIG, TicketConfig
from ticketlens.functions.rounding import mean_half_away
from ticketlens.operators.sql_common import mean, q


def fair_agent_ranking(tickets: DataFrame) -> DataFrame:
    """Rated agents by their average rating, moved towards the overall mean the fewer ratings it rests on.

    How far depends on how much ratings vary within and between agents, both estimated from the table.
    """
    rating = F.col("customer_rating")
    agents = tickets.where(rating.isNotNull()).groupBy("agent_id").agg(
        F.count("*").alias("n"), F.avg(rating).alias("m"), F.var_pop(rating).alias("spread"), mean_half_away(rating, 4).alias("average_rating")
    )
    every = agents.agg(
        F.sum("n").alias("all"),
        F.count("*").alias("k"),
        (F.sum(F.col("n") * F.col("m")) / F.sum("n")).alias("mean"),
        F.sum(F.col("n") * F.col("spread")).alias("inside"),
        F.sum(F.col("n") * F.col("n")).alias("squares"),
    )
    between = F.sum(F.col("n") * (F.col("m") - F.col("mean")) ** 2)
    joined = agents.crossJoin(F.broadcast(every))  # one row
    apart = joined.groupBy("all", "k", "mean", "inside", "squares").agg(between.alias("outside"))
    within = F.when(F.col("all") > F.col("k"), F.col("inside") / (F.col("all") - F.col("k")))
    split = F.when(F.col("k") > 1, (F.col("outside") - (F.col("k") - 1) * within) / (F.col("all") - F.col("squares") / F.col("all")))
    variances = apart.select("mean", within.alias("w"), F.greatest(split, F.lit(0.0)).alias("b"))
    share = F.when(F.col("b") > 0, F.col("b") / (F.col("b") + F.col("w") / F.col("n"))).otherwise(0.0)
    fair = agents.crossJoin(F.broadcast(variances)).withColumn("fair_rating", F.round(F.col("mean") + (F.col("m") - F.col("mean")) * share, 4))
    position = F.row_number().over(Window.orderBy("fair_rating", "agent_id")).cast("bigint")  # one row an agent
    return fair.select(position.alias("position"), "agent_id", "fair_rating", "average_rating", F.col("n").alias("rated_ticket_count"))


def agent_peak_load(tickets: DataFrame, config: TicketConfig = DEFAULT_CONFIG) -> DataFrame:
    """The most tickets each agent had open at one instant, and when that was first so.

    Openings and closings are added up within each day, and the days' sums are carried on, so the tickets
    of a queue that many share are spread over tasks.  Tickets of unknown status are left out.
    """
    seconds = F.round(F.col("resolution_time_hrs") * 3600).cast("bigint")
    solved = (F.col("status") == config.resolved_status) & (F.col("resolution_time_hrs") >= 0)
    opened = F.struct(F.col("created_at").alias("at"), F.lit(1).alias("change"))
    closed = F.struct(F.timestamp_add("SECOND", seconds, F.col("created_at")).alias("at"), F.lit(-1).alias("change"))
    events = F.when(F.col("status").isin(*config.unresolved_statuses), F.array(opened)).when(solved, F.array(opened, closed))
    changes = tickets.select("agent_id", F.explode(events).alias("event")).groupBy("agent_id", F.col("event.at").alias("at"))
    changes = changes.agg(F.sum("event.change").alias("change")).withColumn("day", F.to_date("at"))
    before = Window.partitionBy("agent_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("agent_id", "day").agg(F.sum("change").alias("total"))
    days = days.select("agent_id", "day", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carried"))
    until = Window.partitionBy("agent_id", "day").orderBy("at")
    running = changes.withColumn("here", F.sum("change").over(until)).join(days, ["agent_id", "day"])
    # The largest number comes first, and of equal ones the earliest.
    peak = F.min(F.struct((-F.col("carried") - F.col("here")).alias("fewer"), "at")).alias("peak")
    peaks = running.groupBy("agent_id").agg(peak).where("peak.fewer < 0")
    return peaks.select("agent_id", (-F.col("peak.fewer")).alias("peak_open"), F.col("peak.at").alias("peak_at"))


# ---------------------------------------------------------------- reference SQL

FAIR_AGENT_RANKING_SQL = f"""
WITH r AS (SELECT agent_id, customer_rating AS x FROM ticket_store WHERE customer_rating IS NOT NULL),
a AS (SELECT agent_id, count(*) AS n, avg(x) AS m, {mean("x", 4)} AS average_rating FROM r GROUP BY agent_id),
t AS (SELECT (SELECT avg(x) FROM r) AS mean, (SELECT sum((x - m) ** 2) FROM r JOIN a USING (agent_id)) AS inside,
             sum(n) AS total, count(*) AS k, sum(n * n) AS squares, sum(n * (m - (SELECT avg(x) FROM r)) ** 2) AS outside FROM a),
v AS (SELECT mean, inside / (total - k) AS w, greatest(0, (outside - (k - 1) * inside / (total - k)) / (total - squares / total)) AS b FROM t),
f AS (SELECT agent_id, n, average_rating, round(mean + (m - mean) * b / (b + w / n), 4) AS fair_rating FROM a, v)
SELECT row_number() OVER (ORDER BY fair_rating, agent_id) AS position, agent_id, fair_rating, average_rating, n AS rated_ticket_count FROM f"""

AGENT_PEAK_LOAD_SQL = f"""
WITH o AS (SELECT agent_id, created_at AS moment, 1 AS change FROM ticket_store
           WHERE status IN ({q(DEFAULT_CONFIG.unresolved_statuses)}) OR (status = '{DEFAULT_CONFIG.resolved_status}' AND resolution_time_hrs >= 0)
           UNION ALL
           SELECT agent_id, created_at + to_seconds(CAST(round(resolution_time_hrs * 3600) AS BIGINT)), -1 FROM ticket_store
           WHERE status = '{DEFAULT_CONFIG.resolved_status}' AND resolution_time_hrs >= 0),
s AS (SELECT agent_id, moment, sum(sum(change)) OVER (PARTITION BY agent_id ORDER BY moment) AS here FROM o GROUP BY agent_id, moment)
SELECT agent_id, CAST(here AS BIGINT) AS peak_open, moment AS peak_at FROM s WHERE here > 0
QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY here DESC, moment) = 1"""
