"""What customers write about: phrases that rise from one week to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PHRASE_WORDS, LISTED = 3, 10


def phrases(summary: Column, length: int = PHRASE_WORDS) -> Column:
    """Distinct groups of consecutive words, which are runs of letters and digits in lower case."""
    words = F.regexp_extract_all(F.lower(summary), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))

    def grouped(found: Column) -> Column:
        starts = F.slice(F.sequence(F.lit(1), F.size(found) + 1), F.lit(1), F.greatest(F.size(found) - length + 1, F.lit(0)))
        return F.array_distinct(F.transform(starts, lambda at: F.array_join(F.slice(found, at, F.lit(length)), " ")))

    return F.transform(F.array(words), grouped)[0]  # the words are found once, not for each phrase


def emerging_issues(tickets: DataFrame, listed: int = LISTED) -> DataFrame:
    """The phrases that rose most in each week, by squared rise over the tickets of both weeks.

    The first week has none to compare with.  Each ticket counts once for a phrase.
    """
    week = F.date_trunc("week", "created_at").cast("date")
    said = tickets.where("created_at IS NOT NULL").select(week.alias("week_start"), F.explode(phrases(F.col("issue_summary"))).alias("phrase"))
    counts = said.groupBy("week_start", "phrase").agg(F.count("*").alias("found"))
    # Each count stands for its own week and, as the one before, for the next.
    both = F.explode(F.array(*(F.struct(F.date_add("week_start", d).alias("week_start"), F.lit(d > 0).alias("before")) for d in (0, 7))))
    weekly = counts.select(both.alias("of"), "phrase", "found").groupBy("of.week_start", "phrase").agg(
        F.sum(F.when(~F.col("of.before"), F.col("found"))).alias("tickets"),
        F.coalesce(F.sum(F.when(F.col("of.before"), F.col("found"))), F.lit(0)).alias("tickets_before"),
    )
    rise = (F.col("tickets") - F.col("tickets_before")) ** 2 / (F.col("tickets") + F.col("tickets_before"))
    first = tickets.agg(F.date_trunc("week", F.min("created_at")).cast("date").alias("first"))
    risen = weekly.where("tickets > tickets_before").crossJoin(F.broadcast(first)).where("week_start > first").withColumn("rise", rise)
    position = F.row_number().over(Window.partitionBy("week_start").orderBy(F.desc("rise"), "phrase"))
    top = risen.withColumn("position", position).where(F.col("position") <= listed)
    return top.select("week_start", "position", "phrase", "tickets", "tickets_before", "rise")


# ---------------------------------------------------------------- reference SQL

EMERGING_ISSUES_SQL = rf"""
WITH w AS (SELECT ticket_id, CAST(date_trunc('week', created_at) AS DATE) AS week_start,
                  regexp_extract_all(lower(issue_summary), '[\p{{L}}\p{{N}}]+') AS w FROM ticket_store),
p AS (SELECT DISTINCT ticket_id, week_start, unnest(list_transform(range(1, len(w) - 1), lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS phrase FROM w),
c AS (SELECT week_start, phrase, count(*) AS tickets FROM p GROUP BY ALL),
b AS (SELECT c.*, coalesce(d.tickets, 0) AS tickets_before FROM c LEFT JOIN c d ON d.phrase = c.phrase AND d.week_start = c.week_start - 7),
r AS (SELECT *, (tickets - tickets_before) ** 2 / (tickets + tickets_before) AS rise FROM b
      WHERE tickets > tickets_before AND week_start > (SELECT min(week_start) FROM w))
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY rise DESC, phrase) AS position, phrase, tickets, tickets_before, rise
FROM r QUALIFY position <= {LISTED}"""
