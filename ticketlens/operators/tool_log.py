"""The log of the desk's assistant: which result answers which tool call, and which calls a call builds on.

Identifiers may recur within a session, so a result or a later call means the latest call before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.functions.ordering import latest_earlier


def tool_call_log(entries: DataFrame) -> DataFrame:
    """One row for each result, with the call it answers, and one for each call without results.

    A call without an identifier goes by ``call_`` and its tool's name.  ``needed_calls`` are the entries
    of the earlier calls that a call names.  Calls, results and texts stay whole, whatever is missing.
    """
    name = F.coalesce("call_id", F.concat(F.lit("call_"), F.coalesce("tool", F.lit(""))))
    calls = entries.where("kind = 'call'").select("session_id", "entry_id", name.alias("id"), "tool", "arguments", "needs")
    results = entries.where("kind = 'result'").select("session_id", "entry_id", F.col("call_id").alias("id"), "content")

    none = F.lit(None).cast("long").alias("call")
    made = calls.select("session_id", "id", "entry_id", F.col("entry_id").alias("call"), F.lit("call").alias("kind"))
    answers = results.select("session_id", "id", "entry_id", none, F.lit("result").alias("kind"))
    named = calls.select("session_id", F.explode(F.array_distinct("needs")).alias("id"), "entry_id", none, F.lit("need").alias("kind"))
    sought = made.unionByName(answers).unionByName(named).where("id IS NOT NULL")
    found = latest_earlier(sought, ["session_id", "id"], "entry_id", "call", "found").where("kind <> 'call' AND found IS NOT NULL")

    needed = found.where("kind = 'need'").groupBy(F.col("entry_id").alias("call_entry_id")).agg(F.array_sort(F.collect_set("found")).alias("needed"))
    answered = found.where("kind = 'result'").select("entry_id", F.col("found").alias("call_entry_id"))
    placed = results.join(answered, "entry_id", "left").select("session_id", "call_entry_id", F.col("entry_id").alias("result_entry_id"), "content")
    linked = (
        calls.withColumnRenamed("entry_id", "call_entry_id")
        .join(needed, "call_entry_id", "left")
        .join(placed.where("call_entry_id IS NOT NULL").drop("session_id"), "call_entry_id", "left")
        .withColumn("needed_calls", F.coalesce("needed", F.array().cast("array<bigint>")))
    )
    columns = ["session_id", "call_entry_id", "result_entry_id", "tool", "arguments", "content", "needed_calls"]
    return linked.select(columns).unionByName(placed.where("call_entry_id IS NULL"), allowMissingColumns=True)


# ---------------------------------------------------------------- reference SQL

TOOL_CALL_LOG_SQL = """
WITH c AS (SELECT *, coalesce(call_id, 'call_' || coalesce(tool, '')) AS id FROM tool_calls WHERE kind = 'call'),
r AS (SELECT r.session_id, r.entry_id, r.content, max(c.entry_id) AS call_entry_id
      FROM tool_calls r LEFT JOIN c ON c.session_id = r.session_id AND c.id = r.call_id AND c.entry_id < r.entry_id
      WHERE r.kind = 'result' GROUP BY ALL),
named AS (SELECT n.entry_id, max(c.entry_id) AS needed
          FROM (SELECT session_id, entry_id, unnest(list_distinct(needs)) AS need FROM c) n
          JOIN c ON c.session_id = n.session_id AND c.id = n.need AND c.entry_id < n.entry_id GROUP BY n.entry_id, n.need),
needs AS (SELECT entry_id, list(DISTINCT needed ORDER BY needed) AS needed FROM named GROUP BY entry_id)
SELECT c.session_id, c.entry_id AS call_entry_id, r.entry_id AS result_entry_id, c.tool, c.arguments, r.content,
       coalesce(needs.needed, CAST([] AS BIGINT[])) AS needed_calls
FROM c LEFT JOIN r ON r.call_entry_id = c.entry_id LEFT JOIN needs ON needs.entry_id = c.entry_id
UNION ALL
SELECT session_id, NULL, entry_id, NULL, NULL, content, NULL FROM r WHERE call_entry_id IS NULL"""
