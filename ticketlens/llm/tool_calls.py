"""Tool calls of an assistant, linked with their results and written as canonical JSON.

Calls and results meet in a hash join on their identifiers.  A call may need other calls' results; its
level is one more than the highest of theirs, and ordering by level puts every call after what it needs.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.functions.ordering import latest_earlier
from ticketlens.llm.storage import saved, table

# Arguments of the help desk's tools.
DESK_TOOLS = {
    "agent_card": {"properties": {"agent_id": "string", "weeks": "integer"}, "required": ["agent_id"]},
    "backlog_report": {"properties": {"priority": "string"}},
    "desk_overview": {"properties": {}},
    "find_tickets": {"properties": {"status": "string", "limit": "integer"}},
    "rating_report": {"properties": {"by": "string"}},
    "search_text": {"properties": {"text": "string"}, "required": ["text"]},
    "ticket_details": {"properties": {"ticket_id": "string"}, "required": ["ticket_id"]},
}
KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict}


def argument_error(arguments: object, schema: Mapping | None) -> str | None:
    """Why arguments don't fit a schema of ``properties`` (name to type), ``required`` names; null if they do."""
    if schema is None:
        return "unknown tool"
    if not isinstance(arguments, dict):
        return "arguments are not an object"
    missing = sorted(set(schema.get("required", ())) - arguments.keys())
    if missing:
        return f"missing {missing[0]}"
    for name, value in sorted(arguments.items()):
        kind = schema.get("properties", {}).get(name)
        if kind is None:
            return f"unknown argument {name}"
        if not isinstance(value, KINDS[kind]) or isinstance(value, bool) and kind != "boolean":
            return f"{name} is not of type {kind}"
    return None


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces; raises ValueError for what JSON in UTF-8 can't hold."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    text.encode()
    return text


def checked_message(tool: str | None, call_id: str, arguments: str | None, results: list[str], schema: Mapping | None) -> tuple[str, str | None]:
    """A call with its results as canonical JSON, and what is wrong with its arguments.

    Arguments that are no valid JSON, or nested too deeply to be read, stay in the message as the text they were.
    """
    call = {"id": call_id, "name": tool, "results": results}
    try:
        parsed = json.loads(arguments or "")
        return canonical(call | {"arguments": parsed}), argument_error(parsed, schema)
    except RecursionError:
        error = "arguments are nested too deeply"
    except ValueError:
        error = "arguments are not JSON"
    return canonical(call | {"arguments": arguments}), error


def checked_call(tool: Column, call_id: Column, arguments: Column, results: Column, schemas: Mapping[str, Mapping]) -> Column:
    """Struct of each call's ``message`` and ``error``."""

    @F.pandas_udf("message string, error string")
    def check(tools: pd.Series, ids: pd.Series, arguments: pd.Series, results: pd.Series) -> pd.DataFrame:
        rows = [checked_message(t, i, a, list(r), schemas.get(t)) for t, i, a, r in zip(tools, ids, arguments, results)]
        return pd.DataFrame(rows, columns=["message", "error"])

    return check(tool, call_id, arguments, results)


def call_levels(needs: DataFrame) -> DataFrame:
    """``call_id, level`` of every call in the links ``call_id, needs``, both of which exist.

    The level is the length of the longest chain of calls that must come before.  Each round keeps the
    links to calls that have links themselves, so there are as many rounds as the longest chain has
    calls.  Calls in or behind a circle have a null level.
    """
    links, counts = [saved(needs.select("call_id", "needs").distinct(), "links")], []
    while (count := links[-1].count()) and counts[-1:] != [count]:
        counts.append(count)
        blocked = links[-1].select(F.col("call_id").alias("needs")).distinct()
        links.append(saved(links[-1].join(blocked, "needs", "left_semi").select("call_id", "needs"), "links"))
    circular = len(counts) if count else None  # the last two rounds kept the same links
    levels = links[0].select("call_id", F.lit(1).alias("level"))
    for level, kept in enumerate(links[1:], 2):
        levels = levels.unionByName(kept.select("call_id", F.lit(level).alias("level")))
    levels = levels.groupBy("call_id").agg(F.max("level").cast("long").alias("level"))
    return levels if circular is None else levels.withColumn("level", F.when(F.col("level") <= circular, F.col("level")))


def linked_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row for each call with ``conv_id, call_id, level, message, error``.

    ``calls`` has ``conv_id, call_id, tool, arguments`` (JSON text) and ``needs`` (a call_id, an array of
    them, or null); ``results`` has ``call_id`` and ``result``.  Repeated rows count once: of calls that
    share an identifier the smallest stays, and a message lists each different result of its call.
    Rows without an identifier are left out, and so are needs that no call has.  A call without results
    lists none.  Order by ``conv_id, level, call_id`` to write a conversation's calls after the calls they need.
    """
    needs = F.col("needs") if calls.schema["needs"].dataType.typeName() == "array" else F.array("needs")
    fields = ["conv_id", "tool", "arguments", needs.alias("needs")]
    single = calls.where("call_id IS NOT NULL").groupBy("call_id").agg(F.min(F.struct(*fields)).alias("call")).select("call_id", "call.*")
    single = saved(single, "calls")
    links = single.select("call_id", F.explode("needs").alias("needs")).where("needs IS NOT NULL")
    links = links.join(single.select(F.col("call_id").alias("needs")), "needs", "left_semi")
    answers = results.where("call_id IS NOT NULL AND result IS NOT NULL").groupBy("call_id").agg(F.array_sort(F.collect_set("result")).alias("results"))
    joined = single.join(call_levels(links).withColumn("_linked", F.lit(True)), "call_id", "left").join(answers.hint("shuffle_hash"), "call_id", "left")
    level = F.when(F.col("_linked"), F.col("level")).otherwise(0)
    answered = F.coalesce("results", F.array().cast("array<string>"))
    checked = checked_call(F.col("tool"), F.col("call_id"), F.col("arguments"), answered, schemas)
    return joined.withColumn("level", level).withColumn("_checked", checked).select("conv_id", "call_id", "level", "_checked.*")


def logged_tool_calls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every call that the desk's assistant logged, under the number of its log entry.

    Identifiers recur within a session, so results and needs mean the latest call before them; a call
    without one goes by its tool.  Results that answer no call belong to no message.
    """
    log = table(spark, sf_dir, "tool_calls")
    name = F.coalesce("call_id", F.concat(F.lit("call_"), F.coalesce("tool", F.lit(""))))
    made = log.where("kind = 'call'").withColumn("name", name)
    none = F.lit(None).cast("long").alias("call")
    calls = made.select("session_id", "name", "entry_id", F.col("entry_id").alias("call"), none.alias("needed_by"))
    needs = made.select("session_id", F.explode("needs").alias("name"), "entry_id", none, F.col("entry_id").alias("needed_by"))
    results = log.where("kind = 'result'").select("session_id", F.col("call_id").alias("name"), "entry_id", none, none.alias("needed_by"))
    sought = calls.unionByName(needs).unionByName(results).where("session_id IS NOT NULL AND name IS NOT NULL")
    found = saved(latest_earlier(sought, ["session_id", "name"], "entry_id", "call", "found").where("call IS NULL AND found IS NOT NULL"), "found")

    needed = found.where("needed_by IS NOT NULL").groupBy(F.col("needed_by").alias("entry_id"))
    needed = needed.agg(F.collect_set(F.col("found").cast("string")).alias("needs"))
    numbered = made.drop("needs").join(needed, "entry_id", "left").select(
        F.col("session_id").alias("conv_id"), F.col("entry_id").cast("string").alias("call_id"), "tool", "arguments", F.array_sort("needs").alias("needs")
    )
    answers = found.where("needed_by IS NULL").select("entry_id", F.col("found").cast("string").alias("call_id"))
    answers = log.select("entry_id", F.col("content").alias("result")).join(answers, "entry_id")
    return linked_tool_calls(numbered, answers, DESK_TOOLS)
