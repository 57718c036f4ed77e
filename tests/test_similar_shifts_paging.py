"""Similar tickets, level shifts, pages behind a row, clustered tables and odd CSV files, each against a plain version.

All tickets and files here are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import random

import numpy as np
import pytest

from oracle import duck
from ticketlens import jobs
from ticketlens.functions.ordering import latest_earlier
from ticketlens.operators import search, shifts, similar
from ticketlens.sources import store
from ticketlens.sources.csv_files import csv_records


def words_of(summary: str) -> set[str]:
    return set("".join(c if c.isalnum() else " " for c in summary.lower()).split())


def best_matches(tickets: list[tuple[str, str, str]]) -> dict[str, list[float]]:
    """Similarities of the three best resolved tickets for each unresolved one, by comparing all."""
    found = {}
    for ticket_id, status, summary in tickets:
        mine = words_of(summary)
        if status in ("Open", "Escalated") and mine:
            others = [words_of(s) for _, other, s in tickets if other == "Resolved"]
            alike = sorted((len(mine & o) / len(mine | o) for o in others if o), reverse=True)
            found[ticket_id] = [round(x, 9) for x in alike[:3] if x >= 0.5]
    return {k: v for k, v in found.items() if v}


def test_similar_tickets_match_a_comparison_of_all(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_SETS", 7)  # words of many sets are split into blocks
    monkeypatch.setattr(similar, "LARGE_GROUPS", 20)
    source = random.Random(5)
    vocabulary = [f"w{i}" for i in range(14)]
    tickets = []
    for number in range(260):
        common = number % 3 == 0
        summary = "Printer JAM, again" if common else " - ".join(source.choices(vocabulary, k=source.randint(0, 9)))
        tickets.append((f"T{number}", source.choice(["Open", "Escalated", "Resolved", "Resolved", "Pending"]), summary))
    rows = similar.similar_resolved_tickets(spark.createDataFrame(tickets, "ticket_id string, status string, issue_summary string")).collect()
    got = {}
    for r in sorted(rows, key=lambda r: r["rank"]):
        got.setdefault(r.ticket_id, []).append(round(r.similarity, 9))
    assert got == best_matches(tickets)
    text = {t: words_of(s) for t, _, s in tickets}
    assert all(np.isclose(r.similarity, len(text[r.ticket_id] & text[r.similar_ticket_id]) / len(text[r.ticket_id] | text[r.similar_ticket_id])) for r in rows)
    assert len({(r.ticket_id, r.similar_ticket_id) for r in rows}) == len(rows)


def test_similar_tickets_of_the_stored_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {(r.ticket_id, r["rank"]): round(r.similarity, 9) for r in jobs.similar_resolved_tickets(spark, folder).collect()}
    assert got == {(a, b): round(c, 9) for a, b, c in duck(folder).execute(similar.SIMILARITY_BY_RANK_SQL).fetchall()}


def test_latest_earlier_rows_across_blocks(spark):
    source = random.Random(2)
    rows = [(source.choice("aab"), i // 2, i if source.random() < 0.3 else None) for i in range(300)]
    found = latest_earlier(spark.createDataFrame(rows, "key string, at long, value long"), ["key"], "at", "value", "before", block=8)
    for key, at, _, before in found.collect():
        earlier = [(a, v) for k, a, v in rows if k == key and a < at and v is not None]
        nearest = max((a for a, _ in earlier), default=None)
        assert before in ([v for a, v in earlier if a == nearest] or [None])


def cheapest_cuts(values: np.ndarray, days: int) -> float:
    """Least total over all ways to cut a short series, by trying every one."""
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))

    def best(start: int) -> float:
        if start == len(values):
            return 0.0
        ends = range(start + days, len(values) + 1)
        return min((((values[start:e] - values[start:e].mean()) ** 2).sum() + price + best(e) for e in ends), default=np.inf)

    return best(0)


def test_stretches_are_the_cheapest():
    source = np.random.default_rng(1)
    for case in range(30):
        values = source.normal(size=20) + np.repeat([0, case / 5], [8 + case % 5, 12 - case % 5])
        begins = shifts.steady_stretches(values, 3)
        price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(20)
        spans = list(zip(begins, [*begins[1:], 20]))
        total = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + price for a, b in spans)
        assert min(b - a for a, b in spans) >= 3 and np.isclose(total, cheapest_cuts(values, 3))
    assert shifts.steady_stretches(np.ones(50)) == [0] and shifts.steady_stretches(np.arange(13.0)) == [0]
    assert shifts.steady_stretches(np.repeat([0.0, 5.0], 20)) == [0, 20]


def test_planted_shifts_are_found_and_noise_is_not(spark):
    source = np.random.default_rng(3)
    rows = []
    for day in range(120):
        at = dt.datetime(2024, 1, 1, 9) + dt.timedelta(days=day)
        for category, usual in (("steady", 20), ("busy", 20 if day < 60 else 45)):
            rows += [(category, at, float(source.normal(10, 2))) for _ in range(source.poisson(usual))]
    found = shifts.level_shifts(spark.createDataFrame(rows, "category string, created_at timestamp_ntz, resolution_time_hrs double")).collect()
    assert [(r.category, r.measure) for r in found] == [("busy", "tickets")]
    assert abs((found[0].shift_day - dt.date(2024, 3, 1)).days) <= 2 and found[0].level_after > found[0].level_before + 15
    alarms = [len(shifts.steady_stretches(source.normal(size=365))) - 1 for _ in range(60)]
    assert np.mean(alarms) < 0.1  # false alarms in a year of pure noise


@pytest.mark.parametrize("order_by", ["ticket_id", "customer_rating", "created_at", "priority"])
@pytest.mark.parametrize("descending", [False, True])
def test_pages_behind_the_last_row_join_up(spark, order_by, descending):
    source = random.Random(7)
    times = [None, *(dt.datetime(2024, 1, d, 1, 2, 3, 456789) for d in (1, 2, 3))]
    rows = [(f"T{i:02}", source.choice([None, 1.5, 2.0, 4.5]), source.choice(times), source.choice([None, "Low", "High"])) for i in range(41)]
    tickets = spark.createDataFrame(rows, "ticket_id string, customer_rating double, created_at timestamp_ntz, priority string").coalesce(2)
    everything = search.ticket_search(tickets, order_by=order_by, descending=descending, limit=100).collect()
    pages, after = [], None
    while page := search.ticket_search(tickets, order_by=order_by, descending=descending, limit=12, after=after).collect():
        pages += page
        after = (page[-1][order_by], page[-1]["ticket_id"])
    assert pages == everything and len(pages) == 41


def test_filters_match_nothing_that_was_not_asked_for(spark):
    tickets = spark.createDataFrame([("None", True), ("a", False), (None, None)], "ticket_id string, is_resolved boolean")

    def found(**filters):
        return [r.ticket_id for r in search.ticket_search(tickets, filters=filters).collect()]

    assert found(ticket_id__in=[None]) == [] and found(ticket_id__in=[None, "a"]) == ["a"]
    assert found(is_resolved="maybe") == [] and found(is_resolved="No") == ["a"] and found(is_resolved__ne="maybe") == []


def rows_read(df) -> int:
    """Rows that the scan of an executed plan gave on after skipping row groups."""
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return leaves.apply(0).metrics().apply("numOutputRows").value()


def test_lookups_read_few_rows_of_a_clustered_table(spark, tmp_path):
    numbers = random.Random(1).sample(range(40_000), 40_000)
    tickets = spark.createDataFrame([(f"T{n:06}", f"A{n % 50:02}", "x" * 40) for n in numbers], "ticket_id string, agent_id string, issue_summary string")
    table, by_agent = f"{tmp_path}/tickets", f"{tmp_path}/by_agent"
    store.replace_table(tickets, table)
    assert store.cluster_table(spark, table, ["agent_id"], 64 << 10, copy=by_agent) == store.cluster_table(spark, table, group_bytes=64 << 10) == 40_000
    for path, column, value, number in ((table, "ticket_id", "T012345", 1), (by_agent, "agent_id", "A07", 800)):
        found = store.read_tickets(spark, path).where(f"{column} = '{value}'")
        assert len(found.collect()) == number and rows_read(found) < 40_000 / 5
    assert sorted(r.ticket_id for r in store.read_tickets(spark, table).collect()) == [f"T{n:06}" for n in range(40_000)]


def test_odd_csv_records():
    text = 'a,b\r\n"x" ,1\n"y"z,2\np\rq,"r\rs\r\nt"\n\r\n  \n"",\n'
    assert list(csv_records(text)) == [["a", "b"], ["x ", "1"], ["yz", "2"], ["p\rq", "r\rs\r\nt"], ["", ""]]
    assert list(csv_records("")) == [] and list(csv_records("a")) == [["a"]]
    for broken in ('a,b\n1,"2\n', '"'):
        with pytest.raises(csv.Error):
            list(csv_records(broken))
