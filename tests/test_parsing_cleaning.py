"""Parsing, whitespace, casing and keep-first on small handmade export lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ticketlens.functions.parsing import parse_number, parse_timestamp
from ticketlens.functions.text import collapse_whitespace, strip_whitespace
from ticketlens.operators import cleaning, validation
from ticketlens.operators.parse import typed_parse

RAW_SCHEMA = (
    "exported_at timestamp_ntz, file_name string, line_no bigint, ticket_id string, created_at string, "
    "category string, priority string, status string, response_time_hrs string, resolution_time_hrs string, "
    "agent_id string, customer_rating string, issue_summary string, channel string"
)


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v")).alias("o")).collect()]


def test_numbers_accept_plain_decimals_only(spark):
    values = ["61.25", " 2.5 ", "-1.5", "1e1", "+4", ".5", "7.", "NaN", "n/a", "1,5", "soon", "", None, "1e400", "0x1p3", "1d", "inf"]
    got = _one(spark, parse_number, values)
    assert got == [61.25, 2.5, -1.5, 10.0, 4.0, 0.5, 7.0, None, None, None, None, None, None, None, None, None, None]


def test_timestamps_accept_iso_shapes_and_real_instants(spark):
    values = [
        "2024-11-28 07:03",
        "2024-11-28 07:03:09",
        "2024-11-28T07:03:09",
        "2024-11-28 07:03:09.123456",
        "\t2024-11-28 07:03　",
        "2024-02-30 10:00:00",
        "28/11/2024 07:03",
        "2024-11-8 7:03",
        "2024-11-28 24:00",
        "yesterday",
        "",
        None,
    ]
    got = _one(spark, parse_timestamp, values)
    assert got[:5] == [
        dt.datetime(2024, 11, 28, 7, 3),
        dt.datetime(2024, 11, 28, 7, 3, 9),
        dt.datetime(2024, 11, 28, 7, 3, 9),
        dt.datetime(2024, 11, 28, 7, 3, 9, 123456),
        dt.datetime(2024, 11, 28, 7, 3),
    ]
    assert got[5:] == [None] * 7


def test_whitespace_is_unicode_aware(spark):
    values = ["  a  ", "\tb ", "　c ", "\x1cd\x1f", "   ", "", None, "x​y"]
    assert _one(spark, strip_whitespace, values) == ["a", "b", "c", "d", "", "", None, "x​y"]
    summaries = [" a \t\r\n b  c ", "one  two", "　"]
    assert _one(spark, collapse_whitespace, summaries) == ["a b c", "one two", ""]


def _lines(spark, rows):
    full = []
    for r in rows:
        base = dict(
            exported_at=dt.datetime(2024, 5, 1),
            file_name="f1.csv",
            line_no=1,
            ticket_id="TKT-1",
            created_at="2024-08-19T22:47:05",
            category="Technical",
            priority="High",
            status="Escalated",
            response_time_hrs="0.35",
            resolution_time_hrs="",
            agent_id="AGT-218",
            customer_rating="2.5",
            issue_summary="Scanner shows a grey page",
            channel=None,
        )
        base.update(r)
        full.append(base)
    cols = [c.split()[0] for c in RAW_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in full], RAW_SCHEMA)


def test_blank_fields_become_null_but_text_keeps_padding(spark):
    lines = _lines(spark, [dict(category=" billing ", resolution_time_hrs="", customer_rating=None)])
    row = typed_parse(lines).first()
    assert row["category"] == " billing "
    assert row["resolution_time_hrs"] is None and row["customer_rating"] is None


def test_casing_maps_known_values_and_keeps_unknown(spark):
    lines = _lines(
        spark,
        [dict(category=" billing ", priority="hIgh", status="reSolVed"), dict(line_no=2, category=" Sales ", priority=None, status="")],
    )
    rows = cleaning.normalize_casing(typed_parse(lines)).orderBy("line_no").collect()
    assert (rows[0]["category"], rows[0]["priority"], rows[0]["status"]) == ("Billing", "High", "Resolved")
    assert (rows[1]["category"], rows[1]["priority"], rows[1]["status"]) == ("Sales", None, None)


def test_keep_first_uses_file_order_not_arrival(spark):
    later = dt.datetime(2024, 6, 1)
    lines = _lines(
        spark,
        [
            dict(exported_at=later, file_name="a.csv", line_no=1, category="Billing"),
            dict(file_name="z.csv", line_no=7, category="Billing"),
            dict(file_name="z.csv", line_no=3, category="General"),
            dict(ticket_id=" TKT-1 ", file_name="z.csv", line_no=9, category="Sales"),
            dict(ticket_id=None, line_no=11),
            dict(ticket_id="", line_no=12),
        ],
    )
    parsed = typed_parse(lines)
    first = {r["ticket_id"]: r["category"] for r in cleaning.deduplicate(parsed).collect()}
    assert first == {"TKT-1": "General", " TKT-1 ": "Sales", None: "Technical"}
    cleaned = {r["ticket_id"]: (r["file_name"], r["line_no"]) for r in cleaning.clean(parsed).collect()}
    assert cleaned == {"TKT-1": ("z.csv", 3), None: ("f1.csv", 11)}


def test_cleaning_twice_changes_nothing(spark):
    lines = _lines(spark, [dict(issue_summary="  two\t\tspaces ", category=" BILLING ", ticket_id=" TKT-9 ")])
    once = cleaning.clean(typed_parse(lines))
    twice = cleaning.clean(once)
    assert once.drop("exported_at").collect() == twice.drop("exported_at").collect()


def test_duplicate_statistics(spark):
    lines = _lines(
        spark,
        [
            dict(line_no=1),
            dict(line_no=2),  # exact copy
            dict(line_no=3, category="Billing"),  # conflicting version
            dict(line_no=4, ticket_id="TKT-2"),
            dict(line_no=5, ticket_id=None),
            dict(line_no=6, ticket_id=None, category="Billing"),
        ],
    )
    normalized = cleaning.normalize(typed_parse(lines))
    counts = validation.duplicate_counts(normalized).first().asDict()
    assert counts == dict(lines=6, duplicate_ticket_ids=3, exact_duplicate_rows=1, conflicting_ticket_ids=1)
    ids = [tuple(r) for r in validation.conflicting_ids(normalized).collect()]
    assert ids == [("TKT-1", 2, 3)]
    details = [tuple(r) for r in validation.conflict_details(normalized).collect()]
    assert details == [("TKT-1", "category", 2)]


def test_report_counts_each_kind_of_defect(spark):
    """Every field takes each of its values in turn, at a pace of its own, so defects meet in all combinations."""
    fields = {
        "category": ("Billing", "Legal", ""),
        "priority": ("Critical", "Medium", "Someday", "Low"),
        "response_time_hrs": ("0", "-0.25", "17", "8.5", "later"),
        "customer_rating": ("1", "5", "0.9", "", "6", "3.5", "2"),
        "created_at": ("2024-12-24 18:00", "24.12.2024", "2024-06-31 09:00", "2024-07-07 07:07:07", "2024-10-10 10:10", "never", "", "2024-09-09 09:09", "2024-01-31 23:59"),
        "resolution_time_hrs": ("", "31", "-2", "0", "2.75", "90", "", "4", "5", "6", "x"),
        "status": ("Resolved", "Open"),
    }
    rows = [{f: values[n % len(values)] for f, values in fields.items()} for n in range(200)]
    lines = _lines(spark, [dict(line_no=n, ticket_id=f"L{n}", **row) for n, row in enumerate(rows)])
    report = {r["metric"]: r["value"] for r in validation.validation_report(typed_parse(lines)).collect()}

    def having(field: str, *values: str) -> int:
        return sum(row[field] in values for row in rows)

    assert report["rows_before"] == report["rows_after"] == report["missing_channel"] == 200
    assert report["invalid_categories"] == having("category", "Legal", "") and report["invalid_priorities"] == having("priority", "Someday")
    assert report["invalid_response_times"] == having("response_time_hrs", "-0.25", "later")
    assert report["invalid_resolution_times"] == having("resolution_time_hrs", "-2")
    assert report["invalid_ratings"] == having("customer_rating", "0.9", "6")
    assert report["invalid_dates"] == having("created_at", "24.12.2024", "2024-06-31 09:00", "never", "")
    assert report["cross_field_issues"] == sum(row["status"] == "Resolved" and row["resolution_time_hrs"] in ("", "x") for row in rows)


def test_content_digest_equality(spark):
    from ticketlens.functions.digest import content_digest

    df = spark.createDataFrame(
        [(1, None, 0.0), (2, "", 0.0), (3, None, -0.0), (4, "a", 1.5), (5, "a", 1.5)], "k int, s string, d double"
    )
    digests = {r["k"]: r["h"] for r in df.select("k", content_digest(df, ["s", "d"]).alias("h")).collect()}
    assert digests[1] != digests[2]
    assert digests[1] == digests[3]
    assert digests[4] == digests[5] != digests[1]


def test_whitespace_set_is_pythons(spark):
    from ticketlens.functions.text import WHITESPACE_CHARS

    assert set(WHITESPACE_CHARS) == {chr(c) for c in range(0x110000) if chr(c).isspace()}


def test_header_join_gives_exactly_accepted_lines(spark, data_dir):
    from ticketlens import jobs
    from ticketlens.sources import exports

    for folder in ("sf0.001", "odd"):
        files, rows = jobs.export_files(spark, f"{data_dir}/{folder}"), jobs.export_rows(spark, f"{data_dir}/{folder}")
        got = exports.accepted_lines(files, rows).select("file_name", "line_no")
        accepted = exports.file_acceptance(files, rows).filter("accepted").select("file_name")
        want = rows.join(accepted, "file_name").select("file_name", "line_no")
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
