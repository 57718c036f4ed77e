"""Raw CSV files: which are accepted, how their fields are read, and the load of a whole folder.

All files here are made up for the tests, the broken ones on purpose.
"""

from __future__ import annotations

import datetime as dt
import os

from ticketlens import jobs
from ticketlens.config import REQUIRED_COLUMNS
from ticketlens.plans import refresh
from ticketlens.sources.csv_files import csv_file_report, csv_lines

HEADER = ",".join(REQUIRED_COLUMNS)


def line(ticket_id: str, priority: str = "Low", summary: str = "text") -> str:
    return f"{ticket_id},2024-01-01 10:00,General,{priority},Open,1.5,,AGT-101,,{summary}"


FILES = {
    "a/t.csv": f"{HEADER}\n{line('TKT-1')}\n  \t\n\n{line('TKT-2', summary='NA')}",
    "b/t.csv": "﻿" + f"{HEADER}\r\n{line('TKT-1', 'High')}\r\n{line('TKT-3', summary=chr(34) + 'says ""hi"", then' + chr(10) + chr(10) + 'leaves' + chr(34))}\r\n",
    "index.csv": f",{HEADER}\n0,{line('TKT-4')}\n",
    "wide.csv": ",".join(f"custom_{i}" for i in range(70)) + f",{HEADER}\n" + "," * 70 + line("TKT-5") + "\n",
    "short one.csv": f"{HEADER}\nTKT-6,2024-01-01 10:00\n",
    "bytes.csv": "",
    "blank.csv": " \n\r\n\t",
    "header.csv": HEADER + "\n",
    "lacking.csv": HEADER.replace("agent_id", "Agent_id").replace("status", "state") + f"\n{line('TKT-7')}\n",
    "open_quote.csv": f'{HEADER}\n{line("TKT-8")}\n{line("TKT-9", summary=chr(34) + "cut off")}\n',
    "long.csv": f"{HEADER}\n{line('TKT-10')},more\n",
}
LATIN = f"{HEADER}\n{line('TKT-11', summary='café')}\n{line('x')},more\n".encode("latin-1")


def received(spark):
    rows = [(p, dt.datetime(2024, 2, 1, n), t.encode()) for n, (p, t) in enumerate(FILES.items())]
    return spark.createDataFrame([*rows, ("latin.csv", None, LATIN), ("none.csv", None, None)], "path string, exported_at timestamp_ntz, content binary")


def test_every_file_is_reported(spark):
    got = {r["path"]: (r["status"], r["missing_columns"], r["row_count"]) for r in csv_file_report(received(spark)).collect()}
    assert got == {
        "a/t.csv": ("accepted", [], 2),
        "b/t.csv": ("accepted", [], 2),
        "index.csv": ("accepted", [], 1),
        "wide.csv": ("accepted", [], 1),
        "short one.csv": ("accepted", [], 1),
        "bytes.csv": ("empty", None, None),
        "blank.csv": ("empty", None, None),
        "none.csv": ("empty", None, None),
        "header.csv": ("no_rows", [], 0),
        "lacking.csv": ("missing_columns", ["status", "agent_id"], 1),
        "open_quote.csv": ("malformed", None, None),
        "long.csv": ("malformed", None, None),
        "latin.csv": ("undecodable", None, None),
    }


def test_fields_belong_to_the_columns_of_their_own_header(spark):
    got = {(r["file_name"], r["line_no"]): r for r in csv_lines(received(spark)).collect()}
    assert [k for k in sorted(got)] == [("a/t.csv", 1), ("a/t.csv", 2), ("b/t.csv", 1), ("b/t.csv", 2), ("index.csv", 1), ("short one.csv", 1), ("wide.csv", 1)]
    assert got["a/t.csv", 2]["issue_summary"] == "NA" and got["a/t.csv", 2]["customer_rating"] == ""
    assert got["b/t.csv", 2]["issue_summary"] == 'says "hi", then\n\nleaves'
    assert [got[k, 1]["ticket_id"] for k in ("index.csv", "wide.csv", "b/t.csv")] == ["TKT-4", "TKT-5", "TKT-1"]
    assert got["short one.csv", 1]["created_at"] == "2024-01-01 10:00" and got["short one.csv", 1]["priority"] is None


def test_first_loadable_record_of_each_ticket_is_stored(spark):
    stored = {r["ticket_id"]: r["priority"] for r in refresh.csv_ingest(received(spark)).collect()}
    assert stored == {"TKT-1": "Low", "TKT-2": "Low", "TKT-3": "Low", "TKT-4": "Low", "TKT-5": "Low"}


def test_a_folder_is_loaded_into_a_table_that_jobs_read(spark, tmp_path):
    for name, text in FILES.items():
        path = tmp_path / "intake" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (1_700_000_000 + len(name), 1_700_000_000 + len(name)))
    reports = f"{tmp_path}/reports"
    assert refresh.load_csv_folder(spark, f"{tmp_path}/intake", f"{tmp_path}/ticket_store.parquet", reports) == 5
    assert jobs.total_tickets(spark, str(tmp_path)).first()[0] == 5
    statuses = [r["status"] for r in spark.read.parquet(f"{reports}/files").collect()]
    assert len(statuses) == len(FILES) and statuses.count("empty") == 2
    assert {r["ticket_id"] for r in spark.read.parquet(f"{reports}/set_aside").collect()} == {"TKT-6"}
    assert spark.read.parquet(f"{reports}/validation").count() > 0
