"""Raw CSV exports: which files can be loaded, and their lines as raw text.

A quoted field may hold line breaks, so only a reader that starts at the top of a file knows where
its records end.  Each file is therefore read whole by one task, and files are spread over tasks;
memory grows with the largest file, not with their number.  Every field belongs to the column that
its own file's header names: column order, further columns and unnamed ones make no difference.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.config import REQUIRED_COLUMNS
from ticketlens.sources.exports import RAW_FIELDS

ACCEPTED = "accepted"
LONE_CR = re.compile("\r(?!\n)")
BATCH_LINES = 5000
REPORT_SCHEMA = "path string, status string, missing_columns array<string>, row_count bigint"
LINES_SCHEMA = "exported_at timestamp_ntz, file_name string, line_no bigint, " + ", ".join(f"{c} string" for c in RAW_FIELDS)


def read_csv_folder(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """``path, exported_at, content`` of every file in ``folder`` and below it.

    The path is the file's full address.  The export time is its modification time, without a zone.
    Spark skips files of no bytes when it reads, so these are taken from its list of files, which
    the driver holds anyway; they have neither time nor content.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", pattern).load(folder)
    address = F.col("_metadata.file_path").alias("path")
    # Spark lists local files as file:///x and reads them as file:/x.
    listed = spark.createDataFrame([(re.sub("^file:///", "file:/", path),) for path in found.inputFiles()], "path string")
    without_bytes = listed.join(found.select(address), "path", "left_anti")
    filled = found.select(address, F.col("modificationTime").cast("timestamp_ntz").alias("exported_at"), "content")
    return filled.unionByName(without_bytes, allowMissingColumns=True)


def csv_records(text: str) -> Iterator[list[str]]:
    """Records of a CSV text, the header first; blank lines between records are no records.

    LF and CRLF end a record; a CR alone is part of its field, and so is what follows a closing quote.
    Raises ``csv.Error`` where a quote never closes.
    """
    # Two characters that the text doesn't hold: one stands for a lone CR, one for the end of the text.
    lone, end = islice((c for c in map(chr, range(0xE000, 0xF900)) if c not in text), 2)
    line = ""

    def lines() -> Iterator[str]:
        nonlocal line
        for line in io.StringIO(LONE_CR.sub(lone, text), newline="\n"):
            yield line
        yield f"{end},{end}"  # two fields, unless a quote is still open

    csv.field_size_limit(sys.maxsize)
    for record in csv.reader(lines()):
        if record == [end, end]:
            return
        if line.strip(f" \t\r\n{lone}"):  # a record that ends in a quoted field ends in a line with a quote
            yield [field.replace(lone, "\r") for field in record]
    raise csv.Error("a quote never closes")


def examine(content: bytes | None) -> tuple[str, list[str] | None, int | None]:
    """``(status, missing required columns, records after the header)``; see :func:`csv_file_report`."""
    try:
        records = csv_records((content or b"").decode("utf-8-sig"))
        header = next(records, None)
        if header is None:
            return "empty", None, None
        count = 0
        for record in records:
            if len(record) > len(header):
                return "malformed", None, None
            count += 1
    except UnicodeDecodeError:
        return "undecodable", None, None
    except csv.Error:
        return "malformed", None, None
    missing = [c for c in REQUIRED_COLUMNS if c not in header]
    return "missing_columns" if missing else ACCEPTED if count else "no_rows", missing, count


def csv_file_report(received: DataFrame) -> DataFrame:
    """One row for every file of ``received(path, content)``: whether it can be loaded, else why not.

    ``status`` is the first that applies: ``empty`` (no record), ``undecodable`` (not UTF-8),
    ``malformed`` (a quote never closes, or a record is longer than the header), ``missing_columns``,
    ``no_rows`` (a header alone) or ``accepted``.  The first three leave the other columns null.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            status, missing, count = zip(*(examine(content.as_py()) for content in batch.column("content"))) if batch.num_rows else ((), (), ())
            columns = [batch.column("path"), pa.array(status, pa.string()), pa.array(missing, pa.list_(pa.string())), pa.array(count, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["path", "status", "missing_columns", "row_count"])

    return received.select("path", "content").mapInArrow(report, REPORT_SCHEMA)


def csv_lines(received: DataFrame) -> DataFrame:
    """Raw lines of the accepted files of ``received(path, exported_at, content)``, in the columns of accepted export lines.

    The path is the file name, since files in different folders may share their last part.  A field
    missing at a record's end is null; an empty one is ''.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                content = batch.column("content")[row].as_py()
                if examine(content)[0] != ACCEPTED:
                    continue
                records = csv_records(content.decode("utf-8-sig"))
                header = next(records)
                places = [header.index(c) if c in header else sys.maxsize for c in RAW_FIELDS]
                first = 1
                while part := list(islice(records, BATCH_LINES)):
                    file = [pa.repeat(batch.column(c)[row], len(part)) for c in ("exported_at", "path")]
                    fields = [pa.array([r[at] if at < len(r) else None for r in part], pa.string()) for at in places]
                    numbers = pa.array(range(first, first + len(part)), pa.int64())
                    yield pa.RecordBatch.from_arrays([*file, numbers, *fields], ["exported_at", "file_name", "line_no", *RAW_FIELDS])
                    first += len(part)

    return received.select("path", "exported_at", "content").mapInArrow(read, LINES_SCHEMA)
