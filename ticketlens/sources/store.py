"""The ticket table: reading it, and replacing or appending to it atomically.

A table is a folder of committed Parquet data folders and a small ``_committed`` file naming
the ones readers should see.  A load first writes its rows into a new data folder; only when
that write has succeeded is a new ``_committed`` file written beside the old one and renamed
over it.  Readers therefore see the old rows or the new rows, never a mix, and a failed load
leaves the table as it was.  All file operations go through Hadoop's ``FileSystem`` API, so the
same code works on a local disk, HDFS or an object store.

A plain Parquet folder (``ticket_store.parquet``) is read as it is.

``cluster_table`` rewrites a table in the order of the columns that lookups filter on, so that a lookup
reads the few row groups whose range holds its value.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

COMMIT_FILE = "_committed"
GROUP_BYTES = 16 << 20  # of a row group in a clustered table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a fresh file beside ``path`` and rename it over ``path``."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, path)
    staging = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(staging, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    # FileContext.rename with OVERWRITE replaces the old pointer in one step where the file system allows it.
    target = fs.makeQualified(target)
    staging = fs.makeQualified(staging)
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(staging, target, options)


def committed_parts(spark: SparkSession, table: str) -> list[str]:
    """Data folders of the table's current version; empty when nothing is committed."""
    text = _read_text(spark, f"{table.rstrip('/')}/{COMMIT_FILE}")
    if not text:
        return []
    return [f"{table.rstrip('/')}/{name}" for name in text.splitlines() if name.strip()]


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether the table has committed rows or plain Parquet files."""
    return bool(committed_parts(spark, table) or _plain_files(spark, table))


def _plain_files(spark: SparkSession, table: str) -> list[str]:
    """Names of the Parquet files that lie directly in a folder written without commits."""
    fs, folder = _fs(spark, table)
    if not fs.exists(folder) or _read_text(spark, f"{table.rstrip('/')}/{COMMIT_FILE}"):
        return []
    if fs.getFileStatus(folder).isFile():
        raise ValueError(f"{table} is a single file; a ticket table that grows must be a folder")
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isFile()]
    return sorted(n for n in names if n.endswith(".parquet") and not n.startswith(("_", ".")))


def read_tickets(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The committed rows of a ticket table, or a plain Parquet folder or file."""
    parts = committed_parts(spark, path)
    if parts:
        return spark.read.option("mergeSchema", "true").parquet(*parts)
    fs, jpath = _fs(spark, f"{path.rstrip('/')}/{COMMIT_FILE}")
    if fs.exists(jpath) and schema is not None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def _write_part(df: DataFrame, table: str) -> str:
    name = f"part-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{table.rstrip('/')}/{name}")
    return name


def replace_table(df: DataFrame, table: str) -> int:
    """Write ``df`` as the table's only committed data; returns the stored row count."""
    spark = df.sparkSession
    name = _write_part(df, table)
    _write_text_atomically(spark, f"{table.rstrip('/')}/{COMMIT_FILE}", name + "\n")
    return spark.read.parquet(f"{table.rstrip('/')}/{name}").count()


def append_table(df: DataFrame, table: str) -> int:
    """Add ``df`` to the table's committed data; returns the appended row count.

    The first append to a plain Parquet folder commits the files already there; one to a folder that
    does not exist creates the table.
    """
    spark = df.sparkSession
    current = [p.rsplit("/", 1)[-1] for p in committed_parts(spark, table)] or _plain_files(spark, table)
    name = _write_part(df, table)
    _write_text_atomically(spark, f"{table.rstrip('/')}/{COMMIT_FILE}", "\n".join([*current, name]) + "\n")
    return spark.read.parquet(f"{table.rstrip('/')}/{name}").count()


def cluster_table(spark: SparkSession, table: str, columns: Sequence[str] = ("ticket_id",), group_bytes: int = GROUP_BYTES, copy: str | None = None) -> int:
    """Sort the table's rows by ``columns`` across all its files; returns their number.

    Row groups then cover narrow ranges of the first column, and ``ticket_id`` has a Bloom filter in each,
    so Parquet skips nearly all of them in a lookup.  A table has one order: for lookups by agent,
    status or priority write a further ``copy`` ordered by that column.  Readers see the old files until
    the new ones are complete.
    """
    rows = read_tickets(spark, table)
    order = [*columns, *({"ticket_id"} - set(columns))]
    target, name = (copy or table).rstrip("/"), f"part-{uuid.uuid4().hex}"
    (
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .write.mode("errorifexists")
        .option("parquet.block.size", group_bytes)
        .option("parquet.bloom.filter.enabled#ticket_id", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .parquet(f"{target}/{name}")
    )
    _write_text_atomically(spark, f"{target}/{COMMIT_FILE}", name + "\n")
    return spark.read.parquet(f"{target}/{name}").count()
