"""Dated exports of job results and reading them back.

Every export goes to a folder named with the run date under a base folder
the caller names (a shared location on a cluster). Writing the same run
date again replaces that date's output and leaves other dates alone. The
new output is complete before it takes the place of the earlier one, which
stays beside it, so a failed rerun leaves the earlier output as it was.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from buyoutcf.session import work_dir

# Counterparties that receive their own copy of the cash-flow rows.
COUNTERPARTY_INVESTORS = ("TO", "MM")

# CSV with a header row, text kept exactly (Spark trims blanks by default).
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

# Rows from which a folder is written by more than one task.
ROWS_PER_FILE = 1_000_000

# Settings while wide rows are written. Columns derived from one another are computed
# in one step, not in one copy of the whole row for each level; and generated methods
# stay below the size (8,000 bytes) from which the Java VM no longer compiles them.
WIDE_ROW_SETTINGS = {
    "spark.sql.optimizer.collapseProjectAlwaysInline": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Column names left behind when a table passed through a pandas index, in lower
# case; unnamed ones start with "Unnamed".
INDEX_COLUMNS = ("index", "level_0", "__index_level_0__")


@contextmanager
def wide_row_settings(spark: SparkSession, scan_bytes: int | None = None) -> Iterator[None]:
    """Plan what runs inside with ``WIDE_ROW_SETTINGS``; the session's own values return afterwards.

    With ``scan_bytes`` a task reads at most so many bytes of a file, or fewer if the session says so.
    """
    settings = dict(WIDE_ROW_SETTINGS)
    if scan_bytes is not None:
        own = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
        settings["spark.sql.files.maxPartitionBytes"] = str(min(own, scan_bytes))
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_date_text(run_date: dt.date | str | None = None) -> str:
    """The run date as YYYYMMDD text (today when not given)."""
    if run_date is None:
        run_date = dt.date.today()
    if isinstance(run_date, str):
        run_date = dt.date.fromisoformat(run_date)
    return run_date.strftime("%Y%m%d")


def dated_folder(base: str, name: str, run_date: dt.date | str | None = None) -> str:
    """``<base>/<name>_<YYYYMMDD>``."""
    return f"{base.rstrip('/')}/{name}_{run_date_text(run_date)}"


def export_base(spark: SparkSession) -> str:
    """Base folder of the exports of named jobs: ``exports`` in the session's shared work folder."""
    return f"{work_dir(spark)}/exports"


def export_dated(
    df: DataFrame,
    base: str,
    name: str,
    run_date: dt.date | str | None = None,
    partition_by: tuple[str, ...] = (),
    rows_per_file: int = ROWS_PER_FILE,
    fmt: str = "parquet",
) -> str:
    """Write ``df`` to its dated folder, replacing that date's earlier output.

    Returns the folder written. A rerun never leaves folders of an earlier run
    in it: the earlier output is moved to ``<folder>.replaced-<id>`` once the new
    one is complete. With ``partition_by`` the rows are spread into one
    sub-folder per value combination (see ``spread_for_folders``). ``fmt`` is
    ``parquet`` (zstd) or ``csv`` (with a header row, for spreadsheets).
    """
    spark = df.sparkSession
    path, run = dated_folder(base, name, run_date), uuid.uuid4().hex
    writer = (spread_for_folders(df, partition_by, rows_per_file) if partition_by else df).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    new = f"{path}.new-{run}"
    with wide_row_settings(spark):
        if fmt == "csv":
            writer.options(**CSV_OPTIONS).csv(new)
        else:
            writer.option("compression", "zstd").parquet(new)
    _switch(spark, new, path, f"{path}.replaced-{run}")
    return path


def export_counts(spark: SparkSession, counts: dict[str, int], name: str, run_date: dt.date | str | None = None) -> str:
    """Write named counts of a job as one row to the dated folder ``name``."""
    row = spark.createDataFrame([tuple(counts.values())], ", ".join(f"{c} bigint" for c in counts))
    return export_dated(row.coalesce(1), export_base(spark), name, run_date)


def stored_once(df: DataFrame) -> DataFrame:
    """Rows written to the shared work folder and read back, for results that are read more than once."""
    path = f"{work_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _switch(spark: SparkSession, new: str, path: str, aside: str) -> None:
    """Move ``new`` to ``path``, and what is there to ``aside``."""
    new, path, aside = map(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, (new, path, aside))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    moves = [(path, aside)] if fs.exists(path) else []
    for source, target in [*moves, (new, path)]:
        if not fs.rename(source, target):
            raise OSError(f"{source} could not be moved to {target}")


def spread_for_folders(df: DataFrame, partition_by: tuple[str, ...], rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Shuffle rows on the folder columns plus a salt, ready for ``partitionBy``.

    Each folder gets as many salts as its rows need, so a small folder is one
    file at any number of partitions and a folder with a third of all rows is
    written by many tasks. The salt is a hash of the whole row: a recomputed task
    sends every row where it went before. Rows are counted by the folder columns
    alone. The counts, one per folder written, are broadcast, so the rows are
    shuffled once. ``df`` is read twice, so pass rows that are stored rather than
    a long computation.
    """
    keys = {c: f"_folder_{i}" for i, c in enumerate(partition_by)}
    sizes = df.groupBy(*[F.col(c).alias(k) for c, k in keys.items()]).agg(
        F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    same = [df[c].eqNullSafe(sizes[k]) for c, k in keys.items()]
    salt = F.pmod(F.xxhash64(*[df[c] for c in df.columns]), F.col("_files"))
    spread = df.join(F.broadcast(sizes), same).withColumn("_salt", salt)
    return spread.repartition(*partition_by, "_salt").select(*df.columns)


def counterparty_rows(cash_flows: DataFrame, investors: tuple[str, ...] = COUNTERPARTY_INVESTORS) -> DataFrame:
    """Cash-flow rows of the named investors (pushed into the scan when possible)."""
    return cash_flows.filter(F.col("Investor_pbosale").isin(*investors))


def reload_results(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """Read an exported folder, drop leftover index columns, zero numeric nulls.

    ``fmt`` is ``parquet`` or ``csv`` (with a header row). A CSV folder is
    read with ``schema`` when given, so nothing is inferred from a sample.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        df = reader.options(**CSV_OPTIONS).csv(path)
    else:
        df = reader.parquet(path)
    df = df.drop(*[c for c in df.columns if c.lower() in INDEX_COLUMNS or c.startswith("Unnamed")])
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    return df.fillna(0, subset=numeric) if numeric else df


def folder_row_counts(spark: SparkSession, path: str, partition_by: tuple[str, ...]) -> DataFrame:
    """Rows written per partition folder, read back from the files themselves.

    The folder values are read as text (no type inference), so codes like
    ``01`` keep their form. The count needs no column of the files, only
    their row counts, so the scan reads no data columns.
    """
    schema = StructType([StructField(c, StringType()) for c in partition_by])
    written = spark.read.schema(schema).parquet(path)
    return written.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("n_rows"))
