"""Reports kept as SQL text files, run by Spark SQL over the input tables.

A database team hands over reports as files with one SELECT statement.
``run_sql_path`` runs any such file; some are packaged (``sources/sql/<name>.sql``).
The tables that a statement names are registered as temporary views under their own
names and the text runs with ``spark.sql``, so Catalyst plans it exactly like the
DataFrame jobs (filters pushed into the scans, only used columns read). Values are
passed as named parameters (``:cutoff``), never pasted into the text.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from buyoutcf.sources.tables import ALL_TABLES, TABLE_NAMES, load_table


def sql_text(name: str) -> str:
    """The text of the packaged SQL file ``<name>.sql``."""
    return resources.files("buyoutcf.sources.sql").joinpath(f"{name}.sql").read_text()


def sql_text_at(spark: SparkSession, path: str) -> str:
    """The statement in the file at ``path``, on any file system that Spark reads, without a closing semicolon."""
    return re.sub(r";\s*$", "", spark.read.text(path, wholetext=True).first()[0])


def register_tables(spark: SparkSession, folder: str, names=TABLE_NAMES) -> None:
    """Temporary views named like the input tables, read with their explicit schemas."""
    for name in names:
        load_table(spark, folder, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, folder: str, text: str, args: dict | None = None) -> DataFrame:
    """Run SQL ``text`` over the tables of ``folder`` with named parameters ``args``.

    Only tables that the text names are read, so the others need not exist.
    """
    register_tables(spark, folder, [n for n in ALL_TABLES if re.search(rf"\b{n}\b", text, re.IGNORECASE)])
    return spark.sql(text, args=args or {})


def run_sql_path(spark: SparkSession, folder: str, path: str, args: dict | None = None) -> DataFrame:
    """Run the SQL file at ``path`` over the tables of ``folder``."""
    return run_sql(spark, folder, sql_text_at(spark, path), args)


def run_sql_file(spark: SparkSession, folder: str, name: str, args: dict | None = None) -> DataFrame:
    """Run the packaged SQL file ``<name>.sql`` over the tables of ``folder``."""
    return run_sql(spark, folder, sql_text(name), args)
