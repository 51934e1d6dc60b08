"""Helpers that the text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.session import work_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Rows and bytes of texts that a Python worker is handed at a time; beside its
#: heap, an executor holds several copies of such a batch for each of its cores.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000", "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
#: Folders that ``stored`` wrote in this process.
_WRITTEN: list[str] = []
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents in a folder of input tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers ``BATCHES`` at a time in what runs meanwhile."""
    before = {key: spark.conf.get(key) for key in BATCHES}
    try:
        for key, value in BATCHES.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stored(df: DataFrame) -> DataFrame:
    """Write rows to the shared work folder and read them back.

    Later steps start from files that every executor reaches, so a lost
    executor costs no earlier work and nothing is computed twice. The files stay
    until ``discard_stored``.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/llm-{uuid.uuid4().hex}"
    _WRITTEN.append(path)
    with small_batches(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard_stored(spark: SparkSession) -> int:
    """Delete what ``stored`` wrote in this process and return how many folders that were.

    Results of text operators read these files when they are computed, so save the
    results first.
    """
    hadoop, configuration = spark.sparkContext._jvm.org.apache.hadoop.fs, spark.sparkContext._jsc.hadoopConfiguration()
    n = 0
    while _WRITTEN:
        folder = hadoop.Path(_WRITTEN.pop())
        n += bool(folder.getFileSystem(configuration).delete(folder, True))
    return n


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def repeated_ids(docs: DataFrame) -> bool:
    """Whether several rows share a doc_id, or one has none."""
    return not docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty()


def one_text_each(docs: DataFrame) -> DataFrame:
    """doc_id and text, one row a doc_id: of several texts the greatest."""
    return docs.groupBy("doc_id").agg(F.max("text").alias("text"))
