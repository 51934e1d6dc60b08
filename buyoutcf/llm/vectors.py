"""Embedding vectors as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.llm.common import stored

#: Entries from here on count as non-finite: no embedding holds them, and integers stay well inside 64 bits.
TOO_LARGE = 2.0**30


def read_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table of embeddings in a folder of input tables."""
    return spark.read.parquet(f"{folder}/embeddings.parquet")


def integer_vectors(vectors: DataFrame, column: str, scale: int, shift: int = 0) -> tuple[DataFrame, int]:
    """Rows with their vector as integers ``x = floor(scale * entry) + shift``, and the length of the vectors.

    Left out are rows whose vector is null, is empty, holds a null, NaN, infinite or
    ``TOO_LARGE`` entry, or has another length than most (of equally frequent
    lengths, the greatest counts).
    """
    def usable(entry: Column) -> Column:
        return entry.isNotNull() & (F.abs(entry) < TOO_LARGE)

    x = F.transform(column, lambda entry: F.floor(entry.cast("double") * scale) + shift)
    whole = stored(vectors.filter(F.forall(column, usable) & (F.size(column) > 0)).withColumn("x", x).drop(column))
    lengths = whole.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    length = 0 if lengths is None else lengths["length"]
    return whole.filter(F.size("x") == length), length


def matrix(batch: pa.RecordBatch, length: int) -> np.ndarray:
    """The integer vectors of a batch, one a row."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, length)
