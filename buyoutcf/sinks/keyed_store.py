"""Tables kept current by streams: rows replaced by key, folders rewritten per batch.

A streaming query hands each micro-batch to ``foreachBatch``; these sinks
merge it into a Parquet table split into folders, writing new versions of
only the folders the batch touches (see ``versions``): a stop at any point
leaves the earlier content in place. Every rewritten folder receives rows of
the batch, so none is ever left stale or emptied.

A batch can be handed over twice after a failure (once before and once
after restart). Both merges here give the same table when a batch is
applied again, so the stream's result is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from buyoutcf.operators.broadcast import DEFAULT_BROADCAST_ROW_LIMIT
from buyoutcf.sinks.versions import read_folders, write_folders

BUCKET = "_bucket"
BATCH = "_batch_id"


def bucket_of(key: str, buckets: int):
    """Folder number of a key: a hash of it modulo ``buckets``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def replace_by_key(spark: SparkSession, batch: DataFrame, path: str, key: str, buckets: int) -> None:
    """Merge ``batch`` (one row per ``key``) into the table at ``path``.

    Rows of keys in the batch are replaced, other rows kept. The table is
    split into ``buckets`` folders by a hash of the key; only folders of
    the batch's keys are read and rewritten. Applying the same batch twice
    gives the same table.
    """
    rows = batch.withColumn(BUCKET, bucket_of(key, buckets)).persist()
    try:
        # one small job: rows per touched folder (at most `buckets` values)
        per_folder = {r[0]: r[1] for r in rows.groupBy(BUCKET).count().collect()}
        if not per_folder:
            return
        touched = sorted(per_folder)
        stored = read_folders(spark, path, rows.schema)
        merged = rows
        if stored is not None:
            keys = rows.select(key)
            if sum(per_folder.values()) <= DEFAULT_BROADCAST_ROW_LIMIT:
                keys = F.broadcast(keys)
            kept = stored.filter(F.col(BUCKET).isin(touched)).join(keys, key, "left_anti")
            merged = kept.select(*rows.columns).unionByName(rows)
        write_folders(merged, path, BUCKET)
    finally:
        rows.unpersist()


def read_keyed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current table without its folder column (empty before any batch)."""
    with_bucket = StructType(list(schema.fields)).add(BUCKET, IntegerType())
    stored = read_folders(spark, path, with_bucket)
    return spark.createDataFrame([], schema) if stored is None else stored.drop(BUCKET)


def keep_latest_per_folder(
    spark: SparkSession, batch: DataFrame, batch_id: int, path: str, folder_col: str, order_col: str,
) -> None:
    """Merge ``batch`` keeping, per ``folder_col`` value, the rows with the largest ``order_col``.

    All rows that share the largest value are kept (ties give several
    rows). Stored rows of folders the batch does not touch are not read.
    Each stored row remembers the batch that brought it; rows of this
    same batch id are dropped before merging, so a batch applied again
    gives the same table.
    """
    rows = batch.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint")).persist()
    try:
        touched = sorted(r[0] for r in rows.select(folder_col).distinct().collect())  # calendar months
        if not touched:
            return
        stored = read_folders(spark, path, rows.schema)
        candidates = rows
        if stored is not None:
            earlier = stored.filter(F.col(folder_col).isin(touched) & (F.col(BATCH) != F.lit(int(batch_id))))
            candidates = earlier.select(*rows.columns).unionByName(rows)
        latest = F.max(order_col).over(Window.partitionBy(folder_col))
        merged = candidates.withColumn("_latest", latest).filter(F.col(order_col) == F.col("_latest")).drop("_latest")
        write_folders(merged, path, folder_col)
    finally:
        rows.unpersist()
