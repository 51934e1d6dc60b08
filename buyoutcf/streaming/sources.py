"""Input tables read as streams of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyoutcf.sources.tables import table_schema


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``name`` from ``path``: a folder new files land in, or one file.

    The table's explicit schema is used (a stream cannot infer one safely).
    ``max_files_per_trigger`` bounds each micro-batch; files are taken
    oldest first.
    """
    source = path if _is_dir(spark, path) else f"{path}*"
    reader = spark.readStream.schema(table_schema(name)).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)
