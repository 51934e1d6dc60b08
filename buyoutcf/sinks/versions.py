"""Tables whose folders are replaced without ever overwriting a file.

A table is split into folders by one column. Each write puts the whole new
content of the folders it touches under ``_version=<n>``, and then the list of all
current folders, with the version each is in, beside it. The write counts from the
moment that this list is there; until then readers see the earlier content. Readers
need the latest list only, however many versions there are. A write cut off at any
point therefore loses nothing, and is simply made again. A table takes one writer at
a time.

Replaced folders stay on disk; ``replaced_folders`` names them for clean-up
once no reader needs them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from buyoutcf.sinks.exports import spread_for_folders, wide_row_settings

VERSION = "_version"
CURRENT = "_current.json"
# Panel files unpack to about eight times their size. A task that reads no more than
# this holds its rows in memory until they are shuffled, instead of spilling them.
SCAN_BYTES = 32 << 20


def _at(spark: SparkSession, path: str):
    """A path and its file system, whichever that is."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it does not exist."""
    folder, fs = _at(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []


def _versions(spark: SparkSession, path: str) -> list[int]:
    """All versions of the table, latest first."""
    return sorted((int(v.split("=")[1]) for v in _children(spark, path) if v.startswith(f"{VERSION}=")), reverse=True)


def _current(spark: SparkSession, path: str, versions: list[int]) -> dict[str, int]:
    """The version that each current folder is in, by the latest list."""
    for version in versions:
        file, fs = _at(spark, f"{path}/{VERSION}={version}/{CURRENT}")
        if fs.exists(file):
            return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(fs.open(file), "UTF-8"))
    return {}


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that are no longer read."""
    versions = _versions(spark, path)
    current = _current(spark, path, versions)
    written = [(name, v) for v in versions if v <= max(current.values(), default=0) for name in _children(spark, f"{path}/{VERSION}={v}")]
    return [f"{path}/{VERSION}={v}/{name}" for name, v in written if "=" in name and current.get(name) != v]


def write_folders(df: DataFrame, path: str, folder_col: str) -> None:
    """Replace the folders of the values that occur in ``folder_col`` with the rows of ``df``."""
    spark = df.sparkSession
    versions = _versions(spark, path)
    version = max(versions, default=0) + 1
    new = f"{path}/{VERSION}={version}"
    with wide_row_settings(spark, SCAN_BYTES):
        spread_for_folders(df, (folder_col,)).write.option("compression", "zstd").partitionBy(folder_col).parquet(new)
    current = _current(spark, path, versions) | {name: version for name in _children(spark, new) if "=" in name}
    draft, fs = _at(spark, f"{new}/{CURRENT}.draft")
    file = fs.create(draft)
    file.write(bytearray(json.dumps(current).encode()))
    file.close()
    if not fs.rename(draft, _at(spark, f"{new}/{CURRENT}")[0]):
        raise OSError(f"the list of current folders of {path} could not be put in place")


def read_folders(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Current rows of the table with the columns of ``schema``; None before the first finished write."""
    current = _current(spark, path, _versions(spark, path))
    if not current:
        return None
    folders = sorted(f"{path}/{VERSION}={version}/{name}" for name, version in current.items())
    return spark.read.schema(schema).option("basePath", path).parquet(*folders).select(*schema.fieldNames())
