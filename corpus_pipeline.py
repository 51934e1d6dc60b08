"""Build a training corpus from raw documents, stage by stage.

Each stage takes (spark, docs, folder of the input tables) and returns the
documents that go on; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.llm.common import read_documents, stored
from buyoutcf.llm.exact_dedup import exact_duplicates
from buyoutcf.llm.near_dedup import near_duplicates
from buyoutcf.llm.packing import place_pieces
from buyoutcf.llm.quality_classifier import score_quality
from buyoutcf.llm.source_mixing import mix_sources, word_count


def _without(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Documents whose doc_id is not among those decided against. Rows without doc_id stay."""
    gone = stored(decisions.where("not kept").select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return _without(docs, score_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with the same text; of repeated rows, one."""
    decisions = stored(exact_duplicates(docs))
    left = _without(docs, decisions)
    again = stored(decisions.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if again.isEmpty():
        return left
    repeated = left.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return left.join(again, "doc_id", "left_anti").select(docs.columns).unionAll(repeated)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of nearly equal ones."""
    return _without(docs, near_duplicates(docs))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents of all sources by weight; some come more than once, some not at all.

    Documents without doc_id are told apart by source and number of words; those
    alike in both are taken equally often.
    """
    nameless = F.col("doc_id").isNull()
    keys = {"__doc_id": F.col("doc_id"), "__source": F.when(nameless, F.col("source"))}
    mixed = mix_sources(docs).where("copies > 0").withColumns(keys | {"__size": F.when(nameless, F.col("size"))})
    copies = mixed.groupBy("__doc_id", "__source", "__size").agg(F.max("copies").alias("__copies"))
    taken = docs.withColumns({"__from": keys["__source"], "__words": F.when(nameless, word_count("text"))})
    same = [F.col(a).eqNullSafe(F.col(b)) for a, b in (("doc_id", "__doc_id"), ("__from", "__source"), ("__words", "__size"))]
    taken = taken.join(copies, same)
    return taken.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return place_pieces(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
