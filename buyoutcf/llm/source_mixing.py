"""Mix sources to target weights by weighted fair queueing.

Documents of each source stand in a shuffled queue. A document's virtual
finish time is the number of words its source has sent up to and including
it, divided by the source's target; the mix takes documents of all sources in
order of finish time until the word budget is used up. A source whose target
is above its size starts over, each pass behind the one before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buyoutcf.llm.common import WORD, read_documents, stored

#: Rows that one ordered slice of a queue holds on average.
SLICE_ROWS = 5_000


def word_count(text: str) -> Column:
    """Words of a column of texts; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Words to take from each source: its share of the total by weight, at most
    ``max_repeats`` times its size; what a source cannot give is shared again
    among the others by weight.

    sizes: one row per source with source, source_size and source_rows. The
    windows below run over sources, not documents.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rows = sizes.withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)])
    rows = rows.withColumn("most", F.col("source_size") * float(max_repeats))
    # Sources that run out first come first; the level is the target per unit of
    # weight if this source and all after it were not limited.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = F.sum("source_size").over(every)
    level = (total - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    rows = rows.withColumn("level", level)
    free = F.when(F.col("most") >= F.col("weight") * F.col("level"), F.col("level"))
    rows = rows.withColumn("free_level", F.max(free).over(every))
    target = F.least("most", F.col("weight") * F.coalesce("free_level", F.lit(float("inf"))))
    return rows.select("source", "source_size", "source_rows", target.alias("target"))


def _cut(items: DataFrame, budget: int) -> tuple[float, int, int] | None:
    """Finish time, shuffle key and pass of the last item inside the budget; None if all fit."""
    n = items.count()
    width = float(max(1, n // SLICE_ROWS))
    items = items.withColumn("slice", F.floor(F.least("finish", F.lit(4.0)) * width))
    slices = items.groupBy("slice").agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.orderBy("slice"))
    crossing = slices.withColumn("upto", upto).where(F.col("upto") > budget).orderBy("slice").first()
    if crossing is None:
        return None
    room = budget - (crossing["upto"] - crossing["words"])
    order = Window.orderBy("finish", "shuffle", "pass")
    inside = items.where(F.col("slice") == crossing["slice"]).withColumn("upto", F.sum("size").over(order))
    last = inside.where(F.col("upto") <= room).orderBy(F.desc("upto")).first()
    if last is None:
        return (crossing["slice"] / width, -(2**63), -1)
    return (last["finish"], last["shuffle"], last["pass"])


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document.

    docs: doc_id, text, source; other columns are ignored. Sources in code
    point order, null last, take the weights in turn. The budget is the number
    of words of all documents. Returns per row: doc_id, source, size (words),
    source_size, target (words to take from its source), copies and taken
    (size times copies). The order is a hash of document and seed, so reruns
    agree. Null and blank texts have size 0 and are never taken; repeated rows
    count each; an empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    sized = stored(sized.withColumn("shuffle", F.xxhash64(F.lit(seed), "doc_id", "size")))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    targets = source_targets(totals, weights, max_repeats)
    # Slices of a queue follow each other in shuffle order, so a large source is
    # summed slice by slice.
    place = F.shiftrightunsigned("shuffle", 11) / F.lit(float(2**53))
    queued = (
        sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "d.source", "size", "shuffle", "source_size", "target",
                F.floor(place * F.ceil(F.col("source_rows") / SLICE_ROWS)).alias("slice"))
    )
    slices = queued.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    ahead = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("source", "slice", F.coalesce(F.sum("words").over(ahead), F.lit(0)).alias("ahead"))
    within = Window.partitionBy("source", "slice").orderBy("shuffle", "doc_id", "size")
    queued = queued.withColumn("sent", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    queued = (
        queued.alias("q").join(slices.alias("s"), F.col("q.source").eqNullSafe(F.col("s.source")) & (F.col("q.slice") == F.col("s.slice")))
        .select("doc_id", "q.source", "size", "shuffle", "source_size", "target", (F.col("sent") + F.col("ahead")).alias("sent"))
    )
    queued = stored(queued)

    def finish(turn: int | Column) -> Column:
        return (F.col("source_size") * turn + F.col("sent")) / F.col("target")

    items = queued.where("size > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
    items = items.select("size", "shuffle", "pass", finish(F.col("pass")).alias("finish"))
    budget = queued.agg(F.sum("size")).first()[0] or 0
    cut = _cut(items, budget)
    copies = F.lit(0)
    for turn in range(max_repeats):
        if cut is None:
            copies += F.lit(1)
            continue
        time, key, last = cut
        at = F.col("shuffle") <= key if turn <= last else F.col("shuffle") < key
        copies += F.when((finish(turn) < time) | ((finish(turn) == time) & at), 1).otherwise(0)
    copies = F.when(F.col("size") > 0, copies).otherwise(0)
    return queued.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, sources weighing 5, 2, 1 in turn."""
    mixed = mix_sources(read_documents(spark, folder))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
