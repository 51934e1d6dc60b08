"""Link tool calls of conversations with their results and write them as canonical JSON.

Calls and results meet in a hash join on conversation and call id. Calls that use
earlier results are put in topological order level by level, their arguments are
checked against the tools' schemas, and each call with its result becomes one
JSON text with sorted keys and no white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyoutcf.llm.common import stored

KEY = ["conv_id", "call_id"]
#: JSON types and the names that Spark gives their values.
TYPES = {
    "string": ["STRING"], "integer": ["BIGINT"], "boolean": ["BOOLEAN"], "null": ["VOID"],
    "number": ["BIGINT", "DOUBLE", "DECIMAL"], "array": ["ARRAY"], "object": ["OBJECT"],
}


def topological_levels(calls: DataFrame) -> DataFrame:
    """conv_id, call_id, level: 0 for calls that need no other, else one more than
    the highest level they need. Calls in or behind a circle have no row. Needs
    that name no call are ignored.

    calls: conv_id, call_id (unique together), needs (array of call ids). One pass
    of joins per level; only calls still waiting take part.
    """
    keys = calls.select(*KEY)
    edges = calls.select(*KEY, F.explode(F.array_distinct("needs")).alias("needed"))
    edges = stored(edges.join(keys.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"]))
    waiting = stored(edges.groupBy(*KEY).agg(F.count("*").alias("open"), F.lit(0).alias("level")))
    fresh = stored(keys.join(waiting, KEY, "left_anti").withColumn("level", F.lit(0)))
    done = fresh
    while not waiting.isEmpty() and not fresh.isEmpty():
        met = edges.join(fresh.select("conv_id", F.col("call_id").alias("needed"), F.col("level").alias("under")), ["conv_id", "needed"])
        met = met.groupBy(*KEY).agg(F.count("*").alias("met"), F.max("under").alias("under"))
        waiting = waiting.join(met, KEY, "left").select(
            *KEY, (F.col("open") - F.coalesce("met", F.lit(0))).alias("open"),
            F.greatest("level", F.coalesce(F.col("under") + 1, F.lit(0))).alias("level"),
        )
        waiting = stored(waiting)
        fresh = waiting.where("open = 0").select(*KEY, "level")
        waiting = waiting.where("open > 0")
        done = done.unionAll(fresh)
    return done


def _json_type(value: Column) -> Column:
    """Type of a JSON value by Spark's names; every whole number is a BIGINT, however long or written."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    whole = kind.rlike(r"^DECIMAL\(\d+,0\)$") | (kind.eqNullSafe("DOUBLE") & (F.try_variant_get(value, "$", "double") % 1 == 0))
    return F.when(whole, F.lit("BIGINT")).otherwise(kind)


def _errors(given: Column, expected: Column) -> Column:
    """Sorted complaints about a map of argument types, given a map of parameter rules."""
    allowed = F.create_map(*[x for name, kinds in TYPES.items() for x in (F.lit(name), F.array(*map(F.lit, kinds)))])
    names = F.map_keys(expected)
    missing = F.filter(names, lambda n: expected[n]["required"] & ~F.map_contains_key(given, n))
    unknown = F.filter(F.map_keys(given), lambda n: ~F.map_contains_key(expected, n))
    known = F.filter(F.map_keys(given), lambda n: F.map_contains_key(expected, n))

    def fits(name: Column) -> Column:
        kind = F.regexp_extract(given[name], "^[A-Z]+", 0)
        return F.coalesce(F.array_contains(F.try_element_at(allowed, expected[name]["type"]), kind), F.lit(False))

    def said(word: str, names: Column) -> Column:
        return F.transform(names, lambda n: F.concat(F.lit(word), n))

    wrong = F.filter(known, lambda n: ~fits(n))
    return F.array_sort(F.concat(said("missing ", missing), said("unknown ", unknown), said("type of ", wrong)))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, in an order that can be replayed.

    calls: conv_id, call_id, turn, name, arguments (JSON text), needs (array of
    call ids whose results it uses). results: conv_id, call_id, turn, content.
    schemas: name, parameter, type (JSON type), required. Other columns are
    ignored.

    Returns conv_id, call_id, turn, name, level, errors and json. Sorting a
    conversation by level, turn and call_id replays it. Of several calls or
    results with one id the first turn counts (then the smaller text); rows
    without conversation or call id are left out. A call without result has a
    null result in its JSON, a result without call is left out. level is null for
    calls in or behind a circle. Arguments that are no JSON object, or that name a
    key twice, are an error and null in the JSON.
    """
    told = F.struct("turn", "name", "arguments", "needs")
    calls = calls.where("conv_id is not null and call_id is not null")
    calls = stored(calls.groupBy(*KEY).agg(F.min(told).alias("c")).select(*KEY, "c.*"))
    results = results.groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("result"))
    levels = topological_levels(calls.select(*KEY, F.coalesce("needs", F.array().cast("array<string>")).alias("needs")))
    rules = F.map_from_entries(F.collect_set(F.struct("parameter", F.struct("type", "required"))))
    rules = schemas.groupBy("name", "parameter").agg(F.min("type").alias("type"), F.max(F.coalesce("required", F.lit(False))).alias("required")).where("parameter is not null").groupBy("name").agg(rules.alias("rules"))
    linked = calls.join(results.hint("shuffle_hash"), KEY, "left").join(levels, KEY, "left").join(rules, "name", "left")
    value = F.try_parse_json("arguments")
    linked = linked.withColumn("value", F.when(F.schema_of_variant(value).startswith("OBJECT"), value))
    given = F.from_json(F.when(F.col("value").isNotNull(), F.col("arguments")), "map<string, variant>")
    given = F.transform_values(given, lambda _, v: _json_type(v))
    errors = (
        F.when(F.col("value").isNull(), F.array(F.lit("arguments are no object")))
        .when(F.col("rules").isNull(), F.array(F.lit("unknown tool")))
        .otherwise(_errors(given, F.col("rules")))
    )
    record = F.struct(
        F.col("value").alias("arguments"), F.col("call_id"), F.col("name"), F.col("result.content").alias("result"),
    )
    json = F.to_json(record, {"ignoreNullFields": "false"})
    return linked.select(*KEY, "turn", "name", "level", errors.alias("errors"), json.alias("json"))
