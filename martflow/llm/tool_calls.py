"""Tool calls in chat transcripts: linked to their results, ordered, validated and serialized."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.joins import bounded_broadcast
from martflow.llm.text import stored

KEY = ["conv_id", "call_id"]


def _levels(needs: DataFrame) -> DataFrame:
    """Depth of every call that needs another one: ``(conv_id, call_id, level)``, from 1.

    A call's level is the length of its longest way through the calls that it needs. Steps of 1, 2, 4, ... calls are
    joined from two steps of half the length, and each way is then made up of the longest steps first, so a chain of a
    thousand calls takes ten rounds of each. Ways longer than the number of calls lead into a circle; these levels are left out.
    """
    calls = needs.select(KEY).distinct()
    most = calls.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    steps = [needs]
    while 2 ** len(steps) <= most + 1 and not steps[-1].isEmpty():
        onward = steps[-1].select("conv_id", F.col("call_id").alias("needed"), F.col("needed").alias("next"))
        steps.append(stored(steps[-1].join(onward, ["conv_id", "needed"]).select(*KEY, F.col("next").alias("needed")).distinct(), "call-steps"))
    ways = calls.select(*KEY, F.col("call_id").alias("at"), F.lit(0).alias("level"))
    for k in reversed(range(len(steps))):
        step = steps[k].select("conv_id", F.col("call_id").alias("at"), "needed")
        longer = ways.join(step, ["conv_id", "at"]).select(*KEY, F.col("needed").alias("at"), (F.col("level") + 2**k).alias("level")).distinct()
        ways = stored(longer.unionByName(ways.join(longer, KEY, "left_anti")), "call-ways")
    sizes = calls.groupBy("conv_id").agg(F.count("*").alias("size"))
    return ways.select(*KEY, "level").distinct().join(sizes, "conv_id").where("level <= size").drop("size")


def linked_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every tool call with its result, its place in the order of work, its faults and canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The text of an
    assistant's message may be JSON with ``tool_calls``, a list of ``id``, ``name`` and ``arguments``; that of
    a ``tool`` message is JSON with ``tool_call_id`` and ``content``. An argument ``{"$ref": id}`` stands for the
    result of another call of the conversation. ``tools`` lists ``tool``, ``parameter``, ``type`` (string, integer,
    number, boolean, object, array) and ``required``.

    Returns ``(conv_id, call_id, turn, name, level, faults, json)``. A call comes after all calls with a
    smaller ``level``; calls of one level don't need each other. ``level`` is NULL for calls in a circle or in need of one.
    ``faults`` is empty for a valid call. ``json`` has sorted keys, no white space, and ``null`` for a
    missing result. Of calls or results that share an identifier the earliest counts. Other texts,
    NULL among them, hold no calls. References may pass calls by value: an argument that
    refers to a result fits any type.
    """
    shape = "struct<tool_calls: array<struct<id: string, name: string, arguments: variant>>>"
    parsed = messages.select("conv_id", "turn", "role", F.try_parse_json("text").alias("value")).where("value is not null")
    calls = (
        parsed.where("role = 'assistant'")
        .select("conv_id", "turn", F.explode(F.try_variant_get("value", "$", shape)["tool_calls"]).alias("call"))
        .where("call.id is not null")
        .select("conv_id", F.col("call.id").alias("call_id"), "turn", F.col("call.name").alias("name"), F.to_json("call.arguments").alias("arguments"))
    )
    first = F.min(F.struct("turn", "name", "arguments")).alias("first")
    calls = stored(calls.groupBy(KEY).agg(first).select(*KEY, "first.*"), "tool-calls")
    replies = parsed.where("role = 'tool'").select(
        "conv_id",
        F.try_variant_get("value", "$.tool_call_id", "string").alias("call_id"),
        F.struct("turn", F.to_json(F.try_variant_get("value", "$.content", "variant")).alias("result")).alias("reply"),
    )
    replies = replies.where("call_id is not null").groupBy(KEY).agg(F.min("reply")["result"].alias("result"))

    needs = calls.select(*KEY, F.explode(F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'\{"\$ref":"([^"\\]*)"\}'), 1))).alias("needed"))
    exists = calls.select("conv_id", F.col("call_id").alias("needed"), F.lit(True).alias("exists"))
    needs = stored(needs.join(exists, ["conv_id", "needed"], "left").select(*KEY, "needed", "exists"), "call-needs")
    lost = needs.where("exists is null").groupBy(KEY).agg(F.sort_array(F.collect_list(F.concat(F.lit("no such call "), "needed"))).alias("lost"))
    needs = needs.where("exists").drop("exists")
    levels = _levels(needs)
    waits = needs.select(KEY).distinct().withColumn("waits", F.lit(True))

    rules = tools.groupBy(F.col("tool").alias("name")).agg(
        F.sort_array(F.collect_set(F.struct("parameter", F.lower("type").alias("type"), F.coalesce("required", F.lit(False)).alias("required")))).alias("rules")
    )
    linked = (
        calls.join(replies, KEY, "left")
        .join(levels, KEY, "left")
        .join(waits, KEY, "left")
        .join(lost, KEY, "left")
        .join(bounded_broadcast(rules), "name", "left")
    )
    given = F.map_entries(F.try_variant_get(F.try_parse_json("arguments"), "$", "map<string, variant>"))
    typed = F.transform(
        given,
        lambda e: F.struct(
            e["key"].alias("key"),
            F.lower(F.schema_of_variant(e["value"])).alias("type"),
            F.try_variant_get(e["value"], "$['$ref']", "string").isNotNull().alias("refers"),
        ),
    )
    linked = linked.withColumn("given", F.coalesce(typed, F.array().cast("array<struct<key: string, type: string, refers: boolean>>")))

    def fits(rule, value):
        kind = rule["type"]
        return (
            value["refers"]
            | ((kind == "string") & (value["type"] == "string"))
            | ((kind == "integer") & (value["type"] == "bigint"))
            | ((kind == "number") & value["type"].rlike("^(bigint|double|decimal.*)$"))
            | ((kind == "boolean") & (value["type"] == "boolean"))
            | ((kind == "object") & value["type"].startswith("object"))
            | ((kind == "array") & value["type"].startswith("array"))
        )

    missing = F.transform(
        F.filter("rules", lambda r: r["required"] & ~F.exists("given", lambda g: g["key"] == r["parameter"])),
        lambda r: F.concat(F.lit("missing "), r["parameter"]),
    )
    strange = F.transform(
        F.filter("given", lambda g: ~F.exists("rules", lambda r: r["parameter"] == g["key"])), lambda g: F.concat(F.lit("unknown "), g["key"])
    )
    wrong = F.transform(
        F.filter("given", lambda g: F.exists("rules", lambda r: (r["parameter"] == g["key"]) & ~fits(r, g))), lambda g: F.concat(F.lit("type of "), g["key"])
    )
    faults = F.when(F.col("rules").isNull(), F.array(F.lit("no such tool"))).otherwise(F.concat(missing, strange, wrong))
    none = F.array().cast("array<string>")
    level = F.when(F.col("waits").isNull(), 0).otherwise(F.col("level"))
    text = F.to_json(
        F.struct(
            F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name", F.try_parse_json("result").alias("result")
        ),
        {"ignoreNullFields": "false"},
    )
    return linked.select(
        *KEY,
        "turn",
        "name",
        level.alias("level"),
        F.concat(faults, F.coalesce("lost", none), F.when(level.isNull(), F.array(F.lit("circle"))).otherwise(none)).alias("faults"),
        text.alias("json"),
    )
