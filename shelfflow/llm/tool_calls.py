"""Chat formatting: link tool calls with their results, order them, check and serialise them.

Messages arrive as logged, where a call may stand before the call whose result it
uses, and a result anywhere.  The formatted chat puts every call after the calls it
needs and every result after its call, and writes each message as canonical JSON:
keys sorted at every level, no spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfflow.llm.storage import saved


def call_order(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id``, ``place``, ``depth``, ``cyclic``: a topological order of the calls.

    ``calls`` has ``conv_id``, ``call_id``, ``turn`` and ``after`` (the call whose
    result it uses, or null).  ``place`` is the latest turn on the way back to a call
    that needs none, ``depth`` the length of that way.  The way is followed by
    doubling steps, so a chain of n calls takes log2(n) joins.  Calls that wait
    for each other in a circle are marked ``cyclic`` and stay at their turn.  An
    ``after`` that names no call is ignored; of calls with one id the first counts.
    """
    key = ["conv_id", "call_id"]
    first = calls.groupBy(*key).agg(F.min(F.struct("turn", "after")).alias("first")).select(*key, "first.*")
    known = first.select("conv_id", F.col("call_id").alias("after"), F.lit(1).alias("known"))
    way = saved(
        first.join(known, ["conv_id", "after"], "left").select(
            *key,
            "turn",
            F.col("turn").alias("place"),
            F.when(F.col("known") == 1, F.col("after")).alias("up"),
            F.when(F.col("known") == 1, 1).otherwise(0).cast("long").alias("depth"),
        ),
        "call-order",
    )
    n, reach = way.count(), 1
    while reach <= n and not way.where(F.col("up").isNotNull()).isEmpty():
        above = way.select(
            "conv_id",
            F.col("call_id").alias("up"),
            F.col("up").alias("next_up"),
            F.col("place").alias("above_place"),
            F.col("depth").alias("above_depth"),
        )
        way = saved(
            way.join(above, ["conv_id", "up"], "left").select(
                *key,
                "turn",
                F.greatest("place", "above_place").alias("place"),
                F.col("next_up").alias("up"),
                F.when(F.col("up").isNull(), F.col("depth")).otherwise(
                    F.least(F.col("depth") + F.col("above_depth"), F.lit(n))
                ).alias("depth"),
            ),
            "call-order",
        )
        reach *= 2
    cyclic = F.col("up").isNotNull()
    return way.select(
        *key,
        F.when(cyclic, F.col("turn")).otherwise(F.col("place")).alias("place"),
        F.when(cyclic, 0).otherwise(F.col("depth")).cast("long").alias("depth"),
        cyclic.alias("cyclic"),
    )


def json_type(value):
    """JSON Schema's name for the type of a variant."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\(\d+,0\)$"), "integer")
        .when(kind.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind.startswith("OBJECT"), "object")
        .otherwise("null")
    )


def argument_errors(arguments, properties, required):
    """What a call's parsed arguments break in the tool's schema, as sorted texts; empty if nothing.

    ``arguments`` is a map from names to variants or null, ``properties`` a map from
    names to type names, ``required`` an array of names.
    """
    names = F.map_keys(arguments)
    fits = lambda name: (json_type(arguments[name]) == properties[name]) | (
        (properties[name] == "number") & (json_type(arguments[name]) == "integer")
    )
    known = F.array_intersect(names, F.map_keys(properties))
    wrong = F.filter(known, lambda name: ~fits(name))
    errors = F.concat(
        F.transform(F.array_except(required, names), lambda name: F.concat(F.lit("missing "), name)),
        F.transform(F.array_except(names, F.map_keys(properties)), lambda name: F.concat(F.lit("unknown "), name)),
        F.transform(wrong, lambda name: F.concat(F.lit("wrong type "), name)),
    )
    return (
        F.when(properties.isNull(), F.array(F.lit("unknown tool")))
        .when(arguments.isNull(), F.array(F.lit("arguments are not an object")))
        .otherwise(F.array_sort(errors))
    )


def canonical_json(**fields):
    """One JSON object with sorted keys at every level and no spaces; whole numbers have no fraction."""
    written = F.to_json(F.to_variant_object(F.struct(*[value.alias(name) for name, value in sorted(fields.items())])))
    # Texts are matched as a whole, so that only numbers outside them change.
    return F.regexp_replace(written, r'("(?:[^"\\]++|\\.)*+")|(?<=\d)\.0+(?=[,}\]])', "$1")


def format_chats(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """One canonical JSON message per row, with its place in the conversation.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text`` and, for tool use,
    ``call_id``, ``after``, ``tool`` and ``arguments`` (JSON text).  A row with a
    ``tool`` is a call; a row of the role ``tool`` is the result of the call it
    names.  ``tools`` has ``tool``, ``properties`` and ``required``, once per tool.

    A conversation is read in the order of ``place``, ``depth``, ``step``, ``turn``.
    ``status`` is ``ok``, or for calls ``unanswered``, ``invalid`` (see
    ``errors``) or ``cyclic``, and for results ``orphan``.  All rows stay; text
    messages keep their turn.  No conversation is gathered in one place.  Arguments that
    are no valid JSON stay in the message as text.
    """
    calls = messages.where(F.col("tool").isNotNull())
    order = call_order(calls.select("conv_id", "call_id", "turn", "after"))
    results = messages.where((F.col("role") == "tool") & F.col("tool").isNull())
    answered = results.select("conv_id", "call_id").distinct().withColumn("answered", F.lit(True))
    marks = order.join(answered, ["conv_id", "call_id"], "left")

    linked = messages.join(marks, ["conv_id", "call_id"], "left").join(tools, "tool", "left")
    parsed = F.try_parse_json("arguments")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    # An empty object has no entries to read, but is one.
    values = F.when(is_object, F.try_variant_get(parsed, "$", "map<string,variant>"))
    is_call = F.col("tool").isNotNull()
    is_result = ~is_call & (F.col("role") == "tool")
    errors = F.when(is_call, argument_errors(F.col("values"), F.col("properties"), F.col("required")))
    status = (
        F.when(is_call & F.coalesce("cyclic", F.lit(False)), "cyclic")
        .when(is_call & (F.size("errors") > 0), "invalid")
        .when(is_call & F.col("answered").isNull(), "unanswered")
        .when(is_result & F.col("place").isNull(), "orphan")
        .otherwise("ok")
    )
    message = (
        F.when(
            is_call,
            canonical_json(
                role=F.col("role"), id=F.col("call_id"), name=F.col("tool"), arguments=F.col("written"), content=F.col("text")
            ),
        )
        .when(is_result, canonical_json(role=F.col("role"), tool_call_id=F.col("call_id"), content=F.col("text")))
        .otherwise(canonical_json(role=F.col("role"), content=F.col("text")))
    )
    tool_use = is_call | is_result
    return (
        linked.withColumn("parsed", parsed)
        .withColumn("written", F.coalesce("parsed", F.col("arguments").cast("variant")))
        .withColumn("values", values)
        .withColumn("errors", errors)
        .select(
            "conv_id",
            F.when(tool_use, F.coalesce("place", "turn")).otherwise(F.col("turn")).alias("place"),
            F.when(tool_use, F.coalesce("depth", F.lit(0))).otherwise(F.lit(0)).cast("long").alias("depth"),
            F.when(is_result, 2).when(is_call, 1).otherwise(0).alias("step"),
            "turn",
            "role",
            "call_id",
            status.alias("status"),
            "errors",
            message.alias("message"),
        )
    )
