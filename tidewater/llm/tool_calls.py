"""Link tool calls to their results and format both as canonical JSON, with column expressions only.

Calls and results of a conversation meet by call id.  Calls are put in topological order: a
call comes after every call whose result it needs.  Arguments are checked against the tool's
parameters.  The message has its keys in order, no spaces, and numbers in one form.

Expected columns, each nullable:

* calls: conv_id, call_id, turn, name, arguments (a JSON object as text), needs (array of call ids)
* results: conv_id, call_id, turn, content
* schemas: name, parameter, type (string, integer, number, boolean, array or object), required

Of calls with the same id in a conversation the first by turn is linked, and so it is with
results.  Others that differ from it are returned as ``repeated``, and those without an id as
``no id``; rows that are equal count once.  Needs that name no call of the conversation are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.workspace import checkpoint_root

IDS = ["conv_id", "call_id"]
_ENDLESS = 1 << 40  # more steps than any chain has; only cycles get there


def _first(rows: DataFrame, *columns: str) -> DataFrame:
    """One row per call id: the first by turn, ties by content."""
    held = F.min(F.struct(F.coalesce("turn", F.lit(2**62)).alias("turn_or_last"), *columns)).alias("x")
    return rows.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()).groupBy(*IDS).agg(held).select(*IDS, "x.*")


def _not_linked(rows: DataFrame, linked: DataFrame, *columns: str) -> DataFrame:
    """The distinct rows without an id, or with another content than the linked row of their id."""
    known = linked.select(*IDS, F.struct(*columns).alias("known"))
    both = rows.select(*IDS, *columns).distinct().join(known, IDS, "left")
    missing = F.col("conv_id").isNull() | F.col("call_id").isNull()
    return both.where(~F.struct(*columns).eqNullSafe(F.col("known"))).drop("known").withColumn(
        "status", F.when(missing, "no id").otherwise("repeated")
    )


def call_levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 without needs, else one more than the highest level needed.

    Each pass settles the calls whose needs are all settled.  A need that itself waits for one call
    only is replaced by that call, with the steps to it, so that the passes of a chain grow with the
    logarithm of its length.  Calls in or after a cycle get no row.
    """
    checkpoint_root(calls.sparkSession)
    ids = calls.select(*IDS)
    needed = ids.withColumnRenamed("call_id", "need")
    known = calls.select(*IDS, F.explode("needs").alias("need")).distinct().join(needed, ["conv_id", "need"], "left_semi")
    waits = known.groupBy(*IDS).agg(F.collect_list(F.struct("need", F.lit(1).cast("long").alias("steps"))).alias("waits"))
    none = F.array().cast("array<struct<need:string,steps:bigint>>")
    state = ids.join(waits, IDS, "left").select(*IDS, F.lit(0).cast("long").alias("level"), F.coalesce("waits", none).alias("waits"))
    state, before = state.checkpoint(), 0
    while (settled := state.where("size(waits) = 0").count()) > before:
        before = settled
        each = state.select(*IDS, F.col("level").alias("least"), F.inline("waits"))
        after = state.select("conv_id", F.col("call_id").alias("need"), "level", F.col("waits").alias("next"))
        alone = F.size("next") == 1
        further = F.struct(
            F.when(alone, F.col("next")[0]["need"]).otherwise(F.col("need")).alias("need"),
            F.least(F.col("steps") + F.when(alone, F.col("next")[0]["steps"]).otherwise(0), F.lit(_ENDLESS)).alias("steps"),
        )
        level = F.least(F.max(F.greatest("least", F.col("steps") + F.col("level"))), F.lit(_ENDLESS))
        moved = each.join(after, ["conv_id", "need"]).groupBy(*IDS).agg(
            level.alias("level"), F.collect_set(F.when(F.size("next") > 0, further)).alias("waits")
        )
        state = state.where("size(waits) = 0").union(moved).checkpoint()
    return state.where("size(waits) = 0").select(*IDS, F.col("level").cast("int"))


def _type_of(value: Column) -> Column:
    """The JSON type of a variant."""
    name = F.schema_of_variant(value)
    return (
        F.when(name == "BIGINT", "integer").when(name == "STRING", "string").when(name == "BOOLEAN", "boolean")
        .when(name.startswith("ARRAY"), "array").when(name.startswith("OBJECT"), "object")
        .when(name == "VOID", "null").otherwise("number")
    )


def argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, call_id, errors) for calls whose arguments break their tool's schema.

    Errors are sorted texts: unknown tool, not an object, and missing, unexpected or wrongly
    typed parameters.
    """
    spark = calls.sparkSession
    known = schemas.select("name", "parameter", "type", F.coalesce("required", F.lit(False)).alias("required")).dropDuplicates(["name", "parameter"])
    parsed = calls.select(*IDS, "name", F.try_parse_json(F.col("arguments")).alias("parsed"))
    is_object = F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    tools = known.select("name").distinct().withColumn("is_tool", F.lit(True))
    state = parsed.withColumn("is_object", is_object).join(tools, "name", "left")
    general = state.select(
        *IDS, F.when(F.col("is_tool").isNull(), "unknown tool").when(~F.col("is_object"), "arguments are not an object").alias("error")
    ).where("error is not null")
    usable = state.where("is_tool and is_object")
    given = usable.lateralJoin(spark.tvf.variant_explode(F.col("parsed").outer())).select(
        *IDS, "name", F.col("key").alias("parameter"), _type_of(F.col("value")).alias("given")
    )
    expected = usable.select(*IDS, "name").join(known, "name")
    both = expected.join(given, [*IDS, "name", "parameter"], "full")
    fits = (F.col("given") == F.col("type")) | ((F.col("type") == "number") & (F.col("given") == "integer"))
    error = (
        F.when(F.col("type").isNull(), F.concat(F.lit("unexpected "), "parameter"))
        .when(F.col("given").isNull(), F.when(F.col("required"), F.concat(F.lit("missing "), "parameter")))
        .when(~fits, F.concat("parameter", F.lit(" is not of type "), "type"))
    )
    each = both.select(*IDS, error.alias("error")).where("error is not null")
    return each.union(general).groupBy(*IDS).agg(F.array_sort(F.collect_set("error")).alias("errors"))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """(conv_id, call_id, level, turn, status, errors, message) per call, and per result without a call.

    Calls and results that are not linked follow with the status ``no id`` or ``repeated``.

    Sort a conversation by (level, turn, call_id) for its topological order.  Status is ``ok``,
    ``invalid`` (argument errors), ``cyclic``, ``unanswered`` or ``orphan`` (a result only);
    the first that applies from the right.  ``message`` is canonical JSON of the call and its
    result; arguments that are not JSON are kept as text.
    """
    own = _first(calls, "turn", "name", "arguments", "needs")
    answers = _first(results, F.col("turn").alias("result_turn"), "content").drop("turn_or_last")
    joined = (
        own.withColumn("is_call", F.lit(True)).join(answers.withColumn("is_result", F.lit(True)), IDS, "full")
        .join(call_levels(own), IDS, "left").join(argument_errors(own, schemas), IDS, "left")
    )
    status = (
        F.when(F.col("is_call").isNull(), "orphan").when(F.col("is_result").isNull(), "unanswered")
        .when(F.col("level").isNull(), "cyclic").when(F.col("errors").isNotNull(), "invalid").otherwise("ok")
    )
    answers = answers.withColumnRenamed("result_turn", "turn")
    unlinked = _not_linked(calls, own, "turn", "name", "arguments", "needs").unionByName(
        _not_linked(results, answers, "turn", "content"), allowMissingColumns=True
    )
    joined = joined.withColumn("status", status).withColumn("turn", F.coalesce("turn", "result_turn")).unionByName(
        unlinked, allowMissingColumns=True
    )
    parsed = F.try_parse_json(F.col("arguments"))
    rest = [F.col("call_id").alias("id"), F.col("name"), F.col("content").alias("result")]
    message = F.when(
        parsed.isNotNull(),
        F.concat(F.lit('{"arguments":'), F.to_json(parsed), F.lit(","), F.substring(F.to_json(F.struct(*rest)), 2, 1 << 30)),
    ).otherwise(F.to_json(F.struct("arguments", *rest)))
    return joined.select(
        *IDS, "level", "turn", "status",
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), message.alias("message"),
    )
