"""Links the tool calls of conversations to their results and renders them as canonical JSON.

A call may use the result of another: an argument `"${id}"` stands for what call `id` gave.
Such calls come after the ones they use, whatever their order in the transcript. Calls and
results are joined by conversation and identifier, and a conversation is never gathered in
one place, so its length does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflux.operators.keyed_scan import keyed_scan
from keyflux.session import materialize

ID = ["conversation", "call_id"]
TYPES = "parameter string, type string, required boolean"
# Rows with one identifier and turn, in the order in which they count.
OWN_USE, CALL, USE, RESULT = range(4)


def json_type(value: Column) -> Column:
    """The JSON type name of a variant value."""
    name = F.schema_of_variant(value)
    return (
        F.when(name.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$"), "integer")
        .when(name.rlike("^(DECIMAL|DOUBLE|FLOAT)"), "number")
        .when(name.startswith("OBJECT"), "object")
        .when(name.startswith("ARRAY"), "array")
        .when(name == "VOID", "null")
        .otherwise(F.lower(name))
    )


def problem(arguments: Column, schema: Column) -> Column:
    """The first way in which parsed arguments break a tool's schema, or null.

    `schema` is an array of parameters with `parameter`, `type` and `required`.
    """
    given = F.try_variant_get(arguments, "$", "map<string,variant>")
    types = F.transform_values(given, lambda _, value: json_type(value))

    def wrong(p: Column) -> Column:
        found = F.try_element_at(types, p["parameter"])
        fits = (found == p["type"]) | ((found == "integer") & (p["type"] == "number"))
        return F.when(found.isNull(), F.coalesce(p["required"], F.lit(False))).otherwise(~fits)

    names = F.transform(schema, lambda p: p["parameter"])
    return (
        F.when(schema.isNull(), "unknown tool")
        .when(given.isNull(), "arguments are not an object")
        .when(F.size(F.array_except(F.map_keys(given), names)) > 0, "unknown argument")
        .when(F.exists(schema, wrong), "missing or mistyped argument")
    )


def numbered(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls, the identifiers they use, and results, each with a `number`.

    It counts the calls with the row's identifier up to the row's turn. So it numbers the calls of an
    identifier, and tells which of them a use or a result belongs to. A call that uses its own
    identifier means one of an earlier turn. Results without a turn come last.
    """
    used = F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$\{([^"}]+)\}"'), F.lit(1)))
    uses = calls.select("conversation", "turn", "call", F.col("call_id").alias("user"), F.explode(used).alias("call_id"))
    kind = F.when(F.col("user") == F.col("call_id"), OWN_USE).otherwise(USE)
    rows = (
        calls.withColumnRenamed("arguments", "text").withColumn("kind", F.lit(CALL))
        .unionByName(uses.withColumn("kind", kind).drop("user"), allowMissingColumns=True)
        .unionByName(results.withColumnRenamed("content", "text").withColumn("kind", F.lit(RESULT)), allowMissingColumns=True)
    )
    last = (F.col("kind") == RESULT) & F.col("turn").isNull()
    order = [last, "turn", "kind", "place", "name", "text", "call"]
    return materialize(keyed_scan(rows, ID, order, sums={"number": (F.col("kind") == CALL).cast("long")}))


def ordered(calls: DataFrame, uses: DataFrame) -> DataFrame:
    """The calls with a `step`: one more than the greatest step among the calls they use, from 0.

    `uses` has pairs of a `call` and a call that it has `used`. Calls that use each other in a circle,
    or wait for such calls, have no step. There is one round of joins for each step.
    """
    def steps(ready: DataFrame, step: Column) -> DataFrame:
        return materialize(ready.select(F.col("call").alias("used"), step.alias("before")))

    done, waiting = steps(calls.join(uses, "call", "left_anti"), F.lit(0)), uses
    while not waiting.isEmpty():
        state = waiting.join(done, "used", "left").groupBy("call")
        ready = state.agg(F.max("before").alias("before"), F.bool_and(F.col("before").isNotNull()).alias("ready"))
        new = steps(ready.where("ready"), F.col("before") + 1)
        if new.isEmpty():
            break
        done, waiting = done.union(new), materialize(waiting.join(new.select(F.col("used").alias("call")), "call", "left_anti"))
    return calls.join(done.select(F.col("used").alias("call"), F.col("before").alias("step")), "call", "left")


def answered(calls: DataFrame, results: DataFrame) -> DataFrame:
    """The calls with their `answer` (turn and content) and `more_results`, and a row for each result without a call.

    A result belongs to the last turn before it that calls its identifier. If that turn does so more
    than once, its calls take the results in order, and the last of them has what is left.
    """
    answer = F.struct(F.col("turn").isNull().alias("last"), "turn", F.col("text").alias("content"))
    lists = results.where("number > 0").groupBy(*ID, F.col("number").alias("last")).agg(F.sort_array(F.collect_list(answer)).alias("answers"))
    turn = Window.partitionBy(*ID, "turn")
    place = F.col("number") - F.col("first")
    rest = F.filter("answers", lambda _, i: (i > place) & (F.col("number") == F.col("last")))
    linked = (
        calls.withColumn("first", F.min("number").over(turn))
        .withColumn("last", F.max("number").over(turn))
        .join(lists, [*ID, "last"], "left")
        .withColumn("answer", F.get("answers", place.cast("int")))
        .withColumn("more_results", F.coalesce(F.transform(rest, lambda x: x["content"]), F.array().cast("array<string>")))
        .drop("first", "last", "answers")
    )
    alone = results.where("number = 0").select(*ID, "turn", answer.alias("answer"), F.array().cast("array<string>").alias("more_results"))
    return linked.unionByName(alone, allowMissingColumns=True)


def link(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call, and for each result without a call, in the order to render them.

    `calls` has `conversation`, `turn`, `place` (in the turn), `call_id`, `name` and `arguments` (JSON);
    `results` has `conversation`, `turn`, `call_id` and `content`; `schemas` has `name`, `parameter`, `type`
    (a JSON type) and `required`, with a null parameter for a tool that takes none. Further columns are ignored.

    Repeated rows count once. Calls of a conversation may share an identifier, as where each turn counts from
    `call_0` again: each takes the next result, and all but the first have it as a problem. A call without an
    identifier gets one from its place. Rows without a conversation, and results without an identifier,
    belong nowhere and are left out. Returns `conversation`, `step`, `turn`, `place`, `call_id`, `problem`
    (null if all is well, else joined by "; "), `message`: JSON with sorted keys and no blanks, `more_results`:
    what further results of the call hold. `arguments` keeps their text as it came: those that are no JSON are
    null in the message, and numbers of 39 digits or more are rounded there, which is a problem too.
    """
    own = F.coalesce("call_id", F.concat_ws("-", F.lit("call"), "turn", "place"))
    made = calls.where("conversation IS NOT NULL").select("conversation", own.alias("call_id"), "turn", "place", "name", "arguments")
    made = materialize(made.distinct().withColumn("call", F.monotonically_increasing_id()))
    given = results.where("conversation IS NOT NULL AND call_id IS NOT NULL").select(*ID, "turn", "content").distinct()
    rows = numbered(made, given)
    known = rows.where(F.col("kind") == CALL).withColumnRenamed("text", "arguments").drop("kind")
    # A use before the first call of its identifier means that call.
    uses = rows.where(F.col("kind").isin(USE, OWN_USE)).select(*ID, F.greatest("number", F.lit(1)).alias("number"), "call")
    uses = materialize(uses.join(known.select(*ID, "number", F.col("call").alias("used")), [*ID, "number"]).select("call", "used"))
    tools = schemas.groupBy("name").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("schema"))
    tools = tools.withColumn("schema", F.filter("schema", lambda p: p["parameter"].isNotNull()))
    linked = (
        answered(ordered(known, uses), rows.where(F.col("kind") == RESULT))
        .join(tools, "name", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
    )
    message = F.struct(
        F.col("parsed").alias("arguments"), F.col("call_id").alias("id"), "name", F.col("answer.content").alias("result")
    )
    found = (
        F.when(F.col("call").isNull(), "result without a call")
        .when(F.col("step").isNull(), "calls wait for each other")
        .otherwise(F.coalesce(problem(F.col("parsed"), F.col("schema")), F.when(F.col("answer").isNull(), "no result")))
    )
    reused = F.when(F.col("number") > 1, "reused identifier")
    several = F.when(F.size("more_results") > 0, "several results")
    digits = F.regexp_extract_all("arguments", F.lit("[0-9]{39,}+"), F.lit(0))
    rounded = F.when(F.exists(digits, lambda n: ~F.contains(F.to_json("parsed"), n)), "rounded number")
    rows = linked.select(
        "conversation",
        "step",
        "turn",
        "place",
        "call_id",
        F.nullif(F.concat_ws("; ", found, reused, several, rounded), F.lit("")).alias("problem"),
        F.to_json(message).alias("message"),
        "more_results",
        "arguments",
    )
    # Sorting reads its input twice, first for a sample of the keys.
    return materialize(rows).orderBy("conversation", F.asc_nulls_last("step"), "turn", "place", "call_id", "message")
