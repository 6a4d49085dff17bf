"""Tool-call linking: join an assistant's tool calls with their results, check and order them.

Calls and results meet by conversation and call id.  As ids recur, a result
belongs to the last call before it.  A call that passes on a text from an earlier
result, such as a booking reference, depends on that result's call; calls are ordered in steps,
each after all that it depends on.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.llm.common import saved
from contrail.llm.json_arguments import argument_problem, canonical, parse
from contrail.sources.tables import read_table

#: Shorter texts are words or codes that many results share, and no references.
REFERENCE_LENGTH = 6


def _texts_in(value: object) -> list[str]:
    """The texts of a JSON object's own values that may refer to something."""
    texts = {v for v in value.values() if isinstance(v, str) and len(v) >= REFERENCE_LENGTH} if isinstance(value, dict) else set()
    return sorted(t for t in texts if t.isprintable())


def _parsed(text: str | None) -> tuple[bool, object]:
    try:
        return text is not None, parse(text or "null")
    except ValueError:
        return False, None


def checked_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call, with its ``problem``, its arguments as canonical JSON and the texts they hold."""
    calls = turns.where("role = 'assistant'").select("turn_id", "conv_id", F.posexplode("tool_calls").alias("at", "call")).select(
        "turn_id", (F.col("at") + 1).alias("call_no"), "conv_id", F.col("call.id").alias("call_id"), "call.name", "call.arguments")
    known = tools.groupBy(F.col("tool_name").alias("name")).agg(F.first("parameters").alias("parameters"), F.lit(True).alias("known"))
    names = ["turn_id", "call_no", "conv_id", "call_id", "name"]

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            problems, texts, references = [], [], []
            for text, parameters, is_known in zip(*(batch.column(c).to_pylist() for c in ("arguments", "parameters", "known")), strict=True):
                valid, value = _parsed(text)
                problem = argument_problem(value, parameters or []) if valid else "bad_json"
                problems.append(problem if is_known else "unknown_tool")
                texts.append(canonical(value) if valid else None)
                references.append(_texts_in(value))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(problems, pa.string()), pa.array(texts, pa.string()),
                                              pa.array(references, pa.list_(pa.string()))], [*names, "problem", "arguments", "references"])

    return calls.join(known, "name", "left").select(*names, "arguments", "parameters", "known").mapInArrow(
        check, "turn_id long, call_no int, conv_id long, call_id string, name string, problem string, arguments string, references array<string>")


def _last_before(rows: DataFrame, keys: list[str], value: str) -> Column:
    """``value`` of the last row before this one, by turn, that has one and shares the ``keys``."""
    return F.last(value, ignorenulls=True).over(Window.partitionBy(*keys).orderBy("turn_id", "call_no").rowsBetween(Window.unboundedPreceding, -1))


def answered(calls: DataFrame, turns: DataFrame) -> DataFrame:
    """Every tool result with the call (turn_id, call_no) that it answers, or null."""
    place = F.struct("turn_id", "call_no")
    asked = calls.where("call_id IS NOT NULL").select("conv_id", "call_id", "turn_id", "call_no", place.alias("call"), F.lit(None).cast("string").alias("content"))
    results = turns.where("role = 'tool'").select(
        "conv_id", F.col("tool_call_id").alias("call_id"), "turn_id", F.lit(0).alias("call_no"),
        F.lit(None).cast("struct<turn_id:long,call_no:int>").alias("call"), F.col("text").alias("content"))
    both = asked.unionByName(results.where("call_id IS NOT NULL"))
    found = both.withColumn("answers", _last_before(both, ["conv_id", "call_id"], "call")).where("call IS NULL")
    return found.unionByName(results.where("call_id IS NULL"), allowMissingColumns=True).drop("call", "call_no")


def call_steps(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``turn_id``, ``call_no`` and ``step`` of every call that uses an earlier result; ``step`` is one more than that of the calls it depends on."""

    def referring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [_texts_in(_parsed(text)[1]) for text in batch.column("content").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.list_(pa.string()))], ["conv_id", "turn_id", "source", "references"])

    place = "struct<turn_id:long,call_no:int>"
    given = results.where("answers IS NOT NULL").select("conv_id", "turn_id", F.col("answers").alias("source"), "content").mapInArrow(
        referring, f"conv_id long, turn_id long, source {place}, references array<string>")
    uses = calls.select("conv_id", "turn_id", "call_no", F.explode("references").alias("text"), F.lit(None).cast(place).alias("source"))
    both = uses.unionByName(given.select("conv_id", "turn_id", F.lit(0).alias("call_no"), F.explode("references").alias("text"), "source"))
    links = saved(both.withColumn("needs", _last_before(both, ["conv_id", "text"], "source")).where("source IS NULL AND needs IS NOT NULL")
                  .select(F.struct("turn_id", "call_no").alias("call"), "needs").distinct())
    steps = latest = saved(links.select("call", F.lit(1).alias("step")).distinct())
    while not latest.isEmpty():  # each round follows the chains of calls one link further
        latest = saved(links.join(latest.withColumnRenamed("call", "needs"), "needs").select("call", (F.col("step") + 1).alias("step")).distinct())
        steps = steps.union(latest)
    return steps.groupBy("call").agg(F.max("step").alias("step")).select("call.turn_id", "call.call_no", "step")


def link_tool_calls(turns: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call, with its results and first problem, and one per result that answers no call.

    ``turns`` has turn_id (unique), conv_id, role, text, tool_calls and
    tool_call_id; ``tools`` has tool_name and parameters.  ``problem`` is
    unknown_tool, bad_json, missing_argument, unknown_argument, wrong_type, or no_call for a
    lone result.  ``arguments`` is canonical JSON, or null if the text was none.
    Sorted by ``step``, ``turn_id`` and ``call_no``, every call comes after those it depends
    on.  Null ids match nothing.
    """
    calls = saved(checked_calls(turns, tools))
    results = saved(answered(calls, turns))
    counts = results.where("answers IS NOT NULL").groupBy("answers.turn_id", "answers.call_no").agg(
        F.count("*").alias("results"), F.min(results["turn_id"]).alias("first_result"))
    key = ["turn_id", "call_no"]
    linked = calls.join(counts, key, "left").join(call_steps(calls, results), key, "left").select(
        *key, "conv_id", "call_id", "name", F.coalesce("results", F.lit(0).cast("long")).alias("results"), "first_result", "problem",
        F.coalesce("step", F.lit(0)).alias("step"), "arguments")
    lone = results.where("answers IS NULL").select("turn_id", "conv_id", "call_id", F.lit(0).cast("long").alias("results"), F.lit("no_call").alias("problem"))
    return linked.unionByName(lone, allowMissingColumns=True)


def run_ordered_tool_calls(spark: SparkSession, base_dir: str) -> DataFrame:
    """All tool calls of the ``chat_turns``, checked against the ``chat_tools``, with their step and canonical arguments."""
    return link_tool_calls(read_table(spark, base_dir, "chat_turns"), read_table(spark, base_dir, "chat_tools"))


def run_tool_call_linking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report on all tool calls: their results and first problem."""
    return run_ordered_tool_calls(spark, base_dir).select(
        "turn_id", "call_no", "conv_id", "call_id", "name", "results", "first_result", "problem")
