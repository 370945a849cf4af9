"""Convert tool-use conversation logs into ordered, validated records of canonical JSON.

Logs list calls in arbitrary order and results in arrival order. For training, each call must follow
its dependencies, and each result must follow its call. Only calls and results are shuffled, by call
id; a conversation is never collected into one partition, regardless of its length.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    when,
)

from tallyworks.functions.columns import alias_columns
from tallyworks.llm.columns import with_columns_evaluated_once
from tallyworks.llm.json_schema import Schema, to_canonical_json, find_schema_violations
from tallyworks.workspace import scratch_tables, stored

TOOL_CALLS_SCHEMA = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"

_CALL_KEY = ["conv_id", "call_id"]
_RECORD_COLUMNS = ("conv_id", "turn", "step", "kind", "call_id", "problems", "json")


def link_tool_calls(
    messages: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    """Return one record per message, call and result, sequenced by ``conv_id``, ``turn`` and ``step``.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``, and optionally ``tool_calls`` (see
    ``TOOL_CALLS_SCHEMA``) and ``tool_call_id``. A message with the role ``tool`` is the result of
    the call with that id in the same conversation. ``tool_schemas`` maps each tool name to the JSON
    Schema of its arguments.

    A record has ``kind`` (message, call or result), ``call_id``, ``json`` and ``problems``. A
    message has step 0. Its calls follow in topological order, with ties in input order, and each
    result directly follows its call. Invalid records are kept and flagged in ``problems``:

    - calls: ``unknown_tool``, ``malformed_arguments``, any violated schema keywords,
      ``dependency_cycle`` (in or downstream of a cycle; sorted last), ``unmet_dependency`` (on an id
      found in neither an earlier turn nor the same message), ``duplicate_id``, ``missing_result``;
    - results: ``orphan_result`` (keeps its original turn), ``duplicate_result``, ``early_result``;
    - any record: ``missing_turn``; messages: ``missing_role``.

    Null ids never match, null dependencies are ignored, and null fields are omitted from the JSON.
    Duplicate rows produce duplicate records; use ``json`` as a tiebreaker. Other columns are dropped.
    """
    for name, data_type in {
        "tool_calls": TOOL_CALLS_SCHEMA,
        "tool_call_id": "string",
    }.items():
        if name not in messages.columns:
            messages = messages.withColumn(name, lit(None).cast(data_type))
    is_result = col("role").eqNullSafe("tool")
    chat_messages = messages.filter(~is_result).select(
        "conv_id", "turn", "role", "text", "tool_calls"
    )
    results = messages.filter(is_result).select(
        "conv_id", "turn", "text", col("tool_call_id").alias("call_id")
    )
    calls = _explode_ordered_calls(chat_messages)
    call_stats = _aggregate_by_call_id(calls, results).hint("shuffle_hash")
    return (
        _build_message_records(chat_messages)
        .union(
            _build_call_records(calls.join(call_stats, _CALL_KEY, "left"), tool_schemas)
        )
        .union(_build_result_records(results.join(call_stats, _CALL_KEY, "left")))
    )


def _explode_ordered_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with its ``step`` and any dependencies outside its own message."""
    with_calls = messages.filter(size("tool_calls") > 0).select(
        "conv_id", "turn", "tool_calls"
    )
    sorted_calls = with_columns_evaluated_once(
        with_calls, order=_topological_sort(col("tool_calls"))
    )
    exploded = sorted_calls.select(
        "conv_id",
        "turn",
        *alias_columns(siblings="tool_calls.id", resolved=size("order.done")),
        posexplode(concat("order.done", "order.waiting")).alias("rank", "call"),
    )
    return exploded.select(
        "conv_id",
        "turn",
        "call.name",
        "call.arguments",
        *alias_columns(
            call_id="call.id",
            step=2 * col("rank") + 1,
            depends_on=sort_array(array_distinct("call.depends_on")),
            in_cycle=col("rank") >= col("resolved"),
            needs=array_except(array_compact("call.depends_on"), "siblings"),
        ),
    )


def _topological_sort(calls: Column) -> Column:
    """Sort with Kahn's algorithm: each pass moves calls with no waiting dependencies to ``done``."""

    def build_state(done: Column, waiting: Column, moved: Column) -> Column:
        return struct(
            *alias_columns(done=done, waiting=waiting, ids=waiting.id, moved=moved)
        )

    def resolve_ready_calls(state: Column, _: Column) -> Column:
        def is_blocked(call: Column) -> Column:
            return arrays_overlap(call.depends_on, state.ids).eqNullSafe(True)

        ready = F.filter(state.waiting, lambda call: ~is_blocked(call))
        waiting = F.filter(state.waiting, is_blocked)
        next_state = build_state(concat(state.done, ready), waiting, size(ready) > 0)
        return when(state.moved, next_state).otherwise(state)

    return aggregate(
        calls, build_state(F.slice(calls, 1, 0), calls, lit(True)), resolve_ready_calls
    )


def _aggregate_by_call_id(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call id with its call and result counts, ``first`` call and ``unmet`` flag.

    The join key is unique, so joins to this table cannot fan out and Spark can split a skewed id.
    """
    occurrences = calls.select(
        *_CALL_KEY, struct("turn", "step").alias("place")
    ).unionByName(results.select(*_CALL_KEY), allowMissingColumns=True)
    aggregations = alias_columns(
        n_calls=count("place"),
        n_results=count_if(isnull("place")),
        first=F.min("place"),
    )
    with scratch_tables(calls.sparkSession, "tool-calls") as materialize:
        call_stats = materialize(
            occurrences.dropna(subset=_CALL_KEY).groupBy(_CALL_KEY).agg(*aggregations)
        )
        dependencies = calls.select(
            "conv_id",
            "turn",
            col("call_id").alias("caller"),
            explode("needs").alias("call_id"),
        )
        unmet = (
            dependencies.join(call_stats.hint("shuffle_hash"), _CALL_KEY, "left")
            .filter(~(col("first.turn") < col("turn")).eqNullSafe(True))
            .select("conv_id", *alias_columns(call_id="caller", unmet=lit(True)))
            .distinct()
        )
        return stored(call_stats.join(unmet, _CALL_KEY, "left"))


def _build_message_records(messages: DataFrame) -> DataFrame:
    return _build_records(
        messages,
        "message",
        step=lit(0),
        call_id=lit(None).cast("string"),
        problems=_collect_problems(missing_role=isnull("role")),
        json=to_canonical_json(role="role", content="text"),
    )


def _build_call_records(
    calls: DataFrame, tool_schemas: Mapping[str, Schema]
) -> DataFrame:
    calls = with_columns_evaluated_once(calls, parsed=try_parse_json("arguments"))
    schema_violations = [
        when(col("name") == name, find_schema_violations(col("parsed"), schema))
        for name, schema in tool_schemas.items()
    ]
    problems = _collect_problems(
        malformed_arguments=isnull("parsed"),
        dependency_cycle=col("in_cycle"),
        unmet_dependency=col("unmet"),
        duplicate_id=col("n_calls") > 1,
        missing_result=coalesce("n_results", lit(0)) == 0,
    )
    arguments = coalesce("parsed", col("arguments").cast("variant"))
    call = struct(
        *alias_columns(
            arguments=arguments, depends_on="depends_on", id="call_id", name="name"
        )
    )
    return _build_records(
        calls,
        "call",
        problems=concat(coalesce(*schema_violations, lit(["unknown_tool"])), problems),
        json=to_canonical_json(role=lit("assistant"), tool_call=call),
    )


def _build_result_records(results: DataFrame) -> DataFrame:
    content = coalesce(to_json(try_parse_json("text")), "text")
    return _build_records(
        results,
        "result",
        turn=when(isnull("first"), col("turn")).otherwise(col("first.turn")),
        step=coalesce(col("first.step") + 1, lit(0)),
        problems=_collect_problems(
            orphan_result=isnull("first"),
            duplicate_result=col("n_results") > 1,
            early_result=col("turn") < col("first.turn"),
        ),
        json=to_canonical_json(
            role=lit("tool"), tool_call_id="call_id", content=content
        ),
    )


def _build_records(df: DataFrame, kind: str, **columns: Column) -> DataFrame:
    return df.withColumns({"kind": lit(kind), **columns}).select(*_RECORD_COLUMNS)


def _collect_problems(**conditions: Column) -> Column:
    conditions["missing_turn"] = isnull("turn")
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )
