"""Convert chat event logs into ordered, validated, canonical messages using only built-in functions.

An event has `conv_id, turn, role, text, call_id, tool` and `depends_on`. For the role `tool_call`,
`text` holds the arguments as JSON and `depends_on` lists the calls whose results it needs. For
`tool_result`, `text` is the output of the call `call_id`. Any other role is a plain message.

Joins are keyed by call and positions come from sliced windows, so a conversation of any length
is distributed across many tasks. Texts are shuffled once, after the order is known.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from coppice.llm.documents import union_all
from coppice.llm.json_schema import Schema, parse_strict_json, find_violations
from coppice.operators.ordering import with_row_numbers
from coppice.operators.relational import join_lookup, with_computed_once
from coppice.sources.folders import checkpoint

CALL, RESULT = "tool_call", "tool_result"
EVENT_COLUMNS = ("conv_id", "turn", "role", "text", "call_id", "tool", "depends_on")

_CALL_KEY = ["conv_id", "call_id"]
# Longer than any chain of calls; gaps around a cycle would otherwise double until they overflow.
_INFINITY = 2**40


def link_tool_calls(events: DataFrame, tool_schemas: Mapping[str, Schema]) -> DataFrame:
    """Return one row per event: `conv_id, position, turn, role, call_id, problems, message`.

    Events are ordered by turn, except that a call comes after the results it depends on and a
    result directly follows its call. `position` is zero-based. `message` is compact JSON with
    sorted keys, including within the arguments, and without null fields.

    Invalid events are kept and flagged in `problems`. A call can have `missing_id`,
    `duplicate_call`, `no_result`, `unknown_dependency`, `dependency_cycle` (it is in a cycle or
    depends on one), `unknown_tool`, `malformed_arguments` (kept as text) or `<path>:<keyword>` from
    its tool's schema. A result can be an `orphan_result` or a `duplicate_result`.

    Identical rows are deduplicated and rows without `conv_id` are dropped. Null turns sort first.
    Within a turn, messages come before calls, and remaining ties are broken by id and content.
    """
    rows = events.select(*EVENT_COLUMNS).filter(col("conv_id").isNotNull())
    rows = rows.withColumn("event", unhex(md5(to_json(struct(*EVENT_COLUMNS)))))
    metadata = checkpoint(rows.drop("text", "tool").distinct())
    ordered = with_row_numbers(
        _order_events(metadata), ["conv_id"], ["place", "event"], "number"
    )
    joined = rows.dropDuplicates(["event"]).join(
        ordered.drop("conv_id", "place"), "event"
    )

    is_call = col("role").eqNullSafe(CALL)
    parsed = with_computed_once(
        joined, "arguments", when(is_call, parse_strict_json(col("text")))
    )
    argument_errors = when(is_call, _validate_arguments(tool_schemas)).otherwise(
        array()
    )
    message = struct(
        "arguments",
        "call_id",
        when(col("arguments").isNull(), col("text")).alias("content"),
        when(
            is_call & (size(_normalize_dependencies()) > 0), _normalize_dependencies()
        ).alias("depends_on"),
        "role",
        "tool",
    )
    return parsed.select(
        "conv_id",
        (col("number") - 1).alias("position"),
        "turn",
        "role",
        "call_id",
        concat("faults", argument_errors).alias("problems"),
        to_json(message, {"ignoreNullFields": "true"}).alias("message"),
    )


def build_chat_records(linked_events: DataFrame, max_messages: int = 1000) -> DataFrame:
    """Aggregate linked messages into JSON arrays: `conv_id, part, is_valid, messages`.

    A conversation longer than `max_messages` is split into multiple parts.
    """
    part = floor(col("position") / max_messages).alias("part")
    sorted_messages = sort_array(collect_list(struct("position", "message")))["message"]
    return linked_events.groupBy("conv_id", part).agg(
        bool_and(size("problems") == 0).alias("is_valid"),
        concat(lit("["), array_join(sorted_messages, ","), lit("]")).alias("messages"),
    )


def _normalize_dependencies() -> Column:
    return sort_array(array_distinct(array_compact(coalesce("depends_on", array()))))


def _stage(turn: Column, depth: Column) -> Column:
    """Build an event's scheduling stage: a turn and the dependency depth from that turn."""
    return struct(turn.alias("turn"), depth.cast("long").alias("depth"))


def _order_events(metadata: DataFrame) -> DataFrame:
    """Return `conv_id, event, place, faults`; `place` is the sort key within a conversation."""
    role, event = col("role"), col("event")
    is_linkable = coalesce(
        role.isin(CALL, RESULT) & col("call_id").isNotNull(), lit(False)
    )
    events = join_lookup(
        metadata.filter(is_linkable),
        _match_calls_to_results(metadata.filter(is_linkable)),
        _CALL_KEY,
    )
    events = events.unionByName(metadata.filter(~is_linkable), allowMissingColumns=True)

    is_first_call = event.eqNullSafe(col("call"))
    is_linked = is_first_call | event.eqNullSafe(col("result"))
    stage = when(is_linked, col("stage")).otherwise(_stage(col("turn"), lit(0)))
    error_conditions = {
        "missing_id": (role == CALL) & col("call_id").isNull(),
        "duplicate_call": (role == CALL) & (event != col("call")),
        "no_result": is_first_call & col("result").isNull(),
        "unknown_dependency": is_first_call & col("dangles"),
        "dependency_cycle": is_first_call & col("is_stuck"),
        "orphan_result": (role == RESULT) & col("call").isNull(),
        "duplicate_result": (role == RESULT) & (event != col("result")),
    }
    errors = array(
        *[when(condition, lit(name)) for name, condition in error_conditions.items()]
    )
    return events.select(
        "conv_id",
        "event",
        struct(stage, role.isin(CALL, RESULT), "call_id", role == RESULT).alias(
            "place"
        ),
        array_compact(errors).alias("faults"),
    )


def _match_calls_to_results(tool_events: DataFrame) -> DataFrame:
    """Return the earliest `call` and `result` events and the scheduling stage for each call id."""

    def get_earliest_events(role: str) -> DataFrame:
        first = F.min(
            struct("turn", "event", _normalize_dependencies().alias("needs"))
        ).alias("first")
        earliest = (
            tool_events.filter(col("role") == role).groupBy(*_CALL_KEY).agg(first)
        )
        return earliest.select(*_CALL_KEY, "first.*")

    calls = get_earliest_events(CALL).withColumnRenamed("event", "call")
    results = get_earliest_events(RESULT).select(
        *_CALL_KEY, col("event").alias("result")
    )
    return _sort_topologically(calls).join(
        results.hint("shuffle_hash"), _CALL_KEY, "left"
    )


def _sort_topologically(calls: DataFrame) -> DataFrame:
    """Assign each call a `stage` later than those of its dependencies, using Kahn's algorithm.

    Each iteration resolves the calls with no remaining `needs` in all conversations and halves
    every single-dependency chain (pointer jumping), so long chains take few iterations. Calls that
    never resolve are flagged `is_stuck` and stay at their original turn.
    """

    def to_direct_edge(dependency: Column) -> Column:
        return struct(dependency.alias("need"), lit(1).cast("long").alias("gap"))

    initial_stage = _stage(col("turn"), lit(0))
    initial_state = {
        "stage": initial_stage,
        "needs": transform("needs", to_direct_edge),
        "dangles": lit(False),
    }
    waiting = checkpoint(calls.withColumns(initial_state))
    is_blocked = size("needs") > 0
    layers = []
    while not layers or not waiting.filter(~is_blocked).isEmpty():
        # A shortened chain can end at a call resolved in any earlier iteration.
        reachable = union_all([waiting, *layers])
        layers.append(waiting.filter(~is_blocked))
        waiting = checkpoint(_advanced(waiting, reachable))
    stages = union_all([*layers, waiting.withColumn("stage", initial_stage)])
    return stages.select(
        *_CALL_KEY, "call", "stage", "dangles", is_blocked.alias("is_stuck")
    )


def _advanced(waiting: DataFrame, reachable: DataFrame) -> DataFrame:
    """Return the blocked calls, each moved to at least `gap` stages after every dependency.

    Resolved and unknown dependencies are dropped. A dependency with exactly one dependency of its
    own is replaced by that transitive dependency.
    """
    group_keys = [*_CALL_KEY, "call", "turn"]
    targets = reachable.select(
        "conv_id",
        col("call_id").alias("need"),
        struct("stage", "needs").alias("target"),
    )
    edges = waiting.select(*group_keys, "stage", "dangles", inline("needs"))
    target, gap = col("target"), col("gap")
    min_stage = _stage(target["stage"]["turn"], target["stage"]["depth"] + gap)
    n_next_edges = array_size(target["needs"])
    next_edge = get(target["needs"], 0)
    combined_gap = least(gap + next_edge["gap"], lit(_INFINITY))
    updated_edges = join_lookup(edges, targets, ["conv_id", "need"]).withColumns(
        {
            "stage": greatest("stage", min_stage),
            "dangles": col("dangles") | target.isNull(),
            "need": when(n_next_edges == 1, next_edge["need"]).when(
                n_next_edges > 1, col("need")
            ),
            "gap": when(n_next_edges == 1, combined_gap).otherwise(gap),
        }
    )
    max_aggs = [F.max(name).alias(name) for name in ("stage", "dangles")]
    dependencies = collect_list(when(col("need").isNotNull(), struct("need", "gap")))
    unique_edges = updated_edges.groupBy(*group_keys, "need").agg(
        *max_aggs, F.max("gap").alias("gap")
    )
    return unique_edges.groupBy(*group_keys).agg(*max_aggs, dependencies.alias("needs"))


def _validate_arguments(tool_schemas: Mapping[str, Schema]) -> Column:
    errors = when(col("arguments").isNull(), array(lit("malformed_arguments")))
    for name, schema in tool_schemas.items():
        errors = errors.when(
            col("tool") == name, find_violations(col("arguments"), schema)
        )
    return errors.otherwise(array(lit("unknown_tool")))
