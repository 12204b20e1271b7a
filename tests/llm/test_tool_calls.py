"""Tests for tool call linking. The chat turns, tools and invalid arguments are synthetic."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col

from coppice.errors import InputError
from coppice.llm import tool_calls
from coppice.llm.json_schema import parse_strict_json, find_violations
from coppice.llm.tool_calls import CALL, RESULT, build_chat_records, link_tool_calls
from tests.llm.plain import with_conflicting_columns
from tests.support import get_executed_plan, create_df, collect_sorted_tuples

EVENTS_SCHEMA = """
    conv_id long, turn long, role string, text string, call_id string, tool string,
    depends_on array<string>
"""
BOOKING_JSON_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 5, "pattern": "^[A-Z]"},
        "nights": {"type": "integer", "minimum": 1, "maximum": 9},
        "room": {"enum": ["single", 2, None]},
        "note": {"type": ["string", "null"]},
        "guests": {
            "type": "array",
            "items": {"required": ["age"], "additionalProperties": {"type": "number"}},
        },
    },
    "required": ["city"],
    "additionalProperties": False,
}
TOOLS = {"book": BOOKING_JSON_SCHEMA, "any": {}}


def make_call_event(turn, call_id, *depends_on, conv_id=1):
    return conv_id, turn, CALL, "{}", call_id, "any", list(depends_on)


def result(turn, call_id, conv_id=1):
    return conv_id, turn, RESULT, f"answer {turn}", call_id


def test_reports_each_schema_violation_with_its_json_path(spark):
    cases = {
        '{"city":"Rome","nights":2.0,"room":null,"note":null,"guests":[{"age":3},7]}': [],
        '{"nights":0.5,"room":"2"}': [
            "$.city:required",
            "$.nights:type",
            "$.nights:minimum",
            "$.room:enum",
        ],
        '{"city":"é","nights":10}': [
            "$.city:minLength",
            "$.city:pattern",
            "$.nights:maximum",
        ],
        '{"city":null,"nights":"3","note":1}': [
            "$.city:type",
            "$.nights:type",
            "$.note:type",
        ],
        '{"city":"Lisbon","City":1}': ["$.city:maxLength", "$:additionalProperties"],
        '{"city":"Ulm","guests":[{},{"x":true}]}': [
            "$.guests[].age:required",
            "$.guests[].*:type",
        ],
        "[]": ["$:type"],
        "null": ["$:type"],
    }
    input_df = create_df(spark, "text string", [(text,) for text in cases])
    violations_df = input_df.select(
        "text", find_violations(parse_strict_json(input_df.text), BOOKING_JSON_SCHEMA)
    )
    assert dict(violations_df.collect()) == cases
    with pytest.raises(InputError, match="oneOf"):
        find_violations(col("value"), {"items": {"oneOf": []}})


def test_messages_are_canonical_json(spark):
    arguments = {"z": [1, {"b": 'é"\n', "a": None}], "Y": True, "a": 1.5, "😀": {}}
    serializations = [
        json.dumps(arguments, indent=2),
        json.dumps(dict(reversed(arguments.items()))),
    ]
    events = [(n, 0, CALL, text, "c", "any") for n, text in enumerate(serializations)]
    linked_df = link_tool_calls(create_df(spark, EVENTS_SCHEMA, events), TOOLS)

    message = {"role": CALL, "tool": "any", "call_id": "c", "arguments": arguments}
    canonical = json.dumps(
        message, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert collect_sorted_tuples(linked_df, "message") == [(canonical,)] * 2
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(linked_df))


def test_flags_invalid_events_without_dropping_them(spark):
    cases = [
        ((1, None, None, None), []),
        ((1, 0, "user", "long " * 200_000), []),
        (make_call_event(1, "a", "unknown", None), ["unknown_dependency"]),
        (result(9, "a"), []),
        (make_call_event(2, "a"), ["duplicate_call"]),
        (make_call_event(3, None), ["missing_id"]),
        (make_call_event(4, "x", "y"), ["no_result", "dependency_cycle"]),
        (make_call_event(5, "y", "x"), ["no_result", "dependency_cycle"]),
        (result(6, "nobody"), ["orphan_result"]),
        (result(7, None), ["orphan_result"]),
        (result(10, "a"), ["duplicate_result"]),
        ((1, 11, CALL, "{}", "b", None), ["no_result", "unknown_tool"]),
        ((1, 12, CALL, "{}", "c", "book"), ["no_result", "$.city:required"]),
    ]
    for turn, text in enumerate(
        [None, "", "{", "{} {}", "1,2", '{"a":1,"a":2}', "{'a':1}"], 20
    ):
        event = (1, turn, CALL, text, str(turn), "any")
        cases.append((event, ["no_result", "malformed_arguments"]))
    events_df = create_df(
        spark,
        EVENTS_SCHEMA,
        [event for event, _ in cases] * 2 + [(None, 0, "user", "lost")],
    )
    linked_df = link_tool_calls(with_conflicting_columns(events_df), TOOLS)

    expected = [(n, event[1], problems) for n, (event, problems) in enumerate(cases)]
    assert collect_sorted_tuples(linked_df, "position", "turn", "problems") == expected
    assert link_tool_calls(events_df.limit(0), TOOLS).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_orders_calls_after_dependencies_and_results_after_calls(spark):
    rng, events = random.Random(0), []
    for conv_id, n_calls in [(1, 200), (2, 8), (3, 8)]:
        for n in range(n_calls):
            candidate_ids = [
                str(other) for other in range(n_calls) if other % 4 < n % 4
            ]
            depends_on = rng.sample(
                candidate_ids, min(len(candidate_ids), rng.randrange(3))
            )
            events.append(
                make_call_event(rng.randrange(50), str(n), *depends_on, conv_id=conv_id)
            )
            events += [
                result(rng.randrange(50), str(n), conv_id),
                (conv_id, n, "user", str(n)),
            ]
    linked_df = link_tool_calls(create_df(spark, EVENTS_SCHEMA, events), TOOLS)
    records = collect_sorted_tuples(build_chat_records(linked_df, max_messages=250))

    assert [row[:2] for row in records if row[2]] == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 0),
        (3, 0),
    ]
    for conv_id in (1, 2, 3):
        messages = [
            msg for row in records if row[0] == conv_id for msg in json.loads(row[3])
        ]
        completed_call_ids = set()
        for message, next_message in zip(messages, messages[1:]):
            if message["role"] == CALL:
                assert completed_call_ids.issuperset(message.get("depends_on", []))
                assert (next_message["role"], next_message["call_id"]) == (
                    RESULT,
                    message["call_id"],
                )
                completed_call_ids.add(message["call_id"])
        user_turns = [
            int(message["content"]) for message in messages if message["role"] == "user"
        ]
        assert user_turns == list(range(len(completed_call_ids))) and len(
            messages
        ) == 3 * len(user_turns)


def test_long_shuffled_dependency_chain_resolves_in_few_iterations(spark, monkeypatch):
    iterations = []
    original_advanced = tool_calls._advanced
    monkeypatch.setattr(
        tool_calls,
        "_advanced",
        lambda *args: iterations.append(1) or original_advanced(*args),
    )
    turns = random.Random(0).sample(range(1000), 1000)
    events = [make_call_event(turn, str(n), str(n - 1)) for n, turn in enumerate(turns)]
    linked_df = link_tool_calls(
        create_df(
            spark, EVENTS_SCHEMA, [*events, make_call_event(0, "x", "x", conv_id=2)]
        ),
        TOOLS,
    )

    ordered_calls = collect_sorted_tuples(
        linked_df.where("conv_id = 1"), "position", "call_id"
    )
    assert ordered_calls == [(n, str(n)) for n in range(1000)] and len(iterations) <= 12
