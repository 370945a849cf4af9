"""Tests for tool call linking. All conversations, tools and results are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import col

from tallyworks.llm.json_schema import find_schema_violations
from tallyworks.llm.tool_calls import TOOL_CALLS_SCHEMA, link_tool_calls
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_executed_plan,
    uses_python_udf,
    with_placeholder_columns,
)
from tests.support import values

WEATHER_SCHEMA = {
    "type": "object",
    "description": "The forecast for a town.",
    "properties": {
        "town": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", "F", None]},
        "hours": {
            "type": "array",
            "items": {"type": ["number", "null"]},
            "maxItems": 2,
        },
        "alerts": {"type": "object", "additionalProperties": {"type": "boolean"}},
    },
    "required": ["town"],
    "additionalProperties": False,
}
TOOLS = {"weather": WEATHER_SCHEMA, "any": {}}
ARGUMENT_CASES = {
    '{"town": "Ulm", "days": 7.0, "unit": null, "hours": [1.5, null], "alerts": {"ice": true}}': [],
    "{}": ["$.town: required"],
    "[1]": ["$: type"],
    '{"town": null}': ["$.town: type"],
    '{"town": 12}': ["$.town: type"],
    '{"town": "u"}': ["$.town: pattern", "$.town: minLength"],
    '{"town": "Ulm", "days": "3"}': ["$.days: type"],
    '{"town": "Ulm", "days": 7.5}': ["$.days: type", "$.days: maximum"],
    '{"town": "Ulm", "days": 1e9}': ["$.days: maximum"],
    '{"town": "Ulm", "days": 0, "unit": "K"}': ["$.days: minimum", "$.unit: enum"],
    '{"town": "Ulm", "hours": [1, "2", true]}': [
        "$.hours: maxItems",
        "$.hours[]: type",
    ],
    '{"town": "Ulm", "alerts": {"ice": 1}}': ["$.alerts.*: type"],
    '{"town": "Ulm", "Town": 1}': ["$: additionalProperties"],
}


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def make_assistant_message(turn, *calls, conv_id=1):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_message(turn, call_id, content="ok", conv_id=1):
    return conv_id, turn, "tool", content, None, call_id


def link_messages(spark, *rows):
    schema = "conv_id long, turn long, role string, text string"
    schema += f", tool_calls {TOOL_CALLS_SCHEMA}, tool_call_id string"
    messages = spark.createDataFrame(rows, schema)
    messages = with_placeholder_columns(
        messages.coalesce(2), "call_id step json first name"
    )
    return link_tool_calls(messages, TOOLS).orderBy("conv_id", "turn", "step", "json")


def test_results_follow_their_calls_in_canonical_json(spark):
    weather_call = make_tool_call(
        "w", "g", name="weather", arguments='{ "unit": "C",\n"town": "K\\u00f6ln" }'
    )
    records = link_messages(
        spark,
        make_tool_message(2, "w", '{"z": {"b": 1.50, "a": null}, "y": []}'),
        (1, 4, "assistant", "Mild.", [], None),
        make_tool_message(3, "g", "Köln"),
        make_assistant_message(1, weather_call, make_tool_call("g")),
        (1, 0, "user", 'Is it "warm"?\n', None, None),
    )
    assert [row.json for row in records.collect()] == [
        r'{"content":"Is it \"warm\"?\n","role":"user"}',
        '{"role":"assistant"}',
        '{"role":"assistant","tool_call":{"arguments":{},"depends_on":[],"id":"g","name":"any"}}',
        '{"content":"Köln","role":"tool","tool_call_id":"g"}',
        '{"role":"assistant","tool_call":{"arguments":{"town":"Köln","unit":"C"},'
        '"depends_on":["g"],"id":"w","name":"weather"}}',
        r'{"content":"{\"y\":[],\"z\":{\"a\":null,\"b\":1.5}}","role":"tool","tool_call_id":"w"}',
        '{"content":"Mild.","role":"assistant"}',
    ]
    assert not any(values(records, "problems"))
    assert "HashJoin" in get_executed_plan(records) and not uses_python_udf(records)


def test_random_dependency_graphs_are_sorted_by_topological_level(spark):
    rng, rows, expected = random.Random(1), [], []
    for conv_id in range(60):
        ids = rng.sample("abcdefghij", rng.randint(1, 10))
        pending = {
            call_id: [dep for dep in ids if rng.random() < 0.13] for call_id in ids
        }
        rows.append(
            make_assistant_message(
                0,
                *(make_tool_call(call_id, *pending[call_id]) for call_id in ids),
                conv_id=conv_id,
            )
        )
        while ready := [
            call_id for call_id, deps in pending.items() if not pending.keys() & deps
        ]:
            expected += [(conv_id, call_id, False) for call_id in ready]
            pending = {
                call_id: deps
                for call_id, deps in pending.items()
                if call_id not in ready
            }
        expected += [(conv_id, call_id, True) for call_id in pending]
    calls = link_messages(spark, *rows).filter("kind = 'call'").collect()
    assert [
        (c.conv_id, c.call_id, "dependency_cycle" in c.problems) for c in calls
    ] == expected


def test_broken_links_are_flagged_without_dropping_records(spark):
    records = link_messages(
        spark,
        make_assistant_message(
            1,
            make_tool_call("fine"),
            make_tool_call("lost"),
            make_tool_call("twice"),
            make_tool_call("ahead", "behind"),
            make_tool_call("again"),
        ),
        make_assistant_message(
            5,
            make_tool_call("behind", "fine"),
            make_tool_call("early", "nowhere"),
            make_tool_call("again"),
        ),
        *(
            make_tool_message(2, call_id)
            for call_id in ("fine", "twice", "twice", "ahead", "early", "again")
        ),
        make_tool_message(6, "behind"),
        make_tool_message(2, "lost", conv_id=2),
    )
    assert records.count() == 18
    assert values(records.filter("size(problems) > 0"), "call_id kind problems") == [
        *[("again", "call", ["duplicate_id"])] * 2,
        ("ahead", "call", ["unmet_dependency"]),
        ("early", "call", ["unmet_dependency"]),
        ("early", "result", ["early_result"]),
        ("lost", "call", ["missing_result"]),
        ("lost", "result", ["orphan_result"]),
        *[("twice", "result", ["duplicate_result"])] * 2,
    ]


def test_arguments_are_validated_against_tool_schema(spark):
    cases = [("weather", *case) for case in ARGUMENT_CASES.items()] + [
        ("weather", '{"town": ', ["malformed_arguments"]),
        ("weather", None, ["malformed_arguments"]),
        ("whether", "{}", ["unknown_tool"]),
        (None, "{}", ["unknown_tool"]),
    ]
    calls = [
        make_tool_call(str(i), name=name, arguments=args)
        for i, (name, args, _) in enumerate(cases)
    ]
    records = link_messages(
        spark,
        make_assistant_message(0, *calls),
        *(make_tool_message(1, call[0]) for call in calls),
    )
    actual = [row.problems for row in records.filter("kind = 'call'").collect()]
    assert actual == [problems for *_, problems in cases]


def test_unsupported_schema_keyword_is_rejected(spark):
    with pytest.raises(ValueError, match="oneOf"):
        find_schema_violations(col("value"), {"properties": {"a": {"oneOf": []}}})


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "long " * 200_000]
    records = link_messages(
        spark, *((1, turn, "user", text, None, None) for turn, text in enumerate(texts))
    )
    assert [json.loads(row.json).get("content") for row in records.collect()] == texts


def test_null_ids_are_not_linked(spark):
    records = link_messages(
        spark,
        (None,) * 6,
        make_assistant_message(None, None, ("a", "any", "{}", [None])),
        make_tool_message(1, "a"),
        make_tool_message(1, None),
    )
    assert [(row.kind, row.problems) for row in records.collect()] == [
        ("message", ["missing_role", "missing_turn"]),
        ("message", ["missing_turn"]),
        (
            "call",
            ["unknown_tool", "malformed_arguments", "missing_result", "missing_turn"],
        ),
        ("call", ["missing_turn"]),
        ("result", []),
        ("result", ["orphan_result"]),
    ]
    assert link_messages(spark).collect() == []


def test_formats_conversations_without_tool_columns(spark):
    turns = spark.sql("SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, 'Hello' AS text")
    assert values(link_tool_calls(turns, {}), "json") == [
        '{"content":"Hello","role":"user"}'
    ]
