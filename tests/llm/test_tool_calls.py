"""All conversations, tools and results here are synthetic test data."""

import json

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_df
from weektally.llm.json_schema import matches_schema
from weektally.llm.tool_calls import link_tool_calls, transcripts

SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    "call_id string, tool string, arguments string, depends_on array<string>"
)
TOOLS = {
    "any": {"type": "object"},
    "add": {"required": ["a"], "properties": {"a": {"maximum": 9}}},
}


def message_row(turn, role, text, conv_id=1):
    return (conv_id, turn, role, text, None, None, None, None)


def tool_call_row(turn, call_id, *depends_on, tool="any", arguments="{}", conv_id=1):
    return (
        conv_id,
        turn,
        "tool_call",
        None,
        call_id,
        tool,
        arguments,
        list(depends_on) or None,
    )


def result(turn, call_id, text="ok", conv_id=1):
    return (conv_id, turn, "tool", text, call_id, None, None, None)


def collect_linked_messages(spark, rows) -> list:
    messages_df = link_tool_calls(create_df(spark, rows, SCHEMA), TOOLS)
    return messages_df.orderBy("conv_id", "position").collect()


def test_orders_calls_after_dependencies_and_results_after_calls(spark, many_tasks):
    calls = [
        tool_call_row(1, "a", "b", "d"),
        tool_call_row(1, "b", "c"),
        tool_call_row(1, "c", "d"),
        tool_call_row(1, "d"),
    ]
    calls += [tool_call_row(1, "e"), tool_call_row(4, "0", "a")]
    rows = [
        message_row(0, "user", "?"),
        message_row(1, "assistant", "Wait."),
        message_row(3, "assistant", "So."),
    ]
    rows += (
        calls
        + [result(9, call_id) for call_id in "0abcde"]
        + [tool_call_row(1, "a", conv_id=2)]
    )
    *first_conv_rows, second_conv_row = collect_linked_messages(spark, rows)
    assert "".join(row.call_id or "-" for row in first_conv_rows) == "--ddeeccbbaa-00"
    assert [row.position for row in first_conv_rows] == list(range(1, 16))
    assert not any(row.faults for row in first_conv_rows)
    assert (second_conv_row.position, second_conv_row.faults) == (
        1,
        ["unanswered_call"],
    )


def test_reports_every_fault_without_dropping_messages(spark):
    cases = [
        ([tool_call_row(0, None)], ["missing_id", "unanswered_call"]),
        ([result(0, None)], ["missing_id", "orphan_result"]),
        (
            [tool_call_row(0, "a"), tool_call_row(1, "a"), result(2, "a")],
            ["duplicate_id"],
        ),
        ([tool_call_row(0, "a", tool=None), result(1, "a")], ["unknown_tool"]),
        ([tool_call_row(0, "a", tool="other"), result(1, "a")], ["unknown_tool"]),
        (
            [tool_call_row(0, "a", arguments='{"a":'), result(1, "a")],
            ["malformed_arguments"],
        ),
        (
            [tool_call_row(0, "a", arguments=None), result(1, "a")],
            ["malformed_arguments"],
        ),
        (
            [tool_call_row(0, "a", tool="add", arguments='{"a":10}'), result(1, "a")],
            ["invalid_arguments"],
        ),
        ([tool_call_row(0, "a", "x", None), result(1, "a")], ["unknown_dependency"]),
        (
            [tool_call_row(0, "a", "b"), tool_call_row(1, "b")],
            ["unanswered_call", "unknown_dependency"],
        ),
        ([tool_call_row(0, "a", "a"), result(1, "a")], ["cyclic_dependency"]),
        ([result(0, "a"), tool_call_row(1, "a")], ["early_result"]),
        (
            [tool_call_row(0, "a"), result(1, "a"), result(1, "a", "again")],
            ["repeated_result"],
        ),
    ]
    rows = [
        (conv_id, *row[1:])
        for conv_id, (case_rows, _) in enumerate(cases)
        for row in case_rows
    ]
    actual_df = transcripts(
        link_tool_calls(create_df(spark, rows, SCHEMA), TOOLS)
    ).orderBy("conv_id")
    expected = [(len(case_rows), faults) for case_rows, faults in cases]
    assert [(row.n_messages, row.faults) for row in actual_df.collect()] == expected


def test_cyclic_calls_and_their_dependents_sort_last_in_turn(spark):
    rows = [
        tool_call_row(0, "a", "b"),
        tool_call_row(0, "b", "a"),
        tool_call_row(0, "c", "b"),
    ]
    rows += [tool_call_row(0, "y", "z"), tool_call_row(0, "z")]
    actual = [
        (row.call_id, "cyclic_dependency" in row.faults)
        for row in collect_linked_messages(spark, rows)
    ]
    assert actual == [("z", False), ("y", False), ("a", True), ("b", True), ("c", True)]


def test_json_is_canonical_and_preserves_text(spark):
    text = 'Zoë said "hi"\n\\ ' * 50_000
    arguments = ' { "z": [ {"b": 1.50, "a": null} ], "a": "\\u00e9" } '
    rows = [
        message_row(0, "user", text),
        tool_call_row(1, "a", arguments=arguments),
        result(2, "a", ""),
    ]
    rows.append(tool_call_row(3, "b", arguments="{oops"))
    (transcript,) = transcripts(
        link_tool_calls(create_df(spark, rows, SCHEMA), TOOLS)
    ).collect()
    messages = [
        {"role": "user", "content": text},
        {
            "role": "tool_call",
            "call_id": "a",
            "tool": "any",
            "arguments": json.loads(arguments),
        },
        {"role": "tool", "call_id": "a", "tool": "any", "content": ""},
        {"role": "tool_call", "call_id": "b", "tool": "any", "arguments": "{oops"},
    ]
    options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert transcript.json == json.dumps({"messages": messages}, **options)


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        message_row(1, "user", "b"),
        message_row(1, "user", "a"),
        message_row(1, "user", "a"),
    ]
    rows += [
        message_row(None, None, None),
        result(None, "k", conv_id=None),
        tool_call_row(None, "k", conv_id=None),
    ]
    schema = f"{SCHEMA}, key string, position string, json string"
    messages_df = link_tool_calls(
        create_df(spark, [(*row, *"kpj") for row in rows], schema), TOOLS
    )
    actual_df = messages_df.orderBy("conv_id", "position").select(
        "conv_id", "position", "faults", "json"
    )
    assert actual_df.collect() == [
        (None, 1, [], '{"arguments":{},"call_id":"k","role":"tool_call","tool":"any"}'),
        (None, 2, [], '{"call_id":"k","content":"ok","role":"tool","tool":"any"}'),
        (1, 1, [], "{}"),
        (1, 2, [], '{"content":"a","role":"user"}'),
        (1, 3, [], '{"content":"b","role":"user"}'),
    ]


def test_splits_long_conversation_without_tool_columns_into_parts(spark):
    input_df = create_df(
        spark, [message_row(turn, "user", str(turn)) for turn in range(25)], SCHEMA
    )
    messages_df = link_tool_calls(
        input_df.select("conv_id", "turn", "role", "text"), {}
    )
    parts = [
        json.loads(row.json)
        for row in transcripts(messages_df, 10).orderBy("part").collect()
    ]
    contents = [
        [int(message["content"]) for message in part["messages"]] for part in parts
    ]
    assert contents == [[*range(10)], [*range(10, 20)], [*range(20, 25)]]


def test_empty_input_returns_no_rows(spark):
    assert (
        transcripts(link_tool_calls(create_df(spark, [], SCHEMA), TOOLS)).collect()
        == []
    )


@pytest.mark.parametrize(
    "schema, valid, invalid",
    [
        (
            {"type": "integer", "minimum": 1},
            ["1", "2.0"],
            ["0", "1.5", '"1"', "true", "null"],
        ),
        ({"type": ["boolean", "null"]}, ["false", "null"], ['"null"', "0"]),
        (
            {"enum": ["a", 1, {"y": 1, "x": 2}]},
            ['"a"', "1", '{"x":2,"y":1}'],
            ['"1"', "null"],
        ),
        ({"minLength": 2, "maxLength": 3}, ['"ab"', "7"], ['"a"', '"abcd"']),
        ({"pattern": "^a"}, ['"ab"'], ['"ba"']),
        (
            {"items": {"type": "string"}, "maxItems": 1},
            ["[]", '["a"]'],
            ["[null]", '["a","b"]'],
        ),
        (
            {"anyOf": [{"const": 1}, {"minItems": 1, "type": "array"}]},
            ["1", "[0]"],
            ["2", "[]"],
        ),
        (
            {"properties": {"a.b": {"required": ["c"]}}, "additionalProperties": False},
            ["{}", '{"a.b":{"c":null}}'],
            ['{"a.b":{"C":1}}', '{"d":1}'],
        ),
    ],
)
def test_schema_keywords(spark, schema, valid, invalid):
    values_df = create_df(spark, list(enumerate(valid + invalid)), parts=1)
    actual = dict(
        values_df.select("text", matches_schema(F.parse_json("text"), schema)).collect()
    )
    assert actual == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_unknown_schema_keyword_raises(spark):
    with pytest.raises(ValueError, match="multipleOf"):
        matches_schema(F.col("value"), {"multipleOf": 2})
