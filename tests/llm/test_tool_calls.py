import json

from pyspark.sql import functions as F

from rowguard.llm.json_schema import find_violations
from rowguard.llm.tool_calls import CALLS_TYPE, link_tool_calls, render_conversations
from tests.support.compare import get_executed_plan

# All chat turns and tools in this module are synthetic test data.
MESSAGES_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"
TOOL_ARGUMENTS_SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2},
        "days": {"type": "integer", "minimum": 1, "maximum": 7},
        "unit": {"enum": ["C", 1, None]},
        "note": {"type": ["string", "null"]},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"properties": {"at": {"items": {"type": "number"}}}},
        },
    },
}


def calls(turn, *tool_calls, text=None, conv_id=1):
    """Build an assistant message from tool calls given as `(id, depends_on)` pairs or full tuples."""
    tool_calls = [
        (call[0], "any", "{}", call[1]) if call and len(call) == 2 else call
        for call in tool_calls
    ]
    return conv_id, turn, "assistant", text, tool_calls, None


def result(turn, call_id, conv_id=1):
    return conv_id, turn, "tool", "done", None, call_id


def link(spark, rows, **options):
    tools = [
        ("any", "{}"),
        ("any", "{}"),
        ("weather", json.dumps(TOOL_ARGUMENTS_SCHEMA)),
        (None, None),
    ]
    messages_df = spark.createDataFrame(rows, MESSAGES_SCHEMA).selectExpr(
        "*", "0 rank", "0 link", "0 json", "0 place"
    )
    return link_tool_calls(
        messages_df,
        spark.createDataFrame(tools, "name string, parameters string"),
        **options,
    )


def outline(row):
    message = json.loads(row.json)
    return [call.get("id") for call in message.get("tool_calls", [])] or message.get(
        "tool_call_id"
    ), row.problems


def test_validates_nested_json_schemas(spark):
    expected = {
        '{"city": "Lima", "days": 2.0, "unit": null, "note": null, "stops": [{"at": [1, 2.5]}, 3]}': [],
        '{"city": "L", "days": 1.5, "unit": "1"}': [
            "$.city: minLength",
            "$.days: type",
            "$.unit: enum",
        ],
        '{"days": 9, "other": {}}': [
            "$.city: required",
            "$.other: additionalProperties",
            "$.days: maximum",
        ],
        '{"city": null, "days": "9", "note": true}': [
            "$.city: type",
            "$.days: type",
            "$.note: type",
        ],
        '{"city": "Lima", "stops": [{}, {"at": [1, "2"]}, {}]}': [
            "$.stops: maxItems",
            "$.stops[1].at[1]: type",
        ],
        "[]": ["$: type"],
        "null": ["$: type"],
    }
    violations = find_violations(
        F.parse_json("value"), F.parse_json(F.lit(json.dumps(TOOL_ARGUMENTS_SCHEMA)))
    )
    assert (
        dict(
            spark.createDataFrame(list(expected), "string")
            .select("value", violations)
            .collect()
        )
        == expected
    )


def test_orders_calls_and_results_by_dependency(spark):
    rows = [
        result(0, "c"),
        calls(
            1,
            ("d", ["b", "c"]),
            ("c", ["a"]),
            ("b", []),
            ("a", None),
            text="Let me see.",
        ),
        (1, 2, "user", "Well?", None, None),
        *(result(turn, call_id) for turn, call_id in enumerate("dab", 3)),
        calls(0, ("a", []), conv_id=2),
    ]
    linked_rows = link(spark, rows).orderBy("conv_id", "position").collect()
    expected_order = [["b", "a"], "b", "a", ["c"], "c", ["d"], "d", None]
    assert list(map(outline, linked_rows)) == [
        *((step, []) for step in expected_order),
        (["a"], ["missing_result"]),
    ]
    assert [row.position for row in linked_rows] == [*range(8), 0]
    assert ["Let me see." in row.json for row in linked_rows] == [True] + 8 * [False]


def test_reports_all_validation_errors_without_dropping_messages(spark):
    rows = [
        calls(0, ("a", ["b"]), ("b", ["a"]), ("c", ["z", None])),
        calls(1, ("d", ["e"])),
        calls(2, ("e", "weather", '{"city": 1}', []), ("c", "absent", "{", [])),
        calls(3, None),
        *(result(turn, call_id) for turn, call_id in enumerate("abcdeex", 4)),
    ]
    assert list(map(outline, link(spark, rows).orderBy("position").collect())) == [
        (["c"], ["unknown_dependency"]),
        ("c", []),
        (["a", "b"], ["cyclic_dependency", "cyclic_dependency"]),
        ("a", []),
        ("b", []),
        (["d"], ["later_dependency"]),
        ("d", []),
        (
            ["e", "c"],
            ["$.city: type", "duplicate_id", "unknown_tool", "malformed_arguments"],
        ),
        ("e", []),
        ("e", ["duplicate_result"]),
        (
            [None],
            ["missing_id", "missing_result", "unknown_tool", "malformed_arguments"],
        ),
        ("x", ["orphan_result"]),
    ]


def test_json_is_canonical(spark):
    arguments = '{ "b": [1.50, {"y": null, "x": "\\u00e9"}],\n"a": true }'
    linked_df = link(spark, [calls(0, ("k", "any", arguments, [])), result(1, "k")])
    (conversation,) = render_conversations(linked_df).collect()
    assert conversation.json == (
        '[{"role":"assistant","tool_calls":[{"arguments":{"a":true,"b":[1.5,{"x":"é","y":null}]},"id":"k",'
        '"name":"any"}]},{"content":"done","role":"tool","tool_call_id":"k"}]'
    )


def test_handles_nulls_duplicates_and_long_conversations(spark):
    rows = [(None,) * 6] * 2 + [
        calls(0, ("a", []), conv_id=None),
        result(0, "a", conv_id=None),
    ]
    rows += [
        (1, turn // 2, "user", "x" * 100_000 if turn == 7 else "", [], None)
        for turn in range(25)
    ]
    parts = (
        render_conversations(link(spark, rows, messages_per_part=10))
        .orderBy("conv_id", "part")
        .collect()
    )
    summary = [
        (part.conv_id, part.part, len(json.loads(part.json)), part.problems)
        for part in parts
    ]
    assert summary == [(None, 0, 4, []), (1, 0, 10, []), (1, 1, 10, []), (1, 2, 5, [])]


def test_assigns_message_text_to_correct_part_and_position(spark):
    rows = [
        calls(0, ("b", ["a"]), ("a", []), text="first"),
        *[(1, 1, "user", "again", None, None)] * 7,
    ]
    rows += [(1, 2, "tool", "of b", None, "b"), (1, 3, "tool", "of a", None, "a")]
    rows += [
        (conv_id, turn, "user", str(turn), None, None)
        for conv_id, n in ((2, 3), (None, 4))
        for turn in range(n)
    ]
    expected_texts = {
        None: "0123",
        1: ["first", "of a", None, "of b", *["again"] * 7],
        2: "012",
    }
    linked_rows = (
        link(spark, rows, messages_per_part=3).orderBy("conv_id", "position").collect()
    )
    assert [(*row[:3], json.loads(row.json).get("content")) for row in linked_rows] == [
        (conv_id, position // 3, position, text)
        for conv_id, texts in expected_texts.items()
        for position, text in enumerate(texts)
    ]


def test_message_text_is_shuffled_once(spark):
    rendered_df = render_conversations(
        link(spark, [calls(0, ("a", [])), result(1, "a")])
    )
    assert get_executed_plan(rendered_df).count("Exchange hashpartitioning") == 1


def test_empty_table(spark):
    assert render_conversations(link(spark, [])).collect() == []
