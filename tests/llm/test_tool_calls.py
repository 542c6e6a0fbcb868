"""All chat turns, tools and tool calls in this module are synthetic test data."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from searchlake.llm.json_schemas import find_violations
from searchlake.llm.tables import SCHEMAS
from searchlake.llm.tool_calls import CALLS_TYPE, link_tool_calls, build_transcripts
from searchlake.workspace import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    ADVERSARIAL_SPARK_CONFIG,
    get_physical_plan,
    collect_rows,
    settings,
)

TOOLS = {
    "add": {
        "type": "object",
        "required": ["a"],
        "properties": {"a": {"type": "integer"}},
    }
}
SCHEMA = {
    "type": "object",
    "required": ["name"],
    "additionalProperties": False,
    "properties": {
        "name": {"type": "string", "minLength": 2, "pattern": "^[a-z]"},
        "count": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
        "mode": {"enum": ["fast", 3, None]},
        "tags": {
            "type": "array",
            "maxItems": 2,
            "items": {"type": "object", "required": ["k"]},
        },
    },
}
ARGUMENTS = {
    '{"name": "ab", "count": 2.0, "mode": 3, "tags": [{"k": null}]}': [],
    '{"name": "ab", "count": null, "mode": null}': [],
    '{"name": null}': ["type:$.name"],
    '{"count": "3"}': ["required:$.name", "type:$.count"],
    '{"name": "A", "count": 10.5}': [
        "pattern:$.name",
        "minLength:$.name",
        "type:$.count",
        "maximum:$.count",
    ],
    '{"name": "ab", "mode": "3", "extra": 1}': ["enum:$.mode", "not_allowed:$.*"],
    '{"name": "ab", "count": true}': ["type:$.count"],
    '{"name": "ab", "tags": [{}, 1, {"k": 1}]}': [
        "maxItems:$.tags",
        "required:$.tags[].k",
        "type:$.tags[]",
    ],
    "[1]": ["type:$"],
}


def make_tool_call(call_id, *depends_on, name="add", arguments='{"a": 1}'):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(depends_on),
    }


def make_assistant_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", "on it", list(calls), None


def answers(conv_id, turn, call_id):
    return conv_id, turn, "tool", f"result of {call_id}", None, call_id


def run_link_tool_calls(spark, rows):
    schema = f"{SCHEMAS['conversations']}, tool_calls {CALLS_TYPE}, tool_call_id string"
    return link_tool_calls(
        with_conflicting_columns(create_local_df(spark, rows, schema)), TOOLS
    )


def test_schema_violations(spark):
    df = create_local_df(spark, [(text,) for text in ARGUMENTS], "text string")
    assert (
        dict(
            collect_rows(
                df.select("text", find_violations(F.parse_json("text"), SCHEMA))
            )
        )
        == ARGUMENTS
    )
    with pytest.raises(ValueError, match="oneOf"):
        find_violations(F.parse_json("text"), {"oneOf": []})


def test_calls_are_topologically_sorted_and_followed_by_results(spark):
    rng, rows, graphs = random.Random(0), [], {}
    for conv_id in range(30):
        call_ids = [f"c{i}" for i in range(rng.randint(1, 9))]
        graphs[conv_id] = {
            call_id: rng.sample(call_ids[:i], rng.randint(0, min(i, 3)))
            for i, call_id in enumerate(call_ids)
        }
        rng.shuffle(call_ids)
        rows.append(
            make_assistant_turn(
                conv_id,
                0,
                *[
                    make_tool_call(call_id, *graphs[conv_id][call_id])
                    for call_id in call_ids
                ],
            )
        )
        rows += [
            answers(conv_id, turn, call_id) for turn, call_id in enumerate(call_ids, 1)
        ]
    events_df = run_link_tool_calls(spark, rows)
    assert "ShuffledHashJoin" in get_physical_plan(
        events_df
    ) and "Python" not in get_physical_plan(events_df)
    transcripts = build_transcripts(events_df).collect()
    assert len(transcripts) == len(graphs)
    for transcript in transcripts:
        _, *steps = json.loads(transcript.json)
        order = [step["id"] for step in steps[::2]]
        assert transcript.valid and sorted(order) == sorted(graphs[transcript.conv_id])
        assert [step["content"] for step in steps[1::2]] == [
            f"result of {call_id}" for call_id in order
        ]
        assert all(
            set(graphs[transcript.conv_id][call_id]) <= set(order[:i])
            for i, call_id in enumerate(order)
        )


def test_json_is_canonical(spark):
    json_variants = [
        '{ "z": {"y": [1.50, "\\u00e9\\n"], "b": null}, "a": 1 }',
        '{"a":1,"z":{"b":null,"y":[1.5,"é\\n"]}}',
    ]
    rows = [
        make_assistant_turn(conv_id, 0, make_tool_call("x", arguments=text))
        for conv_id, text in enumerate(json_variants)
    ]
    first, second = (
        transcript.json
        for transcript in build_transcripts(run_link_tool_calls(spark, rows)).collect()
    )
    assert (
        first
        == second
        == json.dumps(
            json.loads(first), sort_keys=True, separators=",:", ensure_ascii=False
        )
    )
    assert json.loads(first)[1]["arguments"] == json.loads(json_variants[0])


def test_reports_each_validation_error_without_dropping_rows(spark):
    rows_by_error = {
        "unknown_tool": [
            make_assistant_turn(0, 0, make_tool_call("x", name=None)),
            answers(0, 1, "x"),
        ],
        "malformed_arguments": [
            make_assistant_turn(1, 0, make_tool_call("x", arguments='{"a":')),
            answers(1, 1, "x"),
        ],
        "type:$.a": [
            make_assistant_turn(2, 0, make_tool_call("x", arguments='{"a": "1"}')),
            answers(2, 1, "x"),
        ],
        "unanswered": [
            make_assistant_turn(3, 0, make_tool_call("x"), None, make_tool_call(None))
        ],
        "duplicate_id": [
            make_assistant_turn(4, 0, make_tool_call("x")),
            make_assistant_turn(4, 2, make_tool_call("x")),
            answers(4, 3, "x"),
        ],
        "cyclic_dependency": [
            make_assistant_turn(
                5, 0, make_tool_call("x", "y"), make_tool_call("y", "x")
            ),
            answers(5, 1, "x"),
            answers(5, 2, "y"),
        ],
        "unmet_dependency": [
            make_assistant_turn(6, 0, make_tool_call("x", "y")),
            answers(6, 1, "x"),
            make_assistant_turn(6, 2, make_tool_call("y")),
            answers(6, 3, "y"),
        ],
        "orphan_result": [answers(7, 0, "x"), answers(7, 1, None)],
        "repeated_result": [
            make_assistant_turn(8, 0, make_tool_call("x")),
            answers(8, 1, "x"),
            answers(8, 1, "x"),
        ],
        "early_result": [
            answers(9, 0, "x"),
            make_assistant_turn(9, 1, make_tool_call("x")),
        ],
    }
    valid_rows = [
        make_assistant_turn(None, 0, make_tool_call("x")),
        answers(None, 1, "x"),
        make_assistant_turn(None, 2, make_tool_call("y", "x")),
        answers(None, 3, "y"),
    ]
    rows = [*sum(rows_by_error.values(), []), *valid_rows]
    transcripts = build_transcripts(run_link_tool_calls(spark, rows)).collect()
    assert {row.conv_id: row.problems for row in transcripts} == {None: []} | dict(
        enumerate([error] for error in rows_by_error)
    )
    n_calls = sum(call is not None for row in rows for call in row[4] or [])
    assert sum(len(json.loads(row.json)) for row in transcripts) == len(rows) + n_calls


def test_splits_conversations_with_duplicates_and_nulls_into_parts(spark):
    long_text = "word " * 100_000
    rows = [
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 2, None, long_text),
        (1, None, "user", None),
    ]
    events_df = link_tool_calls(
        create_local_df(spark, rows, SCHEMAS["conversations"]), {}
    )
    parts = {
        row.part: [step["content"] for step in json.loads(row.json)]
        for row in build_transcripts(events_df, 2).collect()
    }
    assert parts == {0: ["a", "a", "b"], 1: [long_text], None: [None]}


def test_oversized_turns_are_split_across_sheets_in_order(spark):
    rows = [
        (None, turn, "user", f"{turn} says {i}")
        for turn in range(3)
        for i in range(400)
    ]
    rows += [
        *[(None, 1, "user", "1 says it again")] * 1500,
        *[(7, None, "user", "no turn")] * 700,
        (8, 0, "user", "hi"),
    ]
    events_df = link_tool_calls(
        create_local_df(spark, rows, SCHEMAS["conversations"]), {}
    )
    sheets = (
        build_transcripts(events_df, events_per_sheet=100).orderBy("sheet").collect()
    )
    assert all(len(json.loads(sheet.json)) == sheet.n_events < 200 for sheet in sheets)
    messages = [
        (sheet.conv_id, step["content"])
        for sheet in sheets
        for step in json.loads(sheet.json)
    ]
    assert Counter(messages) == Counter((row[0], row[3]) for row in rows)
    turns = [text.split()[0] for conv_id, text in messages if conv_id is None]
    assert turns == sorted(turns)
    assert [sheet.sheet for sheet in sheets if sheet.conv_id == 8] == [0]


def test_skewed_tool_results_are_joined_across_partitions(spark):
    rows = [
        make_assistant_turn(1, 0, make_tool_call("x")),
        *[answers(1, turn, "x") for turn in range(1, 4001)],
    ]
    with settings(spark, ADVERSARIAL_SPARK_CONFIG):
        results_df = run_link_tool_calls(spark, rows).filter("kind = 'tool_result'")
        actual = collect_rows(results_df.select(F.spark_partition_id(), "turn", "step"))
    assert Counter(row[1:] for row in actual) == {(0, 2): 4000}
    assert max(Counter(row[0] for row in actual).values()) < 2000


def test_empty_input(spark):
    assert not build_transcripts(run_link_tool_calls(spark, [])).collect()
