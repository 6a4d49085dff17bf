"""Tool calls against a plain loop over the turns.  All chat turns written out here are made up for the tests."""

import json
import os

import pytest

from contrail.llm import tool_calls
from contrail.llm.json_arguments import canonical, parse
from contrail.sources.tables import read_table

TURNS = ("turn_id long, conv_id long, role string, text string, "
         "tool_calls array<struct<id:string,name:string,arguments:string>>, tool_call_id string, step string")
TOOLS = "tool_name string, parameters array<struct<name:string,type:string,required:boolean>>"


def expected(turns, tools):
    known = {t.tool_name: t.parameters for t in tools}
    fits = {"string": lambda v: isinstance(v, str), "boolean": lambda v: isinstance(v, bool), "array": lambda v: isinstance(v, list),
            "object": lambda v: isinstance(v, dict), "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
            "integer": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool) and v == int(v)}

    def no_constant(_):
        raise ValueError

    def problem(call):
        if call.name not in known:
            return "unknown_tool"
        try:
            values = json.loads(call.arguments or "", parse_constant=no_constant)
        except ValueError:
            return "bad_json"
        kinds = {p.name: p.type for p in known[call.name]}
        if not isinstance(values, dict):
            return "bad_json"
        if any(p.required and p.name not in values for p in known[call.name]):
            return "missing_argument"
        if set(values) - set(kinds):
            return "unknown_argument"
        return None if all(fits[kinds[k]](v) for k, v in values.items()) else "wrong_type"

    rows, last, lone = {}, {}, []
    for t in sorted(turns, key=lambda t: t.turn_id):
        for no, call in enumerate(t.tool_calls or [] if t.role == "assistant" else [], 1):
            rows[t.turn_id, no] = [t.turn_id, no, t.conv_id, call.id, call.name, 0, None, problem(call)]
            if call.id is not None:
                last[t.conv_id, call.id] = rows[t.turn_id, no]
        if t.role == "tool":
            call = last.get((t.conv_id, t.tool_call_id))
            if call:
                call[5:7] = call[5] + 1, call[6] or t.turn_id
            else:
                lone.append([t.turn_id, None, t.conv_id, t.tool_call_id, None, 0, None, "no_call"])
    return sorted(map(tuple, [*rows.values(), *lone]), key=str)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_match_a_plain_loop(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    got = tool_calls.run_tool_call_linking(spark, base).collect()
    assert sorted(map(tuple, got), key=str) == expected(*(read_table(spark, base, t).collect() for t in ("chat_turns", "chat_tools")))


def test_calls_come_after_those_whose_results_they_use(spark):
    tools = spark.createDataFrame([("find", []), ("book", [("ref", "string", True)])], TOOLS)
    turns = [(1, 1, "assistant", None, [("a", "find", "{}"), ("b", "find", "{}")], None), (2, 1, "tool", '{"ref": "FLIGHT-1"}', None, "b"),
             (3, 1, "assistant", None, [("a", "book", '{"ref": "FLIGHT-1"}')], None), (4, 1, "tool", '{"ref": "BOOKING-7"}', None, "a"),
             (5, 1, "assistant", None, [(None, "book", '{"ref": "BOOKING-7"}'), ("d", "book", '{"ref": "unheard of"}')], None),
             (6, 2, "assistant", None, [("a", "book", '{"ref": "FLIGHT-1"}')], None), (7, 1, "tool", "lost", None, None)]
    rows = tool_calls.link_tool_calls(spark.createDataFrame([(*t, "x") for t in turns], TURNS), tools).collect()
    assert {(r.turn_id, r.call_no): r.step for r in rows} == {
        (1, 1): 0, (1, 2): 0, (3, 1): 1, (5, 1): 2, (5, 2): 0, (6, 1): 0, (7, None): None}


def test_unusual_arguments(spark):
    tools = spark.createDataFrame([("f", [("x", "array", False), ("n", "integer", False), ("s", "string", False)])], TOOLS)
    deep, long = "[" * 200_000 + "]" * 200_000, "9" * 5000
    texts = [f'{{"x": {deep}}}', f'{{"n": {long}}}', '{"n": 1.50e1}', '{"n": 1.5}', '{"n": 1e-999999999999999999999}', r'{"s": "\ud83d"}',
             '{"n": NaN}', '{"s": null}', '{"x": [1}', None, "[]", '{"n": true}', "{'n': 1}", '{"n": 01}', f'{{"x": {deep}']
    turns = spark.createDataFrame([(i, 1, "assistant", None, [(None, "f", t)], None, "x") for i, t in enumerate(texts)], TURNS)
    rows = {r.turn_id: r for r in tool_calls.link_tool_calls(turns, tools).collect()}
    assert [rows[i].problem for i in range(len(texts))] == [
        None, None, None, "wrong_type", "wrong_type", None, "bad_json", "wrong_type", "bad_json", "bad_json", "bad_json", "wrong_type",
        "bad_json", "bad_json", "bad_json"]
    assert rows[0].arguments == f'{{"x":{deep}}}' and rows[2].arguments == '{"n":15}' and rows[5].arguments == r'{"s":"\ud83d"}'
    assert tool_calls.link_tool_calls(turns.limit(0), tools.limit(0)).isEmpty()


def test_canonical_json():
    text = '{"b": [1.0, -0, 1e3, 0.10, {"é": null}], "a": {"y": true, "x": "\\n"}, "c": {}}'
    assert canonical(parse(text)) == r'{"a":{"x":"\n","y":true},"b":[1,0,1000,1e-1,{"\u00e9":null}],"c":{}}'
