"""Rules of the embedded-JSON search, case by case (no Spark needed)."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest

from hearth.functions.jsonsearch import (PAGES_AT_ONCE, _in_parts, _search, compact_json,
                                         find_first, format_path, search_text)

K = '"listResults"'

CASES = [
    ("root", f"{{{K}:[1,2]}}", [1, 2], "ok"),
    ("root_array", f"[0,{{{K}:[1]}},{{{K}:[2]}}]", [1], "ok"),
    ("own_key_first", f'{{"a":{{{K}:[1]}},{K}:[2]}}', [2], "ok"),
    ("document_order", f'{{"z":{{{K}:[1]}},"a":{{{K}:[2]}}}}', [1], "ok"),
    ("depth_first", f'{{"a":{{"b":{{{K}:[1]}}}},"c":{{{K}:[2]}}}}', [1], "ok"),
    ("empty_then_sibling", f'{{"a":{{{K}:[]}},"b":{{{K}:[2]}}}}', [2], "ok"),
    ("empty_hides_child", f'{{{K}:[],"a":{{{K}:[1]}}}}', [], "no_results"),
    ("mixed_items", f'{{{K}:[null,"s",{{"z":1,"a":null}}]}}', [None, "s", {"z": 1, "a": None}],
     "ok"),
    ("duplicate_items", f"{{{K}:[1,1]}}", [1, 1], "ok"),
    ("duplicate_key", f"{{{K}:[1],{K}:[2]}}", [2], "ok"),
    ("nan_elsewhere", f'{{"a":NaN,{K}:[1]}}', [1], "ok"),
    ("inside_string", '{"a":"{\\"listResults\\":[1]}"}', [], "no_results"),
    ("wrong_case", '{"listresults":[1]}', [], "no_results"),
    ("number_stops_search", f'{{"a":{{{K}:7}},"b":{{{K}:[1]}}}}', [], "not_array"),
    ("object_result", f'{{{K}:{{"a":1}}}}', [], "not_array"),
    ("falsy_values_skip", f'{{"a":{{{K}:0}},"b":{{{K}:""}},"c":{{{K}:false}},"d":{{{K}:[3]}}}}',
     [3], "ok"),
    ("truncated", f"{{{K}:[1", [], "bad_json"),
    ("trailing_text", f"{{{K}:[1]}} x", [], "bad_json"),
    ("single_quotes", "{'listResults':[1]}", [], "bad_json"),
    ("comment", f"{{{K}:[1]}} // c", [], "bad_json"),
    ("whitespace_around", f"  \n{{{K}:[1]}}\t ", [1], "ok"),
    ("missing", None, [], "no_json"),
]


@pytest.mark.parametrize("case_id,text,items,reason", CASES, ids=[c[0] for c in CASES])
def test_search_rules(case_id, text, items, reason):
    got_reason, got_items, _ = search_text(text)
    assert got_reason == reason
    assert [json.loads(i) for i in got_items] == items


def test_mixed_items_text():
    _, items, _ = search_text(f'{{{K}:[null,"s",{{"z":1,"a":null}}]}}')
    assert items == ["null", '"s"', '{"z":1,"a":null}']


def test_lone_surrogate_stays_escaped():
    # A made-up payload holding an unpaired surrogate escape.
    _, items, _ = search_text(f'{{{K}:["\\ud800"]}}')
    assert items == ['"\\ud800"']
    items[0].encode("utf-8")


def test_non_ascii_kept_as_text():
    _, items, _ = search_text(f'{{{K}:["\\u00c9glise"]}}')
    assert items == ['"Église"']


def test_paths():
    doc = json.loads('{"props":{"pageProps":{"blocks":[{"x":1},{"data":{"listResults":[1]}}]}}}')
    value, path = find_first(doc)
    assert value == [1]
    assert format_path(path) == "props.pageProps.blocks[1].data.listResults"
    assert format_path(find_first(json.loads('[0,{"listResults":[1]}]'))[1]) == "[1].listResults"


def test_deep_document_does_not_overflow():
    deep = "[" * 5000 + "]" * 5000
    value, _ = find_first([[[[]]]])
    assert value is None
    # Parsing may reject extreme nesting, but the search itself is iterative.
    nested = {"a": None}
    node = nested
    for _ in range(20000):
        node["a"] = {"a": None}
        node = node["a"]
    node["listResults"] = [1]
    assert find_first(nested)[0] == [1]
    assert search_text(deep)[0] in ("no_results", "bad_json")


def test_compact_json_keeps_key_order():
    assert compact_json({"z": 1, "a": [1, {"b": None}]}) == '{"z":1,"a":[1,{"b":null}]}'


def test_a_large_batch_is_searched_in_small_parts():
    texts = [None if i % 7 == 0 else f"{{{K}:[{i}]}}" for i in range(3 * PAGES_AT_ONCE + 5)]
    parts = list(_in_parts(iter([pa.array(texts)]), lambda part: _search(part, "listResults")))
    assert [len(p) for p in parts] == [PAGES_AT_ONCE] * 3 + [5]
    assert [r["items"] for p in parts for r in p.to_pylist()] == [
        [] if i % 7 == 0 else [str(i)] for i in range(len(texts))]
