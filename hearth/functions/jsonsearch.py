"""Parse embedded JSON and search it for the listing results.

The search rules are order sensitive in ways no built-in JSON function
follows (document key order, first truthy hit, falsy values hiding the rest of
their object), so this is the one piece of per-row Python in extraction. It
runs as an Arrow UDF, a few pages at a time; everything around it stays in the JVM.

Rules, for key ``K`` (case-sensitive):

* an object holding ``K`` returns its value at once, before its children;
* otherwise object values in document order, then array items in index
  order, are searched and the first truthy result wins;
* falsy values (``[]``, ``{}``, ``""``, ``0``, ``false``, ``null``) are not a
  hit, so an object whose ``K`` is falsy hides its other children while its
  siblings are still searched;
* strings are leaves: JSON inside a string is never parsed.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql import types as T

# Ship this module's code with each task, so executors need no installed copy
# of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESULTS_KEY = "listResults"

# Pages whose texts and results are held as Python objects at once: bounds a worker's
# memory whatever the session's batch size.
PAGES_AT_ONCE = 64

# Reasons, in the order the checks apply.
NO_JSON = "no_json"        # no embedded text
BAD_JSON = "bad_json"      # text is not exactly one JSON value
NO_RESULTS = "no_results"  # the search found nothing truthy
NOT_ARRAY = "not_array"    # the search found a truthy non-array
OK = "ok"                  # the search found a non-empty array

SEARCH_RESULT = T.StructType([
    T.StructField("reason", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("path", T.StringType()),
])


def parse_document(text: str | None) -> tuple[str, Any]:
    """``(status, document)`` with status ``no_json``, ``bad_json`` or ``ok``.

    The grammar is standard JSON plus ``NaN``/``Infinity``/``-Infinity``,
    repeated keys (the last value wins) and escaped lone surrogates.
    """
    if text is None:
        return NO_JSON, None
    sys.set_int_max_str_digits(0)
    try:
        return OK, json.loads(text)
    except RecursionError:
        return _parse_deep(text)
    except ValueError:
        return BAD_JSON, None


def _parse_deep(text: str) -> tuple[str, Any]:
    """``parse_document`` for nesting beyond the built-in parser's depth: the same
    grammar, with open containers on a list of its own."""
    decoder = json.JSONDecoder()
    space = re.compile(r"[ \t\n\r]*")
    root: list[Any] = []
    open_: list[tuple[Any, Any]] = [(root, None)]
    at = space.match(text).end()
    try:
        while True:
            holder, key = open_[-1]
            char = text[at]
            if char in "[{":
                value: Any = [] if char == "[" else {}
                end = space.match(text, at + 1).end()
                closed = text[end] == ("]" if char == "[" else "}")
                at = end + closed
            else:
                value, at = decoder.raw_decode(text, at)
                closed = True
            if isinstance(holder, dict):
                holder[key] = value
            else:
                holder.append(value)
            if not closed:
                open_.append((value, None))
            at = space.match(text, at).end()
            while closed:
                holder = open_[-1][0]
                if holder is root:
                    return (OK, root[0]) if at == len(text) else (BAD_JSON, None)
                if text[at] == ",":
                    at, closed = space.match(text, at + 1).end(), False
                elif text[at] == ("]" if isinstance(holder, list) else "}"):
                    open_.pop()
                    at = space.match(text, at + 1).end()
                else:
                    return BAD_JSON, None
            holder = open_[-1][0]
            if isinstance(holder, dict):
                name, at = decoder.raw_decode(text, at)
                at = space.match(text, at).end()
                if not isinstance(name, str) or text[at] != ":":
                    return BAD_JSON, None
                open_[-1] = (holder, name)
                at = space.match(text, at + 1).end()
    except (ValueError, IndexError):
        return BAD_JSON, None


def _children(node: Any) -> Iterator[tuple[Any, Any]]:
    if isinstance(node, dict):
        return iter(node.items())
    if isinstance(node, list):
        return iter(enumerate(node))
    return iter(())


def find_first(document: Any, key: str = RESULTS_KEY) -> tuple[Any, tuple | None]:
    """First truthy value of ``key`` by the rules above, with its path.

    Iterative, so deep documents cannot overflow the stack. A root object
    holding the key returns that value even when it is falsy.
    """
    if isinstance(document, dict) and key in document:
        return document[key], (key,)
    path: list[Any] = []
    stack = [_children(document)]
    while stack:
        for label, child in stack[-1]:
            if isinstance(child, dict):
                if key in child:
                    value = child[key]
                    if value:
                        return value, (*path, label, key)
                    continue
                path.append(label)
                stack.append(_children(child))
                break
            if isinstance(child, list):
                path.append(label)
                stack.append(_children(child))
                break
        else:
            stack.pop()
            if path:
                path.pop()
    return None, None


def format_path(parts: tuple) -> str:
    """Object keys joined with ``.``, array indices as ``[i]`` after their
    parent, e.g. ``props.pageProps.blocks[1].data.listResults``."""
    out = ""
    for part in parts:
        if isinstance(part, int):
            out += f"[{part}]"
        else:
            out += ("." if out else "") + part
    return out


def compact_json(value: Any) -> str:
    """Compact JSON text keeping key order. Text holding a lone surrogate
    keeps it escaped, since Arrow strings must be valid UTF-8."""
    sys.set_int_max_str_digits(0)
    try:
        text = json.dumps(value, ensure_ascii=False, separators=(",", ":"))
    except RecursionError:
        text = _dump_deep(value)
    try:
        text.encode("utf-8")
    except UnicodeEncodeError:
        text = json.dumps(value, ensure_ascii=True, separators=(",", ":"))
    return text


def _dump_deep(value: Any) -> str:
    """Compact JSON of a value nested beyond the built-in writer's depth."""
    out: list[str] = []
    todo: list[Any] = [(value,)]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            out.append(item)
            continue
        node = item[0]
        if isinstance(node, dict) and node:
            parts = [p for k, v in node.items() for p in (",", json.dumps(k) + ":", (v,))]
            todo += ["}", *reversed(parts[1:]), "{"]
        elif isinstance(node, list) and node:
            parts = [p for v in node for p in (",", (v,))]
            todo += ["]", *reversed(parts[1:]), "["]
        else:
            out.append(json.dumps(node))
    return "".join(out)


def search_text(text: str | None, key: str = RESULTS_KEY) -> tuple[str, list[str], str | None]:
    """``(reason, items, path)`` for one embedded JSON text."""
    status, document = parse_document(text)
    if status != OK:
        return status, [], None
    value, path = find_first(document, key)
    if not value:
        return NO_RESULTS, [], None
    if not isinstance(value, list):
        return NOT_ARRAY, [], None
    return OK, [compact_json(item) for item in value], format_path(path)


def _in_parts(texts: Iterator[pa.Array], found: Callable[[list[str | None]], pa.Array]
              ) -> Iterator[pa.Array]:
    for batch in texts:
        for at in range(0, len(batch), PAGES_AT_ONCE):
            yield found(batch.slice(at, PAGES_AT_ONCE).to_pylist())


def _search(texts: list[str | None], key: str) -> pa.Array:
    reasons, items, paths = zip(*(search_text(text, key) for text in texts))
    return pa.StructArray.from_arrays(
        [pa.array(reasons, pa.string()), pa.array(items, pa.list_(pa.string())),
         pa.array(paths, pa.string())], SEARCH_RESULT.names)


def _statuses(texts: list[str | None]) -> pa.Array:
    return pa.array([parse_document(text)[0] for text in texts], pa.string())


_SEARCH_UDFS: dict[str, Any] = {}


def search_results(json_text: Column, key: str = RESULTS_KEY) -> Column:
    """``struct<reason, items, path>`` for a column of embedded JSON texts."""
    udf = _SEARCH_UDFS.get(key)
    if udf is None:
        def search(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _in_parts(texts, lambda part: _search(part, key))
        # Filters on what was found would otherwise run the search a second time.
        udf = F.arrow_udf(search, SEARCH_RESULT).asNondeterministic()
        _SEARCH_UDFS[key] = udf
    return udf(json_text)


def _status_parts(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return _in_parts(texts, _statuses)


_STATUS_UDF = F.arrow_udf(_status_parts, T.StringType())


def parse_status(json_text: Column) -> Column:
    """``no_json``, ``bad_json`` or ``ok`` for a column of embedded JSON texts,
    without searching."""
    return _STATUS_UDF(json_text)
