"""HTML selection as JVM regular expressions.

Search pages are selected with two selectors: the embedded ``<script>`` by id,
and listing cards by tag and exact attribute value. Both are expressed with
``regexp_extract_all`` / ``regexp_replace`` so they run inside whole-stage
code generation, with no Python round trip.

Known limits against a full HTML parser: only a ``<script>`` can carry the
embedded JSON; a nested element of the card's tag ends a card early; an
unclosed card is not a card; comments, scripts and styles inside a card are
dropped from its outer HTML.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comments and raw-text elements (script, style), in document order. Markup
# inside them is never a selector match.
# The rest of a start tag: quoted values are units, so they may hold ``>``.
TAG_REST = r"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
BLOCK_PATTERN = r"(?is)<!--.*?-->|<(script|style)\b" + TAG_REST + r".*?</\1\s*>"

# One attribute with its value, if any.
ATTRIBUTE = r"""[\s/]++[^\s=>"'/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>]++))?+"""


def _quote(text: str) -> str:
    return re.escape(text)


def start_tag(tag: str, attr: str, value: str) -> str:
    """Matches the start tag of ``tag`` elements whose ``attr`` is exactly ``value``."""
    text = _quote(value)
    return (f"(?i:<{_quote(tag)})(?:{ATTRIBUTE})*?" + r"[\s/]++(?i:" + _quote(attr)
            + rf""")\s*+=\s*+(?:"{text}"|'{text}'|{text}(?=[\s>]))""" + TAG_REST)


def script_pattern(element_id: str) -> str:
    """Matches one whole ``<script ... id=ELEMENT_ID ...>TEXT</script>`` block;
    group 1 is the text. Tag and attribute names match in any case, the value
    exactly, in double, single or no quotes."""
    return r"(?s)^" + start_tag("script", "id", element_id) + r"(.*)</[^>]*>$"


def element_pattern(tag: str, attr: str | None, value: str | None) -> str:
    """Matches an element from its start tag to the first following end tag.
    With ``attr`` given, the start tag must carry ``attr`` equal to ``value``."""
    start = f"(?i:<{_quote(tag)})"
    end = f"(?i:</{_quote(tag)})" + r"\s*>"
    if attr is None:
        return r"(?s)" + start + r"(?=[\s/>])" + TAG_REST + ".*?" + end
    return r"(?s)" + start_tag(tag, attr, value or "") + ".*?" + end


def embedded_json_text(html: Column, element_id: str = "__NEXT_DATA__") -> Column:
    """Text of the first non-empty ``<script>`` with the given id, outside
    comments; returned unchanged. Null when there is none or html is null."""
    blocks = F.regexp_extract_all(html, F.lit(BLOCK_PATTERN), 0)
    pattern = script_pattern(element_id)
    texts = F.transform(blocks, lambda b: F.regexp_extract(b, pattern, 1))
    return F.get(F.filter(texts, lambda t: t != ""), 0)


def select_elements(html: Column, tag: str = "article", attr: str | None = "data-test",
                    value: str | None = "property-card") -> Column:
    """Outer HTML of every matching element in document order, ignoring
    comments, scripts and styles. Never null: a null page gives ``[]``."""
    visible = F.regexp_replace(html, BLOCK_PATTERN, "")
    found = F.regexp_extract_all(visible, F.lit(element_pattern(tag, attr, value)), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def card_items(cards: Column) -> Column:
    """Cards as listing items: the JSON object text ``{"html": <outer html>}``."""
    return F.transform(cards, lambda c: F.to_json(F.struct(c.alias("html"))))
