"""Typed fields of listing payloads.

Payloads are kept as JSON text; fields are read through ``VARIANT``
(``try_parse_json`` + ``variant_get``), which runs in the JVM. A field is
typed only when its JSON type is the expected one: a number stored as text is
not an integer, and text is never cast to a number except through the defined
price parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Asking price written as text: optional "$" and digits, either plain or in
# comma-separated thousands groups, with white space around.
PRICE_TEXT = r"^\s*\$?([0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)\s*$"


def _kind(node: Column) -> Column:
    return F.schema_of_variant(node)


def json_integer(node: Column, target: str = "bigint") -> Column:
    """A JSON integer as ``target``; null for any other JSON type or when the
    value does not fit. ``node`` is a VARIANT value."""
    return F.when(_kind(node) == "BIGINT", F.try_variant_get(node, "$", target))


def json_number(node: Column) -> Column:
    """A JSON number (integer or fraction) as double."""
    kind = _kind(node)
    is_number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(is_number, F.try_variant_get(node, "$", "double"))


def json_text(node: Column) -> Column:
    """A JSON string, unchanged; null for any other JSON type."""
    return F.when(_kind(node) == "STRING", F.try_variant_get(node, "$", "string"))


def price_usd(node: Column) -> Column:
    """Asking price in whole dollars: a JSON integer as is, or text matching
    ``PRICE_TEXT`` with its digits read; null otherwise (``Contact agent``,
    decimals, null)."""
    kind = _kind(node)
    text = F.try_variant_get(node, "$", "string")
    digits = F.regexp_extract(text, PRICE_TEXT, 1)
    from_text = F.when(digits != "", F.replace(digits, F.lit(","), F.lit("")).try_cast("bigint"))
    return F.when(kind == "BIGINT", F.try_variant_get(node, "$", "bigint")) \
        .when(kind == "STRING", from_text)


# Listing members read from a payload: output column, JSON path, reader.
LISTING_MEMBERS = [
    ("listing_id", "$.id", lambda n: json_integer(n)),
    ("price_usd", "$.price", price_usd),
    ("beds", "$.beds", lambda n: json_integer(n, "int")),
    ("baths", "$.baths", json_number),
    ("area", "$.area", lambda n: json_integer(n, "int")),
    ("status", "$.status", json_text),
    ("street", "$.address.street", json_text),
    ("city", "$.address.city", json_text),
    ("state", "$.address.state", json_text),
    ("zip", "$.address.zip", json_text),
    ("lat", "$.lat", json_number),
    ("lng", "$.lng", json_number),
]


# Text before an undefined or infinite number, which stands outside all strings.
BEFORE_ODD_NUMBER = r"""((?:"(?:[^"\\]++|\\.)*+"|[^"NI-]++|-(?!Inf))*+)-?(?:NaN|Infinity)"""


def standard_json(payload: Column) -> Column:
    """``payload`` with ``NaN``, ``Infinity`` and ``-Infinity``, which listings may hold
    but standard JSON lacks, as null."""
    cleaned = F.regexp_replace(payload, r"\G" + BEFORE_ODD_NUMBER, "$1null")
    is_odd = payload.contains("NaN") | payload.contains("Infinity")
    return F.when(is_odd, cleaned).otherwise(payload)


def listing_id(payload: Column) -> Column:
    """The id alone of a listing's JSON text; equals the column ``listing_id``."""
    return json_integer(F.variant_get(F.try_parse_json(standard_json(payload)), "$.id", "variant"))


def with_listing_fields(df: DataFrame, payload: str = "payload") -> DataFrame:
    """``df`` with the typed listing columns, read from its JSON ``payload``.

    The text is parsed once per listing: as the output of an ``explode``, the document
    stays where it is when filters on the typed columns move down. Each member is looked
    up once into its own VARIANT column, then typed; the optimizer keeps the two
    projections apart because each looked-up value is used more than once.
    """
    doc = F.try_parse_json(standard_json(F.col(payload)))
    parsed = df.select("*", F.explode_outer(F.array(doc)).alias("_doc"))
    nodes = parsed.select(*df.columns, *[F.variant_get("_doc", path, "variant").alias(f"_m_{name}")
                                         for name, path, _ in LISTING_MEMBERS])
    return nodes.select(*df.columns,
                        *[read(F.col(f"_m_{name}")).alias(name)
                          for name, _, read in LISTING_MEMBERS])
