"""Decoding of item payloads: bytes -> JSON object -> typed fields, all JVM-side.

A payload is accepted when it is valid UTF-8 and exactly one JSON object. Spark's parser
stops after the first value, so the payload is parsed as the first of two array elements,
with its own SHA-256 as the second: no text can end the array early and still be followed
by its own hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ITEM_FIELDS = ("title", "date", "description", "author")

#: Strict JSON, with strings, numbers and nesting of any size.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1),
          "maxNumLen": str(2**31 - 1), "maxNestingDepth": str(2**31 - 1)}


def beside_hash(text: Column, digest: Column) -> Column:
    """A JSON array of the value that ``text`` should be, and its hash."""
    return F.concat(F.lit("["), text, F.lit('\n,"'), digest, F.lit('"]'))


def payload_text(value: Column) -> Column:
    """The payload as a string when its bytes are valid UTF-8, else null."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def is_object_text(value: Column) -> Column:
    """Whether a JSON value is an object, by its first character."""
    return value.cast("string").rlike(r"^[ \t\n\r]*\{")


def with_json(df: DataFrame, value_col: str = "value", objects: bool = True, into: str = "_obj") -> DataFrame:
    """``df`` with the payload as a variant: null unless it is one JSON object (or any one value).

    ``stack`` of one row keeps the optimizer from copying the parse to each place that uses
    its result, so every payload is parsed once.
    """
    value, pair = F.col(value_col), F.col("_pair")
    digest = F.sha2(value, 256)
    parsed = df.select("*", F.stack(F.lit(1), F.from_json(beside_hash(payload_text(value), digest), "variant", STRICT)).alias("_pair"))
    alone = F.try_variant_get(pair, "$[1]", "string") == digest
    wanted = alone & is_object_text(value) if objects else alone
    return parsed.select(*df.columns, F.stack(F.lit(1), F.when(wanted, F.try_variant_get(pair, "$[0]", "variant"))).alias(into))


def reject_reason(value: Column, json: Column) -> Column:
    """Why a payload is not an item, or null when it is one; ``json`` is its one JSON value."""
    return (
        F.when(value.isNull(), F.lit("null payload"))
        .when(F.length(value) == 0, F.lit("empty payload"))
        .when(~F.is_valid_utf8(value), F.lit("invalid UTF-8"))
        .when(json.isNull(), F.lit("malformed JSON"))
        .when(~is_object_text(value), F.lit("JSON is not an object"))
    )


def _is_string(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def string_member(obj: Column, name: str) -> Column:
    """The object's member ``name`` when it is a JSON string, else null."""
    member = F.try_variant_get(obj, f"$.{name}", "variant")
    return F.when(_is_string(member), F.variant_get(member, "$", "string"))


def string_array_member(obj: Column, name: str) -> Column:
    """An array member with string elements kept and any other element as null.

    Null when the member is absent or not an array.
    """
    member = F.try_variant_get(obj, f"$.{name}", "variant")
    elements = F.try_variant_get(member, "$", "array<variant>")
    return F.when(
        F.schema_of_variant(member).startswith("ARRAY"),
        F.transform(elements, lambda e: F.when(_is_string(e), F.variant_get(e, "$", "string"))),
    )
