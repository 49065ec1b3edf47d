"""Strict JSON parsing.

By default, `from_json` accepts single quotes and NaN, ignores trailing content after the first
value, and returns partial results for malformed input. These functions require exactly one
complete JSON value. Numbers, booleans and nested values in string fields are returned as their
JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from railtally.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def is_blank(text: Column) -> Column:
    """Return whether `text` is empty or contains only spaces, tabs and line breaks."""
    return ~text.rlike(r"[^ \t\r\n]")


def is_json(text: Column) -> Column:
    """Return whether `text` is a single valid JSON value of any type, including `null`."""
    return _parse_single_value(text, STRING).isNotNull()


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a single JSON object into a struct matching `schema`. Return null for any other input."""
    return _parse_single_value(text, schema)[0]


def parse_array(text: Column, element_schema: StructType) -> Column:
    """Parse a single JSON array into an array of structs. Return null for any other input.

    An element that doesn't match the schema yields nulls without affecting the others. Only arrays
    with such an element fall back to the slower per-element parse. The fallback uses variants to
    distinguish objects from strings containing JSON, which are identical when read as text.
    """
    parsed_array = _parse_single_value(text, ArrayType(element_schema))[0]
    per_element_fallback = F.zip_with(
        _parse_single_value(text, ArrayType(STRING))[0],
        _parse_single_value(text, ArrayType(VariantType()))[0],
        lambda item, variant: F.from_json(
            F.when(F.to_json(variant).startswith("{"), item), element_schema
        ),
    )
    return F.coalesce(parsed_array, per_element_fallback)


def to_json_with_nulls(record: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return F.to_json(record, {"ignoreNullFields": "false"})


def with_pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown through `value` so that downstream filters don't re-parse the JSON.

    The optimizer inlines a column's expression into every filter it pushes down, but it cannot
    push a filter on a generator's output through the generator.
    """
    return F.explode(F.array(value))


def _parse_single_value(text: Column, data_type: DataType) -> Column:
    """Parse `text` into a one-element array, or null unless it is exactly one value of `data_type`.

    The input is wrapped in square brackets, so trailing content becomes either a parse error or a
    second element. Only an unmatched bracket that closes the array early can bypass this check.
    The few inputs that could contain one are also parsed without the brackets, where it fails.
    """
    wrapped = _parse_strict_object('{"found":[', text, "]}", found=ArrayType(data_type))
    singletons = F.filter(wrapped["found"], lambda values: F.size(values) == 1)
    may_close_early = text.contains("]") & text.rlike(r"\]\s*[,}]")
    closes_early = may_close_early & (
        F.size(_parse_strict_object('{"skipped":', text, "}")) == 0
    )
    return F.when(~closes_early, F.get(singletons, 0))


def _parse_strict_object(
    prefix: str, text: Column, suffix: str, **fields: DataType
) -> Column:
    """Return an array containing the parsed object, or an empty array on any parse error."""
    parsed = F.from_json(
        F.concat(F.lit(prefix), text, F.lit(suffix)),
        build_schema(**fields, error=STRING),
        _STRICT_JSON_OPTIONS,
    )
    return F.filter(F.array(parsed), lambda candidate: candidate["error"].isNull())
