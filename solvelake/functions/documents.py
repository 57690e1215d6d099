"""Strict JSON parsing that distinguishes a missing key from an explicit null.

Each string is parsed once into a variant, and fields are then extracted by dotted path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    is_variant_null,
    lit,
    octet_length,
    try_parse_json,
    try_variant_get,
    when,
)

from solvelake.functions.text import as_column

# Randomised so that input data cannot spoof the sentinel.
_END_SENTINEL = uuid.uuid4().hex[:16]
# `try_parse_json` rejects longer strings. `from_json` can be configured to accept them and be equally strict.
_FAST_PARSER_MAX_STRING_LENGTH = 20_000_000
_FALLBACK_PARSER_OPTIONS = {
    "maxStringLen": str(2**31 - 1),
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def parse(text: Column | str) -> Column:
    """Parse a JSON string into a variant document for use with the other functions in this module.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with a sentinel, which is the second element only if nothing follows the value.
    """
    wrapped = concat(lit("["), as_column(text), lit(f',"{_END_SENTINEL}"]'))
    exceeds_limit = octet_length(text) > _FAST_PARSER_MAX_STRING_LENGTH
    return when(
        exceeds_limit, from_json(wrapped, "variant", _FALLBACK_PARSER_OPTIONS)
    ).otherwise(try_parse_json(wrapped))


def with_document(df: DataFrame, text: Column | str, name: str) -> DataFrame:
    """Add the parsed `text` as column `name`, parsing only once per row.

    The single-element `explode` prevents Catalyst from inlining the parse into every downstream filter.
    """
    return df.withColumn(name, explode(array(parse(text))))


def field(document: Column | str, path: str, data_type: str) -> Column:
    """Extract the value at `path` ('' for the root), or null if it is missing, null or not castable to `data_type`."""
    return try_variant_get(
        as_column(document), f"$[0].{path}" if path else "$[0]", data_type
    )


def is_complete(document: Column | str) -> Column:
    """Check whether the input was exactly one JSON value. Never returns null."""
    return try_variant_get(as_column(document), "$[1]", "string").eqNullSafe(
        _END_SENTINEL
    )


def is_object(document: Column | str, path: str) -> Column:
    """Check whether the value at `path` is a JSON object. Never returns null."""
    return field(document, path, "struct<_:int>").isNotNull()


def is_explicit_null(document: Column | str, path: str) -> Column:
    """Check whether the key at `path` is present and set to JSON null. Never returns null."""
    return is_variant_null(field(document, path, "variant"))


def value_or_default(value: Column, data_type: str, default: object) -> Column:
    """Cast a variant struct field to `data_type`, returning `default` for a missing key and null for a JSON null."""
    return when(value.isNull(), lit(default)).otherwise(
        try_variant_get(value, "$", data_type)
    )
