"""Parse the members of a JSON object while preserving each value's JSON type.

``from_json`` parses ``"80"`` and ``80`` to the same string, ignores trailing content after the
first value and accepts literals such as ``+INF``. Tagging strings before parsing resolves these
ambiguities. Each member's value is then represented as a *token*:

====================  ==========================================
``:text``             the string ``text``
``NaN:``              unquoted NaN; likewise the two infinities
null                  JSON null
anything else         a number, boolean, array or object as text
====================  ==========================================
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    size,
    substr,
    substring_index,
    transform_keys,
    when,
)

from flowwarden.functions.binding import let

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NON_FINITE = ("NaN", "Infinity", "-Infinity")
_STRING_OR_NON_FINITE = r'(?s)"((?:[^"\\]++|\\.)*+)"|(NaN|-?Infinity)(?!\s*+:)'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# A quote after a word character must close a string; if a colon follows, that string is a key.
_SIMPLE_VALUE = rf'":(?<=\w":) ?(?:{_JSON_NUMBER}|(")[\w .:+-]*+")(?=[,}}])'
_KIND_BY_FIRST_CHARACTER = {
    ":": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}


def parse_json_members(text: Column) -> Column:
    """Return a map of key to token, or null if the text is not exactly one JSON object.

    Duplicate keys keep their last value. To detect trailing content, the text is wrapped in an
    array and followed by a sentinel object. The sentinel's key is untagged, so it is found in the
    second element only if the first element spans the entire text.
    """
    tagged = regexp_replace(text, _STRING_OR_NON_FINITE, '"$2:$1"')
    wrapped = concat(lit("["), tagged, lit(',{"end":""}]'))
    entries = let(
        from_json(wrapped, "array<map<string, string>>", STRICT_JSON_OPTIONS),
        lambda parsed: when(
            get(parsed, 1)["end"].isNotNull(), map_entries(get(parsed, 0))
        ),
    )
    return transform_keys(
        map_from_entries(let(entries, _deduplicate_keys)),
        lambda key, _: substr(key, lit(2)),
    )


def _deduplicate_keys(entries: Column) -> Column:
    def keep_last_per_key(keys: Column) -> Column:
        def is_last_occurrence(entry: Column, index: Column) -> Column:
            return ~array_contains(F.slice(keys, index + 2, size(keys)), entry["key"])

        all_unique = size(array_distinct(keys)) == size(keys)
        return when(all_unique, entries).otherwise(
            F.filter(entries, is_last_occurrence)
        )

    return let(entries["key"], keep_last_per_key)


def mask_simple_values(text: Column) -> Column:
    """Replace simple numbers with ``0`` and simple strings with ``"0"``.

    Keys, value types and JSON validity are unchanged.
    """
    return regexp_replace(text, _SIMPLE_VALUE, r'":$1\0$1')


def value_kind(token: Column) -> Column:
    """Return a token's JSON type: null, string, array, object, boolean or number."""
    json_type = when(token.isNull(), "null")
    for prefix, type_name in _KIND_BY_FIRST_CHARACTER.items():
        json_type = json_type.when(token.startswith(prefix), type_name)
    return json_type.otherwise("number")


def is_mistyped(token: Column, sql_type: Column) -> Column:
    """Check whether a token is incompatible with ``sql_type`` (bigint, double or string)."""
    quoted_non_finite = token.isin(*(f":{name}" for name in _NON_FINITE))
    return (
        when(token.isNull() | (sql_type == "string"), False)
        .when(sql_type == "bigint", token.try_cast("bigint").isNull())
        .otherwise((value_kind(token) != "number") & ~quoted_non_finite)
    )


def non_finite_literal(token: Column) -> Column:
    """Return the literal text of an unquoted NaN or infinity, or null for any other token."""
    is_unquoted = token.isin(*(f"{name}:" for name in _NON_FINITE))
    return when(is_unquoted, substring_index(token, ":", 1))
