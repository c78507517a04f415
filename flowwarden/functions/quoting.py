"""Handle quoted fields in CSV lines.

After unquoting, a line can be split on every comma. Commas inside a field are temporarily encoded
as line feeds, the only character that cannot appear within a line.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
    zip_with,
)

# Match a comma followed by a fully quoted field (contents in group 1) or an unquoted one (group 2).
_FIELD_PATTERN = r',(?:"((?:[^"\\]++|\\(?s:.)|"")*+)"(?=,|\z)|([^,]*+))'
_ESCAPE_PATTERN = r'\\(["\\])|"(")'


def unquote(line: Column) -> Column:
    """Strip enclosing quotes and resolve backslash and doubled-quote escapes.

    Fields that are not fully quoted, such as those with an unclosed quote, are left unchanged.
    """
    quoted_fields, unquoted_fields = (
        regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), group)
        for group in (1, 2)
    )

    def unescape_field(quoted_field: Column, unquoted_field: Column) -> Column:
        unescaped = regexp_replace(quoted_field, _ESCAPE_PATTERN, "$1$2")
        return concat(replace(unescaped, lit(","), lit("\n")), unquoted_field)

    unquoted_line = array_join(
        zip_with(quoted_fields, unquoted_fields, unescape_field), ","
    )
    return when(line.contains('"'), unquoted_line).otherwise(line)


def restore_commas(field: Column) -> Column:
    """Restore the embedded commas in a field split from the output of :func:`unquote`."""
    return replace(field, lit("\n"), lit(","))
