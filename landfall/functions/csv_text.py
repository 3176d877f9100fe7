"""Shared CSV line splitting. Spark's built-in reader would split inside quotes that do not start a field."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    trim,
    when,
)

# A field ends at the next comma outside double quotes. An unclosed quote consumes the rest of the line.
_CELL_PATTERN = r'(?s),((?:[^,"]++|"[^"]*+"?)*+)'


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (length(field) > 1)
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).otherwise(field)


def split_cells(line: Column, padded_quotes: bool = True) -> Column:
    """Split a CSV line into an array of fields, stripping enclosing quotes. Lines without quotes take a fast path.

    :param padded_quotes: whether to recognize enclosing quotes surrounded by spaces. If false, all spaces are preserved.
    """
    fields = regexp_extract_all(concat(lit(","), line), lit(_CELL_PATTERN), 1)
    unquoted = transform(
        fields, lambda field: _unquote(trim(field) if padded_quotes else field)
    )
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))
