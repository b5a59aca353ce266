"""The CSV dialect of landed files: comma separated, with optional double quotes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridlake.functions.values import ColumnOrName, as_column, finite

# Spark CSV writer options for this dialect. Whitespace in fields is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# The closing quote is optional because a line may be truncated inside a quoted field.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]|"")*+)"?'


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields."""
    line = as_column(line)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line),
        F.lit(rf",({_QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*+)"),
        1,
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def split_records(text: ColumnOrName) -> Column:
    """Split file contents into CSV records, allowing multiline quoted fields."""
    return F.regexp_extract_all(text, F.lit(r'(?:[^"\r\n]++|"[^"]*+"?)++'), 0)


def _unquote(field: Column) -> Column:
    pattern = rf"\A{_QUOTED_FIELD_PATTERN}\z"
    unquoted = F.replace(F.regexp_extract(field, pattern, 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(pattern), unquoted).otherwise(field)


def is_number(field: ColumnOrName) -> Column:
    """Check for a decimal with optional sign and exponent. A cast would also accept `nan`, `1d` and ` 1`."""
    return as_column(field).rlike(_NUMBER_PATTERN)


def to_number(field: ColumnOrName) -> Column:
    return F.when(is_number(field), finite(as_column(field).try_cast("double")))
