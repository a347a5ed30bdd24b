"""Column expressions for splitting a CSV line into fields.

``from_csv`` needs the schema in advance and hides both extra fields and malformed quoting. Trip
files vary in schema and such lines must be reported, so lines are split with regular expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either fully quoted, with embedded quotes escaped as "", or contains no quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, keeping quotes; return null if quoting is malformed."""
    matched_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), matched_fields
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape embedded quotes in a field from ``split_fields``."""
    content = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(content, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
