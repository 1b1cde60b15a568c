"""Column expressions that split CSV text into records and fields.

The dialect is comma-delimited, with LF, CRLF or CR line endings. A field that starts with a double quote may contain
commas, line breaks and doubled quotes. Other quotes, backslashes and padding are literal, and blank lines are skipped.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rtrim,
    split,
    transform,
    when,
)

from nightledger.functions.text import as_column

_IN_QUOTES = r'(?:[^"]++|"")*+'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\r\n])"{_IN_QUOTES}"?+|")++'
_FIELD = rf',((?:"{_IN_QUOTES}"?+)?+[^,]*+)'


def split_records(text: Column) -> Column:
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    line = when(
        record.endswith("\r") | record.endswith("\n"), rtrim(record, lit("\r\n"))
    ).otherwise(record)
    quote_aware_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD), 1)
    return when(record.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def has_unclosed_quote(field: Column) -> Column:
    """Check whether the field's opening quote is never closed, so that the field extends to the end of the file."""
    return field.startswith('"') & field.rlike(rf'\A"{_IN_QUOTES}\z')


def unquote(field: Column | str) -> Column:
    field = as_column(field)
    inner = regexp_replace(field, rf'\A"({_IN_QUOTES})"?', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_header(text: Column) -> Column:
    """Return the unquoted fields of the first record, or null if the text has no records."""
    return transform(split_fields(regexp_substr(text, lit(_RECORD))), unquote)
