"""Column expressions for parsing raw CSV records.

Fields are comma-delimited. A double-quoted field may contain commas, line breaks and escaped
(doubled) quotes. Backslash is not an escape character.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_VALID_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'

# Matches a field and its trailing comma. The capture group excludes well-formed enclosing quotes.
_FIELD_CONTENT = rf'(?:"(?={_QUOTED_TEXT}",))?+((?<="){_QUOTED_TEXT}|[^,]*+)"?,'


def split_fields(record: Column) -> Column:
    """Split a record into fields and strip enclosing quotes; use ``field_value`` to unescape them."""
    quote_aware = regexp_extract_all(concat(record, lit(",")), lit(_FIELD_CONTENT), 1)
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def field_value(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by ``split_fields``."""
    return replace(field, lit('""'), lit('"'))


def has_unpaired_quote(line: Column) -> Column:
    """Check whether the line contains an odd number of quotes."""
    quote_count = octet_length(line) - octet_length(replace(line, lit('"')))
    return line.contains('"') & (quote_count % 2 == 1)


def can_start_record(line: Column) -> Column:
    """Check whether the line is zero or more valid fields followed by an unclosed quoted field."""
    return line.rlike(rf'^(?:{_VALID_FIELD},)*+"{_QUOTED_TEXT}\z')


def can_end_record(line: Column) -> Column:
    """Check whether the line closes a quoted field and any remaining fields are valid."""
    return line.rlike(rf'^{_QUOTED_TEXT}"(?:,{_VALID_FIELD})*+\r?\z')
