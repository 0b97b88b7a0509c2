"""Text cleaning functions with Unicode whitespace support."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    split,
    substring,
    when,
)

# The code points with the Unicode White_Space property, as inclusive ranges.
_WHITE_SPACE_RANGES = (
    (0x0009, 0x000D),
    (0x0020, 0x0020),
    (0x0085, 0x0085),
    (0x00A0, 0x00A0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code_point)
    for first, last in _WHITE_SPACE_RANGES
    for code_point in range(first, last + 1)
)


def trimmed(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's default trim removes only U+0020."""
    return btrim(text, lit(WHITE_SPACE))


def clean_field(field: Column) -> Column:
    """Return null if the raw field is empty, otherwise its trimmed text.

    Most values start and end with visible ASCII. Checking those two bytes first halves the cost.
    """
    last_byte = substring(field.cast("binary"), -1, 1)
    is_trimmed = field.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, field).when(field != "", trimmed(field))


def normalise_text(text: Column) -> Column:
    """Trim and lowercase the text, collapsing each run of whitespace to a single space."""
    return regexp_replace(lower(trimmed(text)), f"[{WHITE_SPACE}]+", " ")


def normalise_nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalisation with a pandas UDF, since Spark has no built-in for it."""

    @pandas_udf("string")
    def normalise(texts: pd.Series) -> pd.Series:
        return texts.str.normalize("NFKC")

    return normalise(text)


def words(text: Column) -> Column:
    """Tokenise the text into lowercase words (runs of letters), preserving order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def split_clauses(text: Column) -> Column:
    """Lowercase the text and split it on punctuation and line breaks."""
    return split(lower(text), r"[,;:.!?\n]++\s*+")
