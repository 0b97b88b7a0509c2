"""Clean raw rows: parse the fields, deduplicate by key keeping the first row, then validate.

The order of these steps matters. Unparseable rows are excluded from deduplication, but parseable
rows take part even if they fail validation, so an invalid first row suppresses valid later ones.

Raw rows have the eight raw fields and a unique ``source_pos`` that gives their input order. A
``scope`` names columns within which keys are deduplicated, such as the delivery or the chunk.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    row_number,
    struct,
    upper,
    when,
    xxhash64,
)

from wardbook.functions.parsing import parse_coordinate, parse_key, parse_time
from wardbook.functions.rules import STANDARD_RULES, ValidationRules
from wardbook.functions.text import clean_field
from wardbook.functions.times import floor_div
from wardbook.operators.ordering import with_row_index
from wardbook.schemas import RAW_FIELDS, REQUEST_COLUMNS
from wardbook.storage.scratch import materialize

OK = "ok"
DUPLICATE = "duplicate"
MALFORMED = "malformed_row"

_ROWS_PER_SAMPLED_ROW = 256
_MAX_HOT_KEYS = 10_000


def optimizer_barrier(value: Column) -> Column:
    """Wrap a column so that the optimizer cannot merge it with downstream operations.

    Predicate pushdown copies every expression that a filter depends on, which would parse each
    field several times. Code generation also fuses steps into one method, which the JVM will not
    JIT-compile beyond 8,000 bytes. Exploding a one-element array prevents both.
    """
    return explode(array(value))


@cache
def _build_parse_steps(strict_times: bool) -> tuple[dict[str, Column], ...]:
    """Build the trim, parse and error-check expressions. Cached because they are slow to build."""
    trimmed_cols = {name: clean_field(col(name)) for name in RAW_FIELDS}
    parsed_cols = {
        "unique_key": parse_key(col("unique_key")),
        "created_at": parse_time(col("created_date"), strict_times),
        "closed_at": parse_time(col("closed_date"), strict_times),
        "complaint_type": coalesce("complaint_type", lit("")),
        "borough": upper("borough"),
        "latitude": parse_coordinate(col("latitude")),
        "longitude": parse_coordinate(col("longitude")),
    }
    parse_fault = (
        when(col("unique_key").isNull(), "bad_key")
        .when(col("created_at").isNull(), "bad_created")
        .when(col("closed_at").isNull() & col("says_closed"), "bad_closed")
    )
    return (
        {"raw": struct(*RAW_FIELDS), **trimmed_cols},
        {"says_closed": optimizer_barrier(col("closed_date") != "")},
        parsed_cols,
        {"parse_fault": optimizer_barrier(parse_fault)},
    )


def parse_rows(raw: DataFrame, rules: ValidationRules = STANDARD_RULES) -> DataFrame:
    """Replace the raw fields with typed columns and add ``parse_fault``. No rows are dropped.

    Each field is parsed independently and is null if parsing fails. The original values are kept
    in the ``raw`` struct, and any other columns pass through.
    """
    passthrough_cols = [column for column in raw.columns if column not in RAW_FIELDS]
    rows = raw
    for step in _build_parse_steps(rules.strict_times):
        rows = rows.withColumns(step)
    return rows.select(*passthrough_cols, *REQUEST_COLUMNS, "raw", "parse_fault")


def get_parseable_rows(
    raw: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Return the typed rows whose key and timestamps parse, including duplicates."""
    return (
        parse_rows(raw, rules)
        .filter(col("parse_fault").isNull())
        .drop("raw", "parse_fault")
    )


def get_valid_rows(
    raw: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Return the typed rows that parse and pass every validation rule, including duplicates."""
    return (
        parse_rows(raw, rules)
        .filter(rules.first_fault.isNull())
        .drop("raw", "parse_fault")
    )


def _deduplicate_by_key(
    rows: DataFrame, scope: Sequence[str], *order_cols: Column | str
) -> DataFrame:
    # Spark also applies the rank filter before the shuffle, so each task emits one row per hot key.
    rank = row_number().over(
        Window.partitionBy("unique_key", *scope).orderBy(*order_cols)
    )
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def deduplicate_keep_first(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep the first row for each key in input order."""
    return _deduplicate_by_key(rows, scope, "source_pos")


def deduplicate_keep_last(rows: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Keep the last row for each key in input order."""
    return _deduplicate_by_key(rows, scope, desc("source_pos"))


def deduplicate_across_scopes(rows: DataFrame, scope: str) -> DataFrame:
    """Keep each key's row from its earliest scope. Rows must be unique per key and ``scope``."""
    return _deduplicate_by_key(rows, (), scope)


def clean_rows(
    raw: DataFrame, rules: ValidationRules = STANDARD_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the first parseable row for each key, if it is valid. Uses one scan and one shuffle."""
    return deduplicate_keep_first(get_parseable_rows(raw, rules), scope).filter(
        rules.first_violation.isNull()
    )


def clean_rows_leniently(
    raw: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Like ``clean_rows``, but an unknown borough is set to null and flagged instead of rejected."""
    borough = col("borough")
    repaired = deduplicate_keep_first(get_parseable_rows(raw, rules)).withColumns(
        {
            "borough": rules.known_borough(borough),
            "borough_nullified": rules.violations["bad_borough"],
        }
    )
    return repaired.filter(rules.first_violation.isNull())


def exclude_stored_keys(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``stored``. Only the key column of ``stored`` is read."""
    return rows.join(stored.select("unique_key"), "unique_key", "left_anti")


def get_key_occurrences(
    raw: DataFrame, rules: ValidationRules, chunk_size: int
) -> DataFrame:
    """Return ``source_pos``, ``unique_key``, ``is_valid`` and ``chunk_no`` for each parseable row.

    Chunks are consecutive runs of ``chunk_size`` parseable rows, numbered from 1.
    """
    is_valid = rules.first_violation.isNull().alias("is_valid")
    occurrences = get_parseable_rows(raw, rules).select(
        "source_pos", "unique_key", is_valid
    )
    return _assign_chunks(materialize(occurrences, "claims"), chunk_size)


def _assign_chunks(materialized_rows: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``chunk_no``. The input should be materialized because row numbering scans it twice."""
    indexed = with_row_index(materialized_rows, ["source_pos"], "chunk_no")
    return indexed.withColumn("chunk_no", floor_div(col("chunk_no"), chunk_size) + 1)


def malformed_outcome(raw: DataFrame) -> Column:
    """Return ``MALFORMED`` for CSV records that could not be split into fields, otherwise null."""
    is_malformed = (
        col("record_text").isNotNull() if "record_text" in raw.columns else lit(False)
    )
    return when(is_malformed, MALFORMED)


def label_outcomes(
    raw: DataFrame,
    rules: ValidationRules = STANDARD_RULES,
    scope: Sequence[str] = (),
    chunk_size: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Parse each row once and add its ``outcome``: parse error, duplicate, rule violation or ok.

    With a ``chunk_size``, the chunk is the scope and parseable rows get a ``chunk_no``.
    Otherwise, a row delivered twice at the same position in its scope counts once, and hot keys
    are detected from a sample of the rows, which the source may provide as ``sample``.
    """
    parsed = parse_rows(raw, rules)
    if chunk_size is None:
        if sample is None:
            sample = raw.filter(xxhash64("source_pos") % _ROWS_PER_SAMPLED_ROW == 0)
        marked = _mark_first_occurrences(
            parsed, _find_hot_keys(get_parseable_rows(sample, rules), scope), scope
        )
    elif scope:
        raise ValueError("give either a scope or a chunk size")
    else:
        marked = _mark_first_in_chunks(materialize(parsed, "typed"), chunk_size)
    outcome = coalesce(
        malformed_outcome(raw),
        "parse_fault",
        when(~col("is_first"), DUPLICATE),
        rules.first_violation,
        lit(OK),
    )
    return marked.withColumn("outcome", outcome).drop("is_first")


def _find_hot_keys(sampled: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return a sample's most duplicated keys, with their first sampled position as ``seen_at``."""
    keys = sampled.groupBy("unique_key", *scope)
    keys = keys.agg(F.min("source_pos").alias("seen_at"), count("*").alias("hits"))
    hot_keys = (
        keys.filter(col("hits") > 1)
        .orderBy(desc("hits"), "seen_at")
        .limit(_MAX_HOT_KEYS)
    )
    return hot_keys.drop("hits")


def _mark_first_occurrences(
    parsed: DataFrame, hot_keys: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Add ``is_first`` in a single shuffle by key, salting hot keys to avoid skew.

    A row that follows a sampled occurrence of its key is a duplicate regardless of its partition,
    and unparseable rows are excluded from deduplication, so both can be salted by their position.
    """
    position = col("source_pos")
    can_salt = col("parse_fault").isNotNull() | (position > col("seen_at"))
    salted = parsed.join(broadcast(hot_keys), ["unique_key", *scope], "left")
    salted = salted.select(*parsed.columns, when(can_salt, position).alias("salt"))
    key_window = Window.partitionBy("unique_key", *scope, "salt").orderBy(position)
    with_previous = salted.withColumn("previous", lag(position).over(key_window))
    is_first = (col("salt").isNull() & col("previous").isNull()).alias("is_first")
    return with_previous.filter(~position.eqNullSafe(col("previous"))).select(
        *parsed.columns, is_first
    )


def _mark_first_in_chunks(parsed: DataFrame, chunk_size: int) -> DataFrame:
    """Add ``chunk_no`` and ``is_first`` using only key and position. Chunk size bounds the window."""
    occurrences = parsed.filter(col("parse_fault").isNull()).select(
        "source_pos", "unique_key"
    )
    first_position = F.min("source_pos").over(
        Window.partitionBy("unique_key", "chunk_no")
    )
    marked = _assign_chunks(occurrences, chunk_size).withColumn(
        "is_first", col("source_pos") == first_position
    )
    return parsed.join(marked.drop("unique_key"), "source_pos", "left")


def get_rejected_rows(labelled: DataFrame) -> DataFrame:
    """Return the rows whose outcome is not ok, with raw fields in place of the typed columns."""
    rejected = labelled.filter(col("outcome") != OK).drop(*REQUEST_COLUMNS)
    return rejected.select("*", "raw.*").drop("raw")
