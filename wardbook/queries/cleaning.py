"""Queries that expose the output of each feed cleaning step for downstream jobs and inspection."""

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.rules import STANDARD_RULES
from wardbook.operators import cleaning
from wardbook.plans.staging import count_outcomes
from wardbook.queries import shared_sql as sql
from wardbook.schemas import REQUEST_COLUMNS
from wardbook.sources.dataset import Dataset


def type_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse every feed row into typed columns, recording any parse error."""
    parsed_df = cleaning.parse_rows(Dataset(spark, sf_dir).feed())
    return parsed_df.select("source_pos", *REQUEST_COLUMNS, "parse_fault")


TYPE_REQUESTS_SQL = (
    f"WITH {sql.FEED_CTES} SELECT source_pos, {sql.COLUMNS}, parse_fault FROM typed"
)


def rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag violations on every parseable feed row, evaluating each rule independently."""
    parseable_df = cleaning.get_parseable_rows(Dataset(spark, sf_dir).feed())
    flags = (
        is_violated.alias(name)
        for name, is_violated in STANDARD_RULES.violations.items()
    )
    return parseable_df.select("source_pos", "unique_key", *flags)


RULE_VIOLATIONS_SQL = f"""
WITH {sql.FEED_CTES}
SELECT source_pos, unique_key,
       {", ".join(f"{predicate} AS {name}" for name, predicate in sql.VIOLATION_PREDICATES.items())}
FROM typed WHERE parse_fault IS NULL
"""


def dedup_keep_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate by key, keeping the first parseable row even if it is invalid."""
    deduplicated_df = cleaning.deduplicate_keep_first(
        cleaning.get_parseable_rows(Dataset(spark, sf_dir).feed())
    )
    return deduplicated_df.select(*REQUEST_COLUMNS, "source_pos")


DEDUP_KEEP_FIRST_SQL = f"""
WITH {sql.FEED_CTES}
SELECT {sql.COLUMNS}, source_pos FROM labelled WHERE parse_fault IS NULL AND outcome <> 'duplicate'
"""


def clean_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated, validated feed, including keys that are already stored."""
    return cleaning.clean_rows(Dataset(spark, sf_dir).feed()).select(
        *REQUEST_COLUMNS, "source_pos"
    )


CLEAN_REQUESTS_SQL = f"WITH {sql.FEED_CTES} SELECT {sql.COLUMNS}, source_pos FROM clean"


def nullify_unknown_borough(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the feed, setting unknown boroughs to null instead of rejecting their rows."""
    cleaned_df = cleaning.clean_rows_leniently(Dataset(spark, sf_dir).feed())
    return cleaned_df.select(*REQUEST_COLUMNS, "borough_nullified")


NULLIFY_UNKNOWN_BOROUGH_SQL = f"""
WITH {sql.FEED_CTES}
SELECT * REPLACE (CASE WHEN NOT borough_nullified THEN borough END AS borough)
FROM (
    SELECT {sql.COLUMNS}, outcome = 'bad_borough' AS borough_nullified
    FROM labelled
    WHERE outcome IN ('ok', 'bad_borough') AND NOT ({sql.VIOLATION_PREDICATES["out_of_bounds"]})
      AND NOT ({sql.VIOLATION_PREDICATES["closed_before_created"]}) AND complaint_type <> '')
"""


def new_keys_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the rows a full load would insert: clean rows whose key is not yet stored."""
    dataset = Dataset(spark, sf_dir)
    new_df = cleaning.exclude_stored_keys(
        cleaning.clean_rows(dataset.feed()), dataset.requests()
    )
    return new_df.select(*REQUEST_COLUMNS)


NEW_KEYS_ONLY_SQL = f"WITH {sql.STORED_CTE}, {sql.FEED_CTES}, {sql.NEW_ROWS_CTE} SELECT {sql.COLUMNS} FROM fresh"


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row with the counts of unparseable, duplicate, invalid and clean feed rows."""
    return count_outcomes(Dataset(spark, sf_dir).feed())


RUN_SUMMARY_SQL = f"""
WITH {sql.FEED_CTES}
SELECT count(parse_fault) AS parse_errors, count(*) FILTER (outcome = 'duplicate') AS duplicates,
       count(*) FILTER (parse_fault IS NULL AND outcome = fault) AS invalid,
       count(*) FILTER (outcome = 'ok') AS clean
FROM labelled
"""
