"""Data-quality checks for the stored request table, whose files enforce no constraints."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from wardbook.functions.ranking import weighted_mode
from wardbook.functions.rules import STANDARD_RULES, ValidationRules
from wardbook.functions.text import clean_field, normalise_text
from wardbook.operators.ordering import with_previous_row
from wardbook.storage.scratch import materialize


def audit_stored_table(
    requests: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Return the violation count and the lowest violating key for each table rule."""
    checks = {
        **rules.violations,
        "lone_coordinate": col("latitude").isNull() != col("longitude").isNull(),
    }
    cleaned_type = coalesce(clean_field(col("complaint_type")), lit(""))
    duplicate_stats = (
        requests.groupBy("unique_key")
        .agg(count("*").alias("copies"))
        .filter(col("copies") > 1)
        .agg(
            struct(
                F.sum("copies").alias("rows"), F.min("unique_key").alias("first_key")
            )
        )
        .scalar()
    )

    def build_result(
        rule_name: str, violation_count: Column, first_key: Column
    ) -> Column:
        return struct(
            lit(rule_name).alias("rule_name"),
            violation_count.alias("violations"),
            first_key.alias("first_key"),
        )

    row_check_results = (
        build_result(
            name, count_if(is_violated), F.min(when(is_violated, col("unique_key")))
        )
        for name, is_violated in checks.items()
    )
    totals_df = requests.withColumn("complaint_type", cleaned_type).agg(
        count("*").alias("rows_checked"), array(*row_check_results).alias("findings")
    )
    duplicate_result = build_result(
        "repeated_key",
        coalesce(duplicate_stats.rows, lit(0)),
        duplicate_stats.first_key,
    )
    results_df = totals_df.withColumn(
        "findings", array_prepend("findings", duplicate_result)
    )
    exploded_df = results_df.select("rows_checked", inline("findings"))
    return exploded_df.select("rule_name", "rows_checked", "violations", "first_key")


def find_key_gaps(requests: DataFrame) -> DataFrame:
    """Find gaps between stored positive keys, with the creation times on either side of each gap."""
    keys_df = requests.filter(col("unique_key") > 0).select("unique_key", "created_at")
    previous_key = col("previous.unique_key")
    current_key = col("unique_key")
    return (
        with_previous_row(keys_df, ["unique_key"])
        .filter(current_key - previous_key > 1)
        .select(
            (previous_key + 1).alias("gap_start"),
            (current_key - 1).alias("gap_end"),
            (current_key - previous_key - 1).alias("missing_count"),
            col("previous.created_at").alias("created_before"),
            col("created_at").alias("created_after"),
        )
    )


def canonicalise_complaint_types(requests: DataFrame) -> DataFrame:
    """Map each stored spelling of a complaint type to one canonical spelling.

    Spellings that differ only in case and whitespace share a normalised *form*. Each form maps to
    the most frequent form within edit distance 1 and takes that form's most frequent spelling.

    Blocking avoids pairwise comparison. Two forms are within one edit if and only if they share a
    prefix and suffix around a gap of at most one character, so each form is exploded into all its
    (prefix, suffix) blocking keys and the most frequent form is found once per block. The size of
    a block is bounded by the size of the character set.
    """
    spellings_df = requests.groupBy("complaint_type").agg(
        count("*").alias("request_count")
    )
    spellings_df = spellings_df.withColumn(
        "form", normalise_text(col("complaint_type"))
    )
    spellings_df = materialize(spellings_df, "spellings").filter(col("form") != "")
    sort_key = struct(
        -F.sum("request_count"),
        "form",
        weighted_mode("complaint_type", "request_count").alias("spelling"),
    )
    forms_df = spellings_df.groupBy("form").agg(sort_key.alias("standing"))

    # Hash the prefix and suffix to reduce the shuffle size for long forms.
    prefix_hash = xxhash64(left("form", col("offset"))).alias("head")
    suffix_hash = xxhash64(substr("form", col("offset") + col("width") + 1)).alias(
        "tail"
    )
    blocking_keys_df = (
        forms_df.withColumn("offset", explode(sequence(lit(0), length("form"))))
        .withColumn("width", explode(lit([0, 1])))
        .select("form", "standing", prefix_hash, suffix_hash)
    )
    canonical_df = (
        blocking_keys_df.withColumn(
            "best", F.min("standing").over(Window.partitionBy("head", "tail"))
        )
        .groupBy("form")
        .agg(F.min("best").spelling.alias("canonical_type"))
    )
    return spellings_df.join(canonical_df, "form").drop("form")
