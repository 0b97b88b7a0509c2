"""Data-quality reports on the raw feed and the impact of each validation rule and setting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    length,
    lit,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from wardbook.functions.parsing import parse_time, detect_time_format
from wardbook.functions.ranking import weighted_mode
from wardbook.functions.rules import STANDARD_RULES, ValidationRules
from wardbook.functions.text import clean_field
from wardbook.operators.cleaning import (
    get_key_occurrences,
    label_outcomes,
    get_parseable_rows,
    parse_rows,
)
from wardbook.schemas import RAW_FIELDS, REQUEST_COLUMNS, VALUE_COLUMNS
from wardbook.storage.scratch import materialize


def quality_by_delivery(
    feed_df: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Count rows by delivery and outcome, cleaning each delivery independently."""
    counts_df = (
        label_outcomes(feed_df, rules, scope=["delivered_on"])
        .groupBy("delivered_on", "outcome")
        .agg(count("*").alias("row_count"), F.min("source_pos").alias("first_pos"))
    )
    share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("delivered_on")
    )
    return counts_df.select(
        "delivered_on", "outcome", "row_count", share.alias("share"), "first_pos"
    )


def measure_rule_impact(
    raw_df: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Count how often each rule fails on a key's first row: overall, as first failure and as sole failure."""
    violations = rules.violations
    # A bitmask (first rule in the lowest bit) lets us select each key's first row without sorting.
    violation_mask = sum(
        is_violated.cast("int") * 2**index
        for index, is_violated in enumerate(violations.values())
    )
    first_occurrences = get_parseable_rows(raw_df, rules).groupBy("unique_key")
    first_occurrences = first_occurrences.agg(
        min_by(violation_mask, "source_pos").alias("faults")
    )

    def build_rule_stats(rule_name: str, bit: int) -> Column:
        return struct(
            lit(rule_name).alias("rule_name"),
            count("*").alias("rows_checked"),
            count_if(col("faults").bitwiseAND(bit) == bit).alias("failing"),
            count_if(col("faults") % (2 * bit) == bit).alias("failing_first"),
            count_if(col("faults") == bit).alias("failing_alone"),
        )

    rule_stats = array(
        *(
            build_rule_stats(rule_name, 2**index)
            for index, rule_name in enumerate(violations)
        )
    )
    return first_occurrences.agg(rule_stats.alias("impacts")).select(inline("impacts"))


def dedup_per_batch(
    raw_df: DataFrame, batch_size: int = 100, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Count kept, duplicate and invalid rows per batch, and kept keys that an earlier batch also kept."""
    batch_keys_df = (
        get_key_occurrences(raw_df, rules, batch_size)
        .groupBy(col("chunk_no").alias("batch_no"), "unique_key")
        .agg(
            F.min("source_pos").alias("first_pos"),
            F.max("source_pos").alias("last_pos"),
            count("*").alias("copies"),
            min_by("is_valid", "source_pos").alias("is_kept"),
        )
    )
    batch_stats_df = batch_keys_df.groupBy("batch_no").agg(
        F.min("first_pos").alias("first_pos"),
        F.max("last_pos").alias("last_pos"),
        F.sum("copies").alias("row_count"),
        F.sum(col("copies") - 1).alias("duplicates"),
        count_if(~col("is_kept")).alias("invalid"),
        count_if("is_kept").alias("kept"),
    )
    new_key_counts_df = (
        batch_keys_df.filter("is_kept")
        .groupBy("unique_key")
        .agg(F.min("batch_no").alias("batch_no"))
        .groupBy("batch_no")
        .agg(count("*").alias("debuts"))
    )
    cross_batch_duplicates = (col("kept") - coalesce("debuts", lit(0))).alias(
        "kept_before"
    )
    return batch_stats_df.join(new_key_counts_df, "batch_no", "left").select(
        *batch_stats_df.columns, cross_batch_duplicates
    )


def count_timestamp_formats(feed_df: DataFrame) -> DataFrame:
    """Count ``created_date`` formats per delivery. Strict rules reject date_only and us_12."""
    text_df = feed_df.select(
        "delivered_on", clean_field(col("created_date")).alias("text")
    )
    parsed_df = text_df.withColumn("time", parse_time(col("text")))
    time_format = detect_time_format(col("text"), col("time")).alias("layout")
    return parsed_df.groupBy("delivered_on", time_format).agg(
        count("*").alias("row_count"),
        F.min("time").alias("earliest"),
        F.max("time").alias("latest"),
    )


def profile_raw_fields(raw_df: DataFrame) -> DataFrame:
    """Profile each raw field in one scan: nulls, blanks, padding, cardinality, max length and mode."""
    text, row_count = col("text"), col("rows")
    value_counts_df = (
        raw_df.unpivot([], list(RAW_FIELDS), "field_name", "value")
        .withColumn("text", clean_field(col("value")))
        .groupBy("field_name", "text")
        .agg(count("*").alias("rows"), count_if(text != col("value")).alias("padded"))
        .withColumn("filled", when(text != "", row_count).otherwise(0))
    )
    profile_df = value_counts_df.groupBy("field_name").agg(
        F.sum(when(text.isNull(), row_count).otherwise(0)).alias("null_count"),
        F.sum(when(text == "", row_count).otherwise(0)).alias("blank_count"),
        F.sum("filled").alias("filled_count"),
        F.sum(when(text != "", col("padded")).otherwise(0)).alias("padded_count"),
        count_if(text != "").alias("distinct_count"),
        F.max(length(text)).alias("max_length"),
        weighted_mode("text", "filled").alias("top_value"),
        F.max("filled").alias("top_count"),
    )
    has_values = col("filled_count") > 0
    value_stat_columns = ("max_length", "top_value", "top_count")
    return profile_df.withColumns(
        {name: when(has_values, col(name)) for name in value_stat_columns}
    )


def find_duplicate_conflicts(
    raw_df: DataFrame, rules: ValidationRules = STANDARD_RULES
) -> DataFrame:
    """Report each duplicate key's conflicting columns and whether an invalid first row suppresses a valid one."""
    versions_df = (
        get_parseable_rows(raw_df, rules)
        .groupBy(*REQUEST_COLUMNS)
        .agg(count("*").alias("copies"), F.min("source_pos").alias("first_pos"))
        .withColumn("is_valid", rules.first_violation.isNull())
    )

    def get_name_if_conflicting(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when(is_partly_null | (F.min(name) != F.max(name)), name)

    key_stats_df = versions_df.groupBy("unique_key").agg(
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
        F.min("first_pos").alias("first_pos"),
        concat_ws(",", *map(get_name_if_conflicting, sorted(VALUE_COLUMNS))).alias(
            "differing_columns"
        ),
        (bool_or("is_valid") & ~min_by("is_valid", "first_pos")).alias(
            "valid_copy_lost"
        ),
    )
    return key_stats_df.filter(col("copies") > 1)


def draw_audit_sample(
    raw_df: DataFrame,
    rows_per_stratum: int = 50,
    seed: int = 0,
    rules: ValidationRules = STANDARD_RULES,
) -> DataFrame:
    """Draw a uniform sample of raw rows, stratified by first error, with one stratum for valid rows.

    Rows are selected by the lowest hash of their source position, so the sample is independent of
    the input's physical layout. Each task shuffles only its local top rows per stratum.
    """
    stratum = coalesce(rules.first_fault, lit("valid")).alias("stratum")
    strata_df = materialize(
        parse_rows(raw_df, rules).select("source_pos", stratum), "strata"
    )
    position_hash = xxhash64("source_pos", lit(seed))
    sample_window = Window.partitionBy("stratum").orderBy(position_hash, "source_pos")
    selected_df = strata_df.withColumn("lot", row_number().over(sample_window)).filter(
        col("lot") <= rows_per_stratum
    )
    stratum_sizes_df = strata_df.groupBy("stratum").agg(
        count("*").alias("stratum_size")
    )
    # There are only nine strata, so the selected rows are small enough to broadcast.
    sample_df = raw_df.join(
        broadcast(selected_df.join(stratum_sizes_df, "stratum")), "source_pos"
    )
    return sample_df.select("source_pos", "stratum", "stratum_size", *RAW_FIELDS)
