"""Address-level reports. Data can be skewed: one address may have a large share of all requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    size,
    sort_array,
    struct,
    trunc,
    when,
    xxhash64,
)

from wardbook.functions.geo import ADDRESS_COLUMNS, has_valid_location
from wardbook.functions.times import (
    utc_date,
    hours_between,
    month_index,
    utc_month_start,
)
from wardbook.operators.ordering import with_previous_row
from wardbook.storage.scratch import materialize


def repeat_complaints(requests: DataFrame, within_hours: int = 720) -> DataFrame:
    """Find requests created soon after the previous one with the same type and address closed."""
    group_columns = [*ADDRESS_COLUMNS, "complaint_type"]
    sort_columns = [*group_columns, "created_at", "unique_key"]
    lagged_df = with_previous_row(
        requests.filter(has_valid_location()).select(*sort_columns, "closed_at"),
        sort_columns,
    )
    previous = col("previous")
    is_same_group = struct(*group_columns) == struct(
        *(previous[name].alias(name) for name in group_columns)
    )
    hours_since_close = hours_between(previous.closed_at, "created_at")
    is_repeat = (previous.closed_at >= previous.created_at) & hours_since_close.between(
        0, within_hours
    )
    return lagged_df.filter(is_same_group & is_repeat).select(
        "unique_key",
        "complaint_type",
        previous.unique_key.alias("previous_key"),
        hours_since_close.alias("hours_since_close"),
    )


def chronic_addresses(requests: DataFrame, min_months: int = 3) -> DataFrame:
    """Find streaks of at least ``min_months`` consecutive months with complaints at an address.

    Requests are pre-aggregated by month and type to bound each address's window partition.
    """
    month = trunc(utc_date("created_at"), "month").alias("month")
    monthly_counts = (
        requests.filter(has_valid_location())
        .groupBy(*ADDRESS_COLUMNS, month, "complaint_type")
        .agg(count("*").alias("requests"))
    )
    # Gaps and islands: month index minus rank is constant across consecutive months.
    month_rank = dense_rank().over(
        Window.partitionBy(*ADDRESS_COLUMNS).orderBy("month")
    )
    streaks = (
        monthly_counts.withColumn("streak", month_index("month") - month_rank)
        .groupBy(*ADDRESS_COLUMNS, "streak")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            (month_index(F.max("month")) - month_index(F.min("month")) + 1).alias(
                "month_count"
            ),
            F.sum("requests").alias("complaint_count"),
            count_distinct("complaint_type").alias("type_count"),
        )
    )
    return streaks.filter(col("month_count") >= min_months).drop("streak")


def type_cooccurrence(requests: DataFrame, min_shared_addresses: int = 5) -> DataFrame:
    """Return pairs of complaint types that co-occur at the same addresses, with their lift.

    To avoid a self-join, each address is reduced to its set of types, excluding those too rare to
    qualify, so its size is bounded by the number of distinct types. Identical sets are merged and
    weighted, and partial aggregation means each task shuffles only one count per pair of types.
    """
    valid_df = requests.filter(has_valid_location() & (col("complaint_type") != ""))
    address_types = materialize(
        valid_df.select(*ADDRESS_COLUMNS, "complaint_type").distinct(), "presence"
    )
    type_support = address_types.groupBy("complaint_type").agg(
        count("*").alias("addresses")
    )
    frequent_types = materialize(
        type_support.filter(col("addresses") >= min_shared_addresses), "types"
    )
    type_sets = (
        address_types.join(frequent_types, "complaint_type", "left_semi")
        .groupBy(*ADDRESS_COLUMNS)
        .agg(sort_array(collect_list("complaint_type")).alias("types"))
        .filter(size("types") > 1)
        .groupBy("types")
        .agg(count("*").alias("weight"))
    )
    remaining_types = F.slice("types", col("index") + 2, size("types"))
    pair_counts = (
        type_sets.select("*", posexplode("types").alias("index", "type_a"))
        .select("weight", "type_a", explode(remaining_types).alias("type_b"))
        .groupBy("type_a", "type_b")
        .agg(F.sum("weight").alias("shared_addresses"))
        .filter(col("shared_addresses") >= min_shared_addresses)
    )
    address_count = address_types.agg(count_distinct(*ADDRESS_COLUMNS)).scalar()
    support_product = col("addresses_a").cast("double") * col("addresses_b")
    lift = col("shared_addresses").cast("double") * address_count / support_product
    return (
        pair_counts.join(frequent_types.toDF("type_a", "addresses_a"), "type_a")
        .join(frequent_types.toDF("type_b", "addresses_b"), "type_b")
        .select(*pair_counts.columns, "addresses_a", "addresses_b", lift.alias("lift"))
    )


def approx_distinct_addresses(
    requests: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate distinct addresses per borough and month; a null month marks the borough total.

    The total is the union of the monthly HyperLogLog sketches, so one pass computes both.
    At 14 bits the standard error is 0.8%.
    """
    sketch = hll_sketch_agg(xxhash64(*ADDRESS_COLUMNS), precision_bits).alias("sketch")
    monthly_sketches = (
        requests.filter(has_valid_location())
        .groupBy("borough", utc_month_start("created_at").alias("month"))
        .agg(count("*").alias("request_count"), sketch)
    )
    return monthly_sketches.groupingSets(
        [["borough", "month"], ["borough"]], "borough", "month"
    ).agg(
        F.sum("request_count").alias("request_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("address_estimate"),
    )


def frequent_addresses(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find addresses that account for at least ``min_share`` of requests with a valid location.

    A heavy-hitter sketch yields at most ``2 / min_share`` candidates with no false negatives. A
    second scan counts only those, so the long tail of addresses is never shuffled.
    """
    hashed_df = requests.filter(has_valid_location()).withColumn(
        "digest", xxhash64(*ADDRESS_COLUMNS)
    )
    sketch = hashed_df.stat.freqItems(["digest"], min_share / 2)
    candidates = sketch.select(explode("digest_freqItems").alias("candidate"))
    joined_df = hashed_df.join(
        broadcast(candidates), col("digest") == col("candidate"), "left"
    )
    is_candidate = col("candidate").isNotNull()
    counts = (
        joined_df.groupBy(
            *(when(is_candidate, col(name)).alias(name) for name in ADDRESS_COLUMNS)
        )
        .agg(count("*").alias("request_estimate"))
        .withColumn(
            "located_total", F.sum("request_estimate").over(Window.partitionBy())
        )
    )
    is_frequent = col("request_estimate") / col("located_total") >= min_share
    return counts.filter(col("latitude").isNotNull() & is_frequent)
