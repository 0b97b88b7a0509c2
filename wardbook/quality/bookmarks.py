"""Measure data loss caused by future-dated rows in nightly incremental loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    when,
)

from wardbook.functions.rules import STANDARD_RULES, ValidationRules
from wardbook.functions.times import utc_date
from wardbook.operators.cleaning import clean_rows, exclude_stored_keys
from wardbook.storage.ledger import (
    Bookmark,
    is_after_bookmark,
    position,
    bookmark_position,
)
from wardbook.storage.scratch import materialize


def measure_bookmark_loss(
    feed_df: DataFrame,
    existing_df: DataFrame,
    bookmark: Bookmark | None,
    rules: ValidationRules = STANDARD_RULES,
) -> DataFrame:
    """Count the requests skipped each night because a future-dated row advanced the bookmark.

    Simulates two bookmark strategies, ordinary and guarded, without modifying any table. Under the
    guarded strategy, a row created after its delivery date is loaded but does not advance the
    bookmark. ``skipped_count`` is the number of keys that the guarded strategy inserts that night
    and the ordinary one never does. ``blocking_key`` is the ordinary bookmark's key on nights when
    the two bookmarks differ.
    """
    clean_df = clean_rows(feed_df, rules, ["delivered_on"])
    clean_df = materialize(
        clean_df.select("delivered_on", "unique_key", "created_at"), "clean"
    )
    is_future = utc_date("created_at") > col("delivered_on")
    all_deliveries_df = clean_df.unionByName(
        feed_df.select("delivered_on"), allowMissingColumns=True
    )
    nights_df = all_deliveries_df.groupBy("delivered_on").agg(
        count_if(is_future).alias("future_rows"),
        F.max(when(col("unique_key").isNotNull(), position())).alias("ordinary"),
        F.max(when(~is_future, position())).alias("guarded"),
    )
    # There is one row per calendar day, so the unpartitioned window and the broadcast stay small.
    preceding_window = Window.orderBy("delivered_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    starting_bookmarks = {
        strategy: greatest(
            F.max(strategy).over(preceding_window), bookmark_position(bookmark)
        )
        for strategy in ("ordinary", "guarded")
    }
    nights_df = materialize(nights_df.withColumns(starting_bookmarks), "nights")

    eligible_df = clean_df.join(broadcast(nights_df), "delivered_on").filter(
        is_after_bookmark(col("guarded"))
    )
    keys_df = eligible_df.groupBy("unique_key").agg(
        F.min("delivered_on").alias("delivered_on"),
        bool_or(is_after_bookmark(col("ordinary"))).alias("loads_anyway"),
    )
    skipped_df = (
        exclude_stored_keys(keys_df.filter(~col("loads_anyway")), existing_df)
        .groupBy("delivered_on")
        .count()
    )
    is_blocked = ~col("ordinary").eqNullSafe(col("guarded"))
    return nights_df.join(skipped_df, "delivered_on", "left").select(
        "delivered_on",
        "future_rows",
        coalesce("count", lit(0)).alias("skipped_count"),
        when(is_blocked, col("ordinary.unique_key")).alias("blocking_key"),
    )
