"""Track individual requests as the feed redelivers them.

The streaming state for each key is a few aggregates such as minima and maxima. They are independent
of arrival order, and partial aggregation reduces a burst of rows for one key before the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, expr, struct, when

from wardbook.functions.rules import STANDARD_RULES, ValidationRules
from wardbook.operators.cleaning import parse_rows, get_valid_rows
from wardbook.schemas import BIGINT, DATE, build_schema
from wardbook.storage.table import Table, get_or_create_table
from wardbook.streaming.runner import process_available_batches, upsert_stream

DEADLINE_SCHEMA = build_schema(unique_key=BIGINT, opened_on=DATE, due_on=DATE)


def track_status(
    feed: DataFrame,
    path: str,
    rules: ValidationRules = STANDARD_RULES,
    keys_per_partition: int = 50_000,
) -> Table:
    """Upsert each request's latest status: open, closed or reopened.

    The table is partitioned by key range. New keys are appended, and a redelivered key causes its
    partition to be rewritten.
    """
    request_state = (
        get_valid_rows(feed, rules)
        .groupBy("unique_key")
        .agg(
            F.max(struct("delivered_on", "source_pos", "closed_at")).alias("latest"),
            count("closed_at").alias("closures"),
            count("*").alias("times_sent"),
            F.min("delivered_on").alias("first_delivered"),
        )
    )
    status = (
        when(col("latest.closed_at").isNotNull(), "closed")
        .when(col("closures") > 0, "reopened")
        .otherwise("open")
    )
    statuses = request_state.select(
        "unique_key",
        status.alias("status"),
        "latest.closed_at",
        "times_sent",
        "first_delivered",
        col("latest.delivered_on").alias("last_delivered"),
        expr(f"unique_key DIV {keys_per_partition:d}").alias("key_range"),
    )
    return upsert_stream(
        statuses,
        get_or_create_table(statuses, path, "key_range"),
        ["key_range", "unique_key"],
    )


def alert_on_overdue(
    feed: DataFrame,
    path: str,
    days_allowed: int = 7,
    rules: ValidationRules = STANDARD_RULES,
) -> Table:
    """Append one alert for each request that is reported open and not closed by its deadline.

    Deliveries must arrive complete and in chronological order; the latest delivery date serves as
    the current event time. Deadlines that have not yet passed are stored in a separate pending table.
    """
    spark = feed.sparkSession
    delivery_date = col("delivered_on")
    alerts = Table(spark, path, DEADLINE_SCHEMA)
    pending = Table(spark, f"{path}/pending", DEADLINE_SCHEMA).create()

    # Invalid rows are grouped under a null key, so they only advance event time.
    key = when(rules.first_fault.isNull(), col("unique_key")).alias("unique_key")
    is_open = col("closed_at").isNull()
    request_state = (
        parse_rows(feed, rules)
        .groupBy(key)
        .agg(
            F.min(when(is_open, delivery_date)).alias("opened_on"),
            F.min(when(~is_open, delivery_date)).alias("closed_on"),
            F.max(delivery_date).alias("last_seen"),
        )
        .withColumn("due_on", date_add("opened_on", days_allowed))
    )

    def write_batch(updates: DataFrame, tag: str) -> None:
        unmet_deadlines = (
            updates.filter("closed_on IS NULL OR closed_on > due_on")
            .to(DEADLINE_SCHEMA)
            .dropna()
        )
        deadlines = (
            pending.read()
            .join(updates, "unique_key", "left_anti")
            .unionByName(unmet_deadlines)
        )
        is_overdue = col("due_on") < updates.agg(F.max("last_seen")).scalar()
        # Write alerts first so a retried batch can still read the previous pending deadlines.
        alerts.append(
            deadlines.filter(is_overdue).join(alerts.read(), "unique_key", "left_anti"),
            tag,
        )
        pending.overwrite(deadlines.filter(~is_overdue), tag)

    process_available_batches(request_state, alerts, write_batch, "update")
    return alerts
