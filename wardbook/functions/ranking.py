"""Select the top-ranked value per group with an aggregate instead of a window function."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def weighted_mode(value: Column | str, weight_col: str) -> Column:
    """Return an aggregate that selects the highest-weight value; ties go to the smallest value."""
    value = col(value) if isinstance(value, str) else value
    return F.min(struct(-col(weight_col), value.alias("value"))).value
