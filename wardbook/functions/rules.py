"""Data quality rules that a parsed request must pass before it is stored."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from wardbook.functions.geo import CITY_BOUNDS, BoundingBox

# The city's five boroughs.
BOROUGHS = ("BRONX", "BROOKLYN", "MANHATTAN", "QUEENS", "STATEN ISLAND")

# Row error codes, in reporting order. Parse errors mark unparseable rows; validation errors mark
# rows that parse but violate a rule.
PARSE_ERRORS = ("bad_key", "bad_created", "bad_closed")
VALIDATION_ERRORS = (
    "nonpositive_key",
    "bad_borough",
    "out_of_bounds",
    "closed_before_created",
    "blank_type",
)


@dataclass(frozen=True)
class ValidationRules:
    """Configuration for parsing and validating raw rows."""

    boroughs: tuple[str, ...] = BOROUGHS
    box: BoundingBox = CITY_BOUNDS
    strict_times: bool = False
    require_type: bool = True

    @cached_property
    def violations(self) -> dict[str, Column]:
        """Violation predicates by rule name, in reporting order. Never null for a parseable row."""
        borough = col("borough")
        closed_at = col("closed_at")
        latitude = col("latitude")
        longitude = col("longitude")
        has_coordinates = latitude.isNotNull() & longitude.isNotNull()
        return {
            "nonpositive_key": col("unique_key") <= 0,
            "bad_borough": borough.isNotNull() & ~borough.isin(*self.boroughs),
            "out_of_bounds": has_coordinates & ~self.box.contains(latitude, longitude),
            "closed_before_created": closed_at.isNotNull()
            & (closed_at < col("created_at")),
            "blank_type": (col("complaint_type") == "") & lit(self.require_type),
        }

    @cached_property
    def first_violation(self) -> Column:
        """The name of the first rule that a parseable row violates, or null."""
        return coalesce(
            *(when(is_violated, name) for name, is_violated in self.violations.items())
        )

    @cached_property
    def first_fault(self) -> Column:
        """The row's ``parse_fault`` if set, otherwise its first violation; null for a valid row."""
        return coalesce("parse_fault", self.first_violation)

    def known_borough(self, borough: Column) -> Column:
        """Return the parsed borough if it is in the allowed list, otherwise null."""
        return when(borough.isin(*self.boroughs), borough)


STANDARD_RULES = ValidationRules()

# For tables that must match older loaders, which reject date-only and 12-hour timestamps and
# accept requests with no complaint type.
LEGACY_RULES = ValidationRules(strict_times=True, require_type=False)
