"""Shared definitions for the nutrition study: measures, income groups and filters for valid grouping keys."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from tallyframe.functions.categories import is_present

MEASURES = ("severe_wasting", "wasting", "overweight", "stunting", "underweight")
UNDERNUTRITION_MEASURES = ("severe_wasting", "wasting", "stunting", "underweight")
TREND_MEASURES = ("stunting", "wasting", "underweight")

# Labels for income classes 0 to 3.
INCOME_GROUPS = (
    "Low Income",
    "Lower Middle Income",
    "Upper Middle Income",
    "High Income",
)

# Years shown in the report's trend section.
REPORT_YEARS = (2010, 2011, 2012, 2013, 2018, 2019)

# Distribution charts range from 0 to these percentages; out-of-range values are excluded.
CHART_LIMITS = {
    "stunting": 60.0,
    "underweight": 60.0,
    "wasting": 30.0,
    "overweight": 30.0,
}


def has_income_group() -> Column:
    """True for rows whose income class is one of the four known classes."""
    return col("income_class").between(0, len(INCOME_GROUPS) - 1)


def has_country_code() -> Column:
    """True for surveys whose country code is neither null nor empty."""
    return is_present("iso", "")
