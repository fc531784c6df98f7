"""Customer lifetime value and churn risk expressions, computed from card or segment feature columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.settings import EconomicAssumptions

DAYS_PER_YEAR = 365.25
# Lower bound on tenure. Without it, two purchases in one week would annualise to about a hundred.
MIN_TENURE_YEARS = 0.1


def lifetime_value(economics: EconomicAssumptions) -> Column:
    """Project margin over the horizon from annualised spend. Returns 0 unless tenure and frequency are positive."""
    tenure = F.col("tenure_days")
    frequency = F.col("frequency")
    annual_spend = (
        F.col("avg_basket")
        * frequency
        / F.greatest(tenure / DAYS_PER_YEAR, F.lit(MIN_TENURE_YEARS))
    )
    clv = annual_spend * economics.margin * economics.horizon_years
    return F.when((tenure > 0) & (frequency > 0), clv).otherwise(0.0)


def is_dormant(economics: EconomicAssumptions) -> Column:
    """Check whether the number of days since the last purchase exceeds the dormancy threshold."""
    return F.col("recency_days") > economics.dormant_after_days


def is_declining(economics: EconomicAssumptions) -> Column:
    """Check whether the monthly spend trend is below the decline threshold."""
    return F.col("trend_spend_monthly") < economics.declining_below_trend
