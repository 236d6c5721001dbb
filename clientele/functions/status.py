"""Business rules of the product: value segments and activity statuses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value segments from highest to lowest, and the spend each needs (inclusive);
# below the last threshold a customer is OCCASIONAL.
SEGMENTS = ("VIP", "HIGH_VALUE", "FREQUENT", "REGULAR", "OCCASIONAL")
SEGMENT_THRESHOLDS = (100000.0, 75000.0, 50000.0, 25000.0)

# Documented activity status by days since the last activity: up to 90 days ACTIVE,
# 91 to 365 DORMANT, above 365 CHURNED; no activity at all is NO_ACTIVITY.
ACTIVITY_STATUSES = ("ACTIVE", "DORMANT", "CHURNED", "NO_ACTIVITY")
ACTIVE_MAX_DAYS = 90
DORMANT_MAX_DAYS = 365

# Recency status of the original build: under 30 days ACTIVE, under 90 AT_RISK,
# otherwise (or with no activity) INACTIVE.
RECENCY_STATUSES = ("ACTIVE", "AT_RISK", "INACTIVE")
RECENT_DAYS = 30
AT_RISK_DAYS = 90


def spend_segment(spend: Column | str, thresholds: Sequence[float] = SEGMENT_THRESHOLDS) -> Column:
    """Segment for a (rounded) spend; a spend exactly at a threshold takes the
    higher segment."""
    if len(thresholds) != len(SEGMENTS) - 1:
        raise ValueError(f"need {len(SEGMENTS) - 1} thresholds, got {len(thresholds)}")
    if any(a <= b for a, b in zip(thresholds, thresholds[1:])):
        raise ValueError("thresholds must be strictly decreasing")
    s = F.col(spend) if isinstance(spend, str) else spend
    expr = F.when(s >= F.lit(float(thresholds[0])), F.lit(SEGMENTS[0]))
    for t, label in zip(thresholds[1:], SEGMENTS[1:-1]):
        expr = expr.when(s >= F.lit(float(t)), F.lit(label))
    return expr.otherwise(F.lit(SEGMENTS[-1]))


def activity_status(days_since: Column) -> Column:
    """Documented status from days since the last activity (null: no activity).
    A negative number of days (activity after the reporting date) is ACTIVE."""
    return (
        F.when(days_since.isNull(), F.lit("NO_ACTIVITY"))
        .when(days_since <= ACTIVE_MAX_DAYS, F.lit("ACTIVE"))
        .when(days_since <= DORMANT_MAX_DAYS, F.lit("DORMANT"))
        .otherwise(F.lit("CHURNED"))
    )


def recency_status(days_since: Column) -> Column:
    """Recency status of the original build from days since the last activity."""
    return (
        F.when(days_since.isNull(), F.lit("INACTIVE"))
        .when(days_since < RECENT_DAYS, F.lit("ACTIVE"))
        .when(days_since < AT_RISK_DAYS, F.lit("AT_RISK"))
        .otherwise(F.lit("INACTIVE"))
    )
