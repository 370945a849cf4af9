"""Data quality rules for the warehouse feed, shared by checks, scoring, cleaning and streaming."""

from dataclasses import dataclass

from tallyworks.sources.schemas import CARRIERS

FEED_KEY = "shipment_id"
FEED_SEQUENCE = "ingest_seq"

# A lead time above this is more likely a date error than a slow delivery.
EXTREME_LEAD_DAYS = 30

# The quality score is critical below 90%, and on target at 95% or above.
SCORE_TARGET_PCT = 95
SCORE_THRESHOLDS = (90, SCORE_TARGET_PCT)

_UNLISTED_CARRIER_CONDITION = f"carrier NOT IN ({', '.join(map(repr, CARRIERS))})"

# SQL predicates that are true when a row violates the rule. A null result is not a violation.
ROW_RULES = {
    "missing_order_date": "order_date IS NULL",
    "missing_warehouse_city": "warehouse_city IS NULL",
    "missing_delivery_date": "delivery_date IS NULL",
    "missing_field": "order_date IS NULL OR warehouse_city IS NULL",
    "delivery_before_order": "CAST(delivery_date AS date) < order_date",
    "negative_cost": "shipping_cost < 0",
    "extreme_lead_time": f"total_days > {EXTREME_LEAD_DAYS}",
    "unlisted_carrier": _UNLISTED_CARRIER_CONDITION,
    "unknown_carrier": f"carrier IS NULL OR {_UNLISTED_CARRIER_CONDITION}",
}

# Row rules that exclude a shipment from the cleaned feed, in reporting order.
CLEANING_RULES = (
    "missing_field",
    "negative_cost",
    "unknown_carrier",
    "delivery_before_order",
)

# Display labels for the rules shown on the dashboard.
RULE_LABELS = {
    "missing_order_date": "Missing order_date",
    "missing_warehouse_city": "Missing warehouse_city",
    "missing_delivery_date": "Missing delivery_date",
    "negative_cost": "Negative shipping cost",
    "delivery_before_order": "Delivery before order date",
    "unknown_carrier": "Unknown carrier code",
    "extra_duplicate_rows": "Duplicate shipment_id",
}


@dataclass(frozen=True)
class ScoreProfile:
    """The violation counts a quality score deducts from 100%, and its rounding precision."""

    counts: tuple[str, ...]
    places: int | None


_COMMON_RULES = (
    "missing_order_date",
    "missing_warehouse_city",
    "delivery_before_order",
    "negative_cost",
)

# Alerts: each duplicated id counts only once, and a null carrier is not a violation.
ALERTING_PROFILE = ScoreProfile(
    (*_COMMON_RULES, "unlisted_carrier", "duplicate_keys"), places=3
)
# Dashboard and live score: every extra duplicate row and every null carrier is a violation.
DASHBOARD_PROFILE = ScoreProfile(
    (*_COMMON_RULES, "unknown_carrier", "extra_duplicate_rows"), places=None
)
# Full analysis: the dashboard rules plus undelivered shipments.
ANALYSIS_PROFILE = ScoreProfile(
    (*DASHBOARD_PROFILE.counts, "missing_delivery_date"), places=2
)
