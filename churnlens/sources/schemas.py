"""Declared schemas of the raw source sheets and the service change feed.

Reading with a declared schema (instead of inferring one) keeps types stable
across files and lets a reader reject a file whose layout has drifted.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, TS = StringType(), LongType(), DoubleType(), TimestampType()

_SERVICE_FLAGS = (
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_tech_support",
    "streaming_tv",
    "streaming_movies",
    "streaming_music",
    "unlimited_data",
)

SOURCE_SCHEMAS: dict[str, StructType] = {
    "demographics": _schema(
        ("customer_id", S),
        ("record_count", L),
        ("gender", S),
        ("age", L),
        ("under_30", S),
        ("senior_citizen", S),
        ("married", S),
        ("dependents", S),
        ("number_of_dependents", L),
    ),
    "locations": _schema(
        ("customer_id", S),
        ("record_count", L),
        ("country", S),
        ("state", S),
        ("city", S),
        ("zip_code", L),
        ("lat_long", S),
        ("latitude", D),
        ("longitude", D),
    ),
    "services": _schema(
        ("customer_id", S),
        ("record_count", L),
        ("quarter", S),
        ("referred_a_friend", S),
        ("number_of_referrals", L),
        ("tenure_in_months", L),
        ("offer", S),
        ("phone_service", S),
        ("avg_monthly_long_distance_charges", D),
        ("multiple_lines", S),
        ("internet_service", S),
        ("internet_type", S),
        ("avg_monthly_gb_download", D),
        *((flag, S) for flag in _SERVICE_FLAGS),
        ("contract", S),
        ("paperless_billing", S),
        ("payment_method", S),
        ("monthly_charge", D),
        ("total_charges", D),
        ("total_refunds", D),
        ("total_extra_data_charges", D),
        ("total_long_distance_charges", D),
        ("total_revenue", D),
    ),
    "population": _schema(
        ("id", L),
        ("zip_code", L),
        ("population", L),
    ),
    "churn_status": _schema(
        ("customer_id", S),
        ("record_count", L),
        ("quarter", S),
        ("satisfaction_score", L),
        ("satisfaction_score_label", S),
        ("customer_status", S),
        ("churn_label", S),
        ("churn_value", L),
        ("churn_score", L),
        ("churn_score_category", S),
        ("cltv", D),
        ("cltv_category", S),
        ("churn_category", S),
        ("churn_reason", S),
    ),
    "service_updates": _schema(
        ("update_id", L),
        ("customer_id", S),
        ("op", S),
        ("effective_at", TS),
        ("loaded_at", TS),
        ("contract", S),
        ("tenure_in_months", L),
        ("monthly_charge", D),
        ("internet_type", S),
        ("payment_method", S),
        ("paperless_billing", S),
        ("offer", S),
        ("unlimited_data", S),
        ("agent_note", S),
    ),
}
