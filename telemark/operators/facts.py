"""Telemetry fact tables with flattened nested fields and additive measures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.functions.measures import is_error, share
from telemark.plans.tally import Tally

REQUEST_SUM_COLUMNS = ("request_count", "error_count", "latency_sum", "latency_count")
TOKEN_SUM_COLUMNS = ("input_tokens", "output_tokens", "total_tokens")

DAILY_USAGE_AGG = Tally(
    by=("usage_date", "sku_name", "billing_origin_product", "endpoint_name"),
    sums=("total_dbus", "record_count"),
)


def build_usage_facts(billing: DataFrame) -> DataFrame:
    """Build usage facts with `total_dbus` in billing units; `DAILY_USAGE_AGG` rows pass through."""
    if "total_dbus" in billing.columns:
        return billing
    return billing.withColumns(
        {
            "endpoint_name": F.col("usage_metadata.endpoint_name"),
            "total_dbus": F.col("usage_quantity"),
            "record_count": F.lit(1),
        }
    )


def build_request_facts(requests: DataFrame) -> DataFrame:
    """Add `model_name` and the `REQUEST_SUM_COLUMNS` to each request."""
    return requests.withColumns(
        {
            "model_name": F.col("destination_name"),
            "request_count": F.lit(1),
            "error_count": is_error("status_code").cast("int"),
            "latency_sum": F.col("latency_ms"),
            "latency_count": F.col("latency_ms").isNotNull().cast("int"),
        }
    )


def build_audit_facts(audit: DataFrame) -> DataFrame:
    """Add `user_email`, `status_code`, and a per-event count and time range to audit events."""
    return audit.withColumns(
        {
            "user_email": F.col("user_identity.email"),
            "status_code": F.col("response.status_code"),
            "event_count": F.lit(1),
            "first_time": F.col("event_time"),
            "last_time": F.col("event_time"),
        }
    )


def mean_latency() -> Column:
    """Compute a row's mean latency from its `REQUEST_SUM_COLUMNS`."""
    return share("latency_sum", "latency_count")


def sum_where(measure: str, condition: Column) -> Column:
    """Sum `measure` over the rows matching `condition`; return null if none match."""
    return F.sum(F.when(condition, F.col(measure)))


def mean_latency_where(condition: Column) -> Column:
    """Compute the mean latency over the rows matching `condition`."""
    return share(
        sum_where("latency_sum", condition), sum_where("latency_count", condition)
    )
