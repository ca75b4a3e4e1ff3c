"""SQL workload analysis: slow, read-intensive, failed and redundant queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemark.functions.grades import first_match, lookup
from telemark.functions.measures import is_true, null_to_zero, percent, share
from telemark.functions.periods import (
    DAY,
    HOUR,
    WEEK,
    filter_lookback,
    shift_time,
    time_bucket_index,
)
from telemark.functions.statements import SUGGESTIONS, detect_statement_issue
from telemark.plans.ordering import desc_sort_keys, top_n, top_n_with_row_number
from telemark.plans.runs import RunSpec, as_runs
from telemark.plans.stacking import explode_variants
from telemark.session import materialize, repartition_small_input

COST_PER_MS = 0.0001
HIGH_PRIORITY_THRESHOLD_MS = 30_000
# Statement prefix lengths for query patterns, failure grouping and stored findings.
PATTERN_LENGTH = 80
FAILURE_TEXT_LENGTH = 100
FINDING_TEXT_LENGTH = 500

DEFAULT_RECOMMENDATION = (
    "No common fault shows in the text: check the plan for skew and missing pruning."
)

_METRIC_COLUMNS = (
    "execution_duration_ms",
    "read_bytes",
    "read_rows",
    "produced_rows",
    "read_files",
    "spilled_local_bytes",
    "from_result_cache",
)


@dataclass(frozen=True)
class _RankingSpec:
    """A top-N query ranking: filter by `status` if set, group by `names` and sort on `by`."""

    status: str | None
    names: tuple[str, ...]
    measures: tuple[str, ...]
    by: str
    limit: int

    def covers(self) -> Column:
        return _has_status(self.status) if self.status else F.lit(True)

    def leaders(self, totals: DataFrame, limit: int) -> DataFrame:
        sort_keys = desc_sort_keys(self.by, *self.names)
        return top_n(totals.select(*self.names, *self.measures), limit, sort_keys)

    def of_day(
        self, query_history: DataFrame, as_of: datetime, limit: int
    ) -> DataFrame:
        matching_queries = _get_last_day_queries(query_history, as_of).filter(
            self.covers()
        )
        return self.leaders(
            _aggregate_query_metrics(matching_queries, self.names), limit
        )


_PATTERN_RANKING = _RankingSpec(
    "FINISHED",
    ("query_pattern", "statement_type"),
    (
        "execution_count",
        "avg_duration_ms",
        "total_bytes_read",
        "avg_bytes_read",
        "total_spilled_bytes",
    ),
    by="total_bytes_read",
    limit=15,
)
_FAILURE_RANKING = _RankingSpec(
    "FAILED",
    ("query_text", "executed_by", "error_message"),
    ("failure_count",),
    by="failure_count",
    limit=10,
)
_USER_RANKING = _RankingSpec(
    None,
    ("executed_by",),
    ("query_count", "total_duration_ms", "total_bytes_read", "avg_duration_ms"),
    by="total_bytes_read",
    limit=10,
)


def query_pattern() -> Column:
    """Return the statement prefix used to group similar queries."""
    return F.substring("statement_text", 1, PATTERN_LENGTH)


def get_expensive_queries(
    query_history: DataFrame, run_spec: RunSpec, *, limit: int = 20
) -> DataFrame:
    """Return the last day's slowest finished queries, with their rank in `position`."""
    runs = as_runs(run_spec)
    sort_keys = desc_sort_keys("total_duration_ms", "statement_id")

    def keep_slowest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return top_n(df, limit, sort_keys, keys)

    finished = query_history.filter(
        _has_status("FINISHED") & (F.col("total_duration_ms") > 0)
    )
    slowest = runs.trailing(finished, "start_time", DAY, keep_slowest)
    return top_n_with_row_number(slowest, limit, sort_keys, runs.keys).select(
        *runs.keys,
        "position",
        "statement_id",
        "statement_text",
        "executed_by",
        "start_time",
        "execution_status",
        "total_duration_ms",
        *_METRIC_COLUMNS,
        F.col("compute.type").alias("compute_type"),
        "compute.warehouse_id",
    )


def build_slow_query_findings(
    query_history: DataFrame, run_spec: RunSpec, *, limit: int = 5
) -> DataFrame:
    """Build high-priority findings for the slowest queries, without suggestions or cost estimates."""
    return _with_finding_columns(
        get_expensive_queries(query_history, run_spec, limit=limit)
    ).select(
        *as_runs(run_spec).keys,
        "position",
        "query_id",
        "query_text",
        "duration_ms",
        F.lit(0.0).alias("estimated_cost"),
        F.lit("HIGH").alias("priority"),
    )


def build_query_findings(expensive_queries: DataFrame) -> DataFrame:
    """Add an estimated cost, priority and suggestion to the output of `get_expensive_queries`."""
    suggestion = F.coalesce(lookup("issue", SUGGESTIONS), F.lit(DEFAULT_RECOMMENDATION))
    return (
        _with_finding_columns(expensive_queries)
        .withColumn("issue", detect_statement_issue())
        .select(
            "position",
            "query_id",
            "query_text",
            "executed_by",
            "start_time",
            "duration_ms",
            *_METRIC_COLUMNS,
            "compute_type",
            "warehouse_id",
            (F.col("duration_ms") * COST_PER_MS).alias("estimated_cost"),
            first_match(
                {"HIGH": F.col("duration_ms") > HIGH_PRIORITY_THRESHOLD_MS}, "MEDIUM"
            ).alias("priority"),
            suggestion.alias("optimization_suggestion"),
            "statement_text",
        )
    )


def build_query_recommendations(query_history: DataFrame) -> DataFrame:
    """Return the issue, estimated cost, priority and suggestion for each distinct statement."""
    # Detect issues before deduplicating so that the statement text is never shuffled.
    issue = detect_statement_issue().alias("issue")
    classified = repartition_small_input(query_history).select(
        "statement_id", issue, "total_duration_ms"
    )
    duration = F.col("total_duration_ms")
    priority_rules = {
        "LOW": F.col("issue").isNull(),
        "HIGH": duration > HIGH_PRIORITY_THRESHOLD_MS,
    }
    return classified.distinct().select(
        "statement_id",
        "issue",
        (duration * COST_PER_MS).alias("estimated_cost"),
        first_match(priority_rules, "MEDIUM").alias("priority"),
        lookup("issue", SUGGESTIONS).alias("suggestion"),
    )


def query_patterns(
    query_history: DataFrame, as_of: datetime, *, limit: int = _PATTERN_RANKING.limit
) -> DataFrame:
    """Return the last day's top query patterns by bytes read."""
    return _PATTERN_RANKING.of_day(query_history, as_of, limit)


def failed_queries(
    query_history: DataFrame, as_of: datetime, *, limit: int = _FAILURE_RANKING.limit
) -> DataFrame:
    """Return the last day's most frequent failures, grouped by statement prefix, user and error."""
    return _FAILURE_RANKING.of_day(query_history, as_of, limit)


def top_query_users(
    query_history: DataFrame, as_of: datetime, *, limit: int = _USER_RANKING.limit
) -> DataFrame:
    """Return the last day's top users by bytes read."""
    return _USER_RANKING.of_day(query_history, as_of, limit)


def compute_daily_rankings(
    query_history: DataFrame, as_of: datetime
) -> list[DataFrame]:
    """Compute `query_patterns`, `failed_queries` and `top_query_users` in one scan and aggregation."""
    rankings = {
        "patterns": _PATTERN_RANKING,
        "failures": _FAILURE_RANKING,
        "users": _USER_RANKING,
    }
    group_cols = list(
        dict.fromkeys(name for ranking in rankings.values() for name in ranking.names)
    )
    ranking_variants = explode_variants(
        "ranking",
        {
            label: {
                "is_covered": ranking.covers(),
                **{
                    name: F.when(F.lit(name in ranking.names), F.col(name))
                    for name in group_cols
                },
            }
            for label, ranking in rankings.items()
        },
    )
    exploded = _get_last_day_queries(query_history, as_of).select(
        ranking_variants, "total_duration_ms", "read_bytes", "spilled_local_bytes"
    )
    sort_metric = F.coalesce(
        *(
            F.when(F.col("ranking") == label, F.col(ranking.by))
            for label, ranking in rankings.items()
        )
    )
    totals = _aggregate_query_metrics(
        exploded.filter("is_covered"), ["ranking", *group_cols]
    ).withColumn("weight", sort_metric)
    max_limit = max(ranking.limit for ranking in rankings.values())
    top_rows = materialize(
        top_n(totals, max_limit, desc_sort_keys("weight", *group_cols), ["ranking"])
    )
    return [
        ranking.leaders(top_rows.filter(F.col("ranking") == label), ranking.limit)
        for label, ranking in rankings.items()
    ]


def query_cost_by_user(
    query_history: DataFrame, as_of: datetime, *, lookback: timedelta = WEEK
) -> DataFrame:
    """Compute query cost and failure rate per user over `lookback` (one week by default)."""
    failed_count = F.count_if(_has_status("FAILED"))
    cost = null_to_zero(F.sum("total_duration_ms")) * COST_PER_MS
    return (
        filter_lookback(query_history, "start_time", as_of, lookback)
        .groupBy("executed_by")
        .agg(
            F.count("*").alias("query_count"),
            failed_count.alias("failed_count"),
            percent(failed_count, F.count("*")).alias("failure_rate_pct"),
            cost.alias("total_cost"),
            share(cost, F.count("*")).alias("avg_cost"),
        )
    )


def find_query_cache_candidates(
    query_history: DataFrame, *, lifetime: timedelta = HOUR
) -> DataFrame:
    """Find uncached reads repeated within the cache `lifetime`, with avoidable time and bytes."""
    return find_avoidable_reads(query_history, lifetime=lifetime).drop("statement_id")


def find_avoidable_reads(
    query_history: DataFrame, *, lifetime: timedelta = HOUR
) -> DataFrame:
    """Like `find_query_cache_candidates`, but include each query's earliest `statement_id`.

    Executions are grouped into time buckets of length `lifetime`, so all but the first in a
    bucket fall within the cache TTL of an earlier execution. Only the first must be compared
    with the previous bucket, which avoids sorting individual executions even for hot queries.
    """
    statement_keys = ("workspace_id", "statement_text")
    avoidable_metrics = {
        "avoidable_count": F.lit(1),
        "avoidable_ms": null_to_zero("total_duration_ms"),
        "avoidable_bytes": null_to_zero("read_bytes"),
    }
    reads = (
        query_history.filter(
            _has_status("FINISHED") & (F.col("statement_type") == "SELECT")
        )
        .dropna(subset=[*statement_keys, "start_time"])
        .select(
            *statement_keys,
            "start_time",
            "statement_id",
            *(
                F.when(F.col("from_result_cache"), 0).otherwise(value).alias(name)
                for name, value in avoidable_metrics.items()
            ),
        )
        .distinct()
    )
    buckets = reads.groupBy(
        *statement_keys, time_bucket_index("start_time", lifetime).alias("bucket")
    ).agg(
        F.count("*").alias("execution_count"),
        F.min(F.struct("start_time", "statement_id", *avoidable_metrics)).alias(
            "opener"
        ),
        F.max("start_time").alias("last_start"),
        *(F.sum(name).alias(name) for name in avoidable_metrics),
    )
    previous_start = F.lag("last_start").over(
        Window.partitionBy(*statement_keys).orderBy("bucket")
    )
    is_cache_cold = ~is_true(
        F.col("opener.start_time") <= shift_time(previous_start, lifetime)
    )
    totals = (
        buckets.withColumn("needed", F.when(is_cache_cold, F.col("opener")))
        .groupBy(*statement_keys)
        .agg(
            F.sum("execution_count").alias("execution_count"),
            *(
                F.sum(F.col(name) - null_to_zero(f"needed.{name}")).alias(name)
                for name in avoidable_metrics
            ),
            F.min("opener")["statement_id"].alias("statement_id"),
        )
    )
    return totals.filter(F.col("avoidable_count") > 0)


def _get_last_day_queries(query_history: DataFrame, as_of: datetime) -> DataFrame:
    return filter_lookback(query_history, "start_time", as_of, DAY).withColumns(
        {
            "query_pattern": query_pattern(),
            "query_text": F.substring("statement_text", 1, FAILURE_TEXT_LENGTH),
        }
    )


def _aggregate_query_metrics(queries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the metrics for all rankings. Spark prunes any that are not selected."""
    return queries.groupBy(*keys).agg(
        *(
            F.count("*").alias(name)
            for name in ("execution_count", "failure_count", "query_count")
        ),
        F.sum("total_duration_ms").alias("total_duration_ms"),
        F.avg("total_duration_ms").alias("avg_duration_ms"),
        F.sum("read_bytes").alias("total_bytes_read"),
        F.avg("read_bytes").alias("avg_bytes_read"),
        F.sum("spilled_local_bytes").alias("total_spilled_bytes"),
    )


def _has_status(status: str) -> Column:
    return F.col("execution_status") == status


def _with_finding_columns(expensive_queries: DataFrame) -> DataFrame:
    return expensive_queries.withColumns(
        {
            "query_id": F.col("statement_id"),
            "query_text": F.substring("statement_text", 1, FINDING_TEXT_LENGTH),
            "duration_ms": F.col("total_duration_ms").cast("double"),
        }
    )
