"""Streaming jobs over the weekly feed: variance bridge, unit status and report lateness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybridge.operators.feed import (
    UNIT_PARTITION_KEY,
    REPORT_VERSION,
    UNIT_KEY,
    UNIT_WEEK_KEY,
)
from tallybridge.operators.groups import Keys, aggregate, with_columns
from tallybridge.operators.variance import (
    BRIDGE_TERMS,
    EFFECT_COLUMNS,
    VARIANCE_EXPR,
    aggregate_bridge_totals,
)
from tallybridge.sources.frames import to_report
from tallybridge.sources.store import Partitions, Revision, Store
from tallybridge.streaming.runner import follow, replay_table

_NETWORK_WEEK_KEY = ("network_id", "week_num")
_SUBMISSION_WEEK_KEY = ("network_id", "submission_week")
_VERSION_COLUMNS = ("report_id", "reported_at")
_RATE_COLUMNS = ("plan_rate", "actual_rate")
_ADDITIVE_COLUMNS = ("plan_volume", "actual_volume", "plan_cost", "actual_cost")
_BOOKED_COLUMNS = (*_VERSION_COLUMNS, *_RATE_COLUMNS, *_ADDITIVE_COLUMNS)


def follow_variance_bridge(
    reports: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each network's weekly variance bridge in ``bridge``.

    ``journal`` is an append-only ledger: a correction adds a reversal of the report it supersedes
    and an entry for itself. Each micro-batch looks up superseded reports in its own week
    partitions, appends its entries and upserts the affected bridge rows.
    """

    def process_batch(revision: Revision, batch_df: DataFrame) -> None:
        week_partitions = Partitions.of(batch_df, "week_num")

        def read_matching_rows(table_name: str, join_key: Keys) -> DataFrame:
            return revision.read(table_name, week_partitions).join(
                batch_df.select(*join_key).distinct(), [*join_key], "semi"
            )

        candidates_df = with_columns(batch_df, booked="false")
        if "journal" in revision.tables:
            booked_df = read_matching_rows("journal", UNIT_WEEK_KEY).selectExpr(
                *batch_df.columns, "true AS booked"
            )
            candidates_df = candidates_df.unionByName(booked_df)
        entries_df = revision.append(
            "journal", _build_journal_entries(candidates_df), week_partitions
        )
        totals_df = aggregate_bridge_totals(
            entries_df, _NETWORK_WEEK_KEY, empty_as_zero=True, units="sum(sign)"
        )
        if "bridge" in revision.tables:
            totals_df = totals_df.unionByName(
                read_matching_rows("bridge", _NETWORK_WEEK_KEY).select(
                    totals_df.columns
                )
            )
        revision.upsert(
            "bridge",
            _aggregate_bridge_changes(totals_df),
            _NETWORK_WEEK_KEY,
            week_partitions,
        )

    return follow(
        "variance_bridge",
        reports.select(*UNIT_WEEK_KEY, *_BOOKED_COLUMNS),
        store,
        process_batch,
        every,
    )


def stream_variance_bridge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the weekly feed and return each network's weekly bridge over its latest reports."""
    store = Store.for_job(spark, output_dir, "stream_variance_bridge")
    reports = replay_table(
        data_dir, "unit_weekly", store, *UNIT_WEEK_KEY, *_BOOKED_COLUMNS
    )
    follow_variance_bridge(reports, store).awaitTermination()
    return to_report(store.read("bridge"))


def follow_unit_status(
    reports: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert ``standings`` and append to ``churn_alerts`` when a unit is first seen inactive.

    Each unit's state keeps the timestamp of the micro-batch that raised its alert, which prevents
    duplicate alerts in later batches. Spark checkpoints that timestamp and reuses it on retry.
    """

    def process_batch(revision: Revision, updates_df: DataFrame) -> None:
        revision.upsert("standings", updates_df.drop("is_new"), UNIT_KEY)
        revision.append(
            "churn_alerts", updates_df.filter("is_new").drop("is_new", "report")
        )

    # Field order matters: structs compare field by field, so max() picks the unit's latest report.
    report_fields_sql = f"week_num, reported_at, report_id, region, active_flag, {VARIANCE_EXPR} AS variance"
    status_df = aggregate(
        with_columns(reports, seen_at="current_timestamp()"),
        UNIT_PARTITION_KEY,
        report=f"max(struct({report_fields_sql}))",
        first_inactive_week="min(if(NOT active_flag, week_num, NULL))",
        alerted_at="min(if(NOT active_flag, seen_at, NULL))",
    )
    flagged_df = with_columns(status_df, is_new="alerted_at = current_timestamp()")
    return follow("unit_status", flagged_df, store, process_batch, every)


def stream_unit_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the weekly feed and return each unit's latest status and churn alert count."""
    store = Store.for_job(spark, output_dir, "stream_unit_status")
    status_columns = ("region", "active_flag", "plan_cost", "actual_cost")
    reports = replay_table(
        data_dir,
        "unit_weekly",
        store,
        *UNIT_WEEK_KEY,
        *_VERSION_COLUMNS,
        *status_columns,
    )
    follow_unit_status(reports, store).awaitTermination()
    alert_counts_df = aggregate(store.read("churn_alerts"), UNIT_KEY, alerts="count(*)")
    return (
        store.read("standings")
        .join(alert_counts_df, list(UNIT_KEY), "left")
        .selectExpr(
            *UNIT_KEY,
            "report.week_num AS last_week",
            "report.region",
            "report.active_flag",
            "double(report.variance) AS cost_variance",
            "first_inactive_week",
            "zeroifnull(alerts) AS alerts",
        )
    )


def follow_feed_lateness(
    reports: DataFrame, store: Store, every: str | None = None, deadline_days: int = 14
) -> StreamingQuery:
    """Incrementally update the report counts in ``lateness``.

    A report is late if submitted ``deadline_days`` or more after the start of its week. Every
    report ID stays in state, so duplicates are dropped no matter how late they arrive.
    """

    def process_batch(revision: Revision, updates_df: DataFrame) -> None:
        revision.upsert("lateness", updates_df, _SUBMISSION_WEEK_KEY)

    submissions_df = reports.selectExpr(
        "report_id",
        "network_id",
        "trunc(date(reported_at), 'week') AS submission_week",
        "datediff(date(reported_at), week_start) AS age_days",
    )
    lateness_df = aggregate(
        submissions_df.dropDuplicates(["report_id"]),
        _SUBMISSION_WEEK_KEY,
        reports="count(*)",
        late_reports=f"count_if(age_days >= {deadline_days:d})",
        undated_reports="count_if(age_days IS NULL)",
        max_age_days="max(age_days)",
    )
    return follow("feed_lateness", lateness_df, store, process_batch, every)


def stream_feed_lateness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the weekly feed and return total and late report counts per submission week."""
    store = Store.for_job(spark, output_dir, "stream_feed_lateness")
    reports = replay_table(
        data_dir, "unit_weekly", store, *_VERSION_COLUMNS, "network_id", "week_start"
    )
    follow_feed_lateness(reports, store).awaitTermination()
    return store.read("lateness")


def _build_journal_entries(candidates_df: DataFrame) -> DataFrame:
    """For each unit-week with a new latest report, emit it and a reversal of any booked report."""
    latest_report_sql = (
        f"max_by(struct({', '.join(_BOOKED_COLUMNS)}), {REPORT_VERSION})"
    )
    changed_df = aggregate(
        candidates_df,
        UNIT_WEEK_KEY,
        latest=latest_report_sql,
        replaced=f"{latest_report_sql} FILTER (WHERE booked)",
    ).filter("NOT latest.report_id <=> replaced.report_id")
    entries_df = changed_df.selectExpr(
        *UNIT_WEEK_KEY, "stack(2, 1, latest, -1, replaced) AS (sign, report)"
    )
    return entries_df.filter("report IS NOT NULL").selectExpr(
        *UNIT_WEEK_KEY,
        "sign",
        *(f"report.{name}" for name in (*_VERSION_COLUMNS, *_RATE_COLUMNS)),
        *(
            f"if(sign > 0, report.{name}, -report.{name}) AS {name}"
            for name in _ADDITIVE_COLUMNS
        ),
    )


def _aggregate_bridge_changes(changes_df: DataFrame) -> DataFrame:
    sum_exprs = {name: f"sum({name})" for name in ("units", *BRIDGE_TERMS)}
    cost_exprs = ("plan_cost", "actual_cost", f"{VARIANCE_EXPR} AS total_variance")
    weekly_totals_df = aggregate(changes_df, _NETWORK_WEEK_KEY, **sum_exprs)
    return weekly_totals_df.selectExpr(
        *_NETWORK_WEEK_KEY, "units", *cost_exprs, *EFFECT_COLUMNS
    )
