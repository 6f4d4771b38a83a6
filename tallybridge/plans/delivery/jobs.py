"""Jobs that build the weekly plan, ingest the weekly feed and publish the weekly review."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallybridge.operators import feed, narrative, planning, variance
from tallybridge.operators.keys import find_key_violations, require_no_violations
from tallybridge.operators.planning import PlanAssumptions
from tallybridge.session import run_concurrently
from tallybridge.sources.csv_files import read_csv
from tallybridge.sources.frames import (
    to_report,
    sort_within_partitions,
    materialize,
    spread,
)
from tallybridge.sources.schemas import FLAT_ROSTER_SCHEMA, SCHEMAS
from tallybridge.sources.store import Partitions, Revision, Store
from tallybridge.sources.tables import read_validated_tables
from tallybridge.streaming.runner import follow, replay_table

logger = logging.getLogger(__name__)

_OUTPUT_SORT_COLUMNS = (
    "network_id",
    "place",
    "step_num",
    "unit_id",
    "region",
    "week_num",
)


def weekly_plan_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    assumptions: PlanAssumptions = PlanAssumptions(),
) -> DataFrame:
    """Build the next cycle's weekly plan and projected actuals for every unit in the roster.

    ``assumptions`` holds the start date, horizon and drivers. Publishes ``weekly_plan``, ``roster``
    and ``summary`` (the plan's row count, unit count and latest week) as CSV.
    """
    (roster,) = read_validated_tables(spark, data_dir, "unit_roster")
    profile = feed.profile_table(planning.build_period_spine(roster, assumptions))
    outputs = {
        "weekly_plan": planning.weekly_plan(spread(roster, "unit_id"), assumptions),
        "roster": roster.select(FLAT_ROSTER_SCHEMA.names),
        "summary": profile.filter("scope = 'all'").drop("scope", "network_id"),
    }
    with Store.for_job(spark, output_dir, "weekly_plan_build").revise() as revision:
        written = run_concurrently(
            spark, lambda name: revision.write_csv(name, outputs[name]), outputs
        )
    logger.info(
        "planned %s rows for %s units up to week %s", *written["summary"].first()
    )
    return written["weekly_plan"]


def load_csv_feed(
    spark: SparkSession, weekly_csv: str, roster_csv: str, output_dir: str | None = None
) -> DataFrame:
    """Load the weekly feed and roster from CSV, and return each report with its validation result.

    Publishes ``unit_roster``, valid reports as ``unit_weekly`` and rejected ones as ``quarantine``.
    A schema mismatch or a duplicate roster unit fails the load and leaves the store unchanged.
    Each load overwrites the previous one, so reruns do not create duplicates.
    """
    with Store.for_job(spark, output_dir, "weekly_csv_load").revise() as revision:
        roster = revision.write(
            "unit_roster", read_csv(spark, roster_csv, FLAT_ROSTER_SCHEMA)
        )
        require_no_violations(find_key_violations(roster, ["unit_id"]))
        required_columns = (*feed.UNIT_WEEK_KEY, "report_id", "reported_at")
        weekly = read_csv(
            spark, weekly_csv, SCHEMAS["unit_weekly"], required=required_columns
        )
        reports = feed.validate_reports(weekly, roster)
        target_table_expr = "if(verdict = 'loaded', 'unit_weekly', 'quarantine')"
        revision.route(
            reports, Partitions(target_table_expr, ["unit_weekly", "quarantine"])
        )
    return revision.read("unit_weekly").unionByName(revision.read("quarantine"))


def weekly_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the weekly feed and the roster as CSV, then validate and load those files.

    Publishes the files as ``weekly_csv`` and ``roster_csv``, then runs ``load_csv_feed`` on them.
    """
    weekly, roster = read_validated_tables(
        spark, data_dir, "unit_weekly", "unit_roster"
    )
    exports = {
        "weekly_csv": weekly,
        "roster_csv": roster.select(FLAT_ROSTER_SCHEMA.names),
    }
    store = Store.for_job(spark, output_dir, "weekly_csv_load")
    with store.revise() as revision:
        run_concurrently(
            spark, lambda name: revision.write_csv(name, exports[name]), exports
        )
    (weekly_csv,), (roster_csv,) = map(store.paths, exports)
    return load_csv_feed(spark, weekly_csv, roster_csv, store.folder.path)


def upsert_reports(store: Store, reports: DataFrame, batch_id: str) -> None:
    """Upsert a batch of reports into ``unit_weekly``, skipping a batch that was already applied.

    Only the week partitions present in the batch are read and rewritten.
    """
    store.apply_once(batch_id, lambda revision: _merge_reports(revision, reports))


def weekly_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the weekly feed into a table of the latest report per unit and week, and return it.

    The feed is replayed in storage order, in ``batches`` evenly sized batches (more if it is
    large). Reports are stored in arrival order, so each batch touches few week partitions. A
    restart resumes from the first unapplied batch, and later runs ingest new or modified files.
    """
    store = Store.for_job(spark, output_dir, "weekly_upsert")
    reports = replay_table(
        data_dir, "unit_weekly", store, batches=batches, allow_rewrites=True
    )
    follow(
        "weekly_upsert", reports, store, _merge_reports, every=None
    ).awaitTermination()
    return store.read("unit_weekly")


def weekly_business_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the weekly business review reports, and return the headline row for each network.

    Every report is derived from ``latest_reports``, which is published alongside them.
    """
    weekly, roster = read_validated_tables(
        spark, data_dir, "unit_weekly", "unit_roster"
    )
    with Store.for_job(
        spark, output_dir, "weekly_business_review"
    ).revise() as revision:
        latest = revision.write("latest_reports", feed.latest_reports(weekly))
        # Materialize these three much smaller aggregates, which serve eight of the nine reports.
        weekly_totals, unit_histories = materialize(
            variance.aggregate_by_region_week(latest),
            variance.build_unit_histories(latest),
        )
        (recent_variances,) = materialize(
            variance.aggregate_recent_unit_variances(latest, totals=weekly_totals)
        )
        outputs = {
            "headline": variance.build_network_summary(
                unit_histories, weekly_totals, roster
            ),
            "plan_vs_actual": variance.plan_vs_actual(weekly_totals),
            "variance_bridge": variance.variance_bridge(weekly_totals),
            "worst_units": variance.worst_units(recent_variances),
            "churn_impact": variance.get_churned_units(unit_histories),
            "rate_trend": variance.rate_trend(weekly_totals),
            "ramp_performance": variance.ramp_performance(latest, roster),
            "bridge_waterfall": variance.bridge_waterfall(weekly_totals),
            "rate_concentration": variance.rate_concentration(recent_variances),
        }
        written = revision.write_all(
            {
                name: sort_within_partitions(
                    to_report(outputs[name]), _OUTPUT_SORT_COLUMNS
                )
                for name in outputs
            }
        )
    return written["headline"]


def review_action_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each network's variance summary and recommended actions as ``action_plan``."""
    weekly, roster = read_validated_tables(
        spark, data_dir, "unit_weekly", "unit_roster"
    )
    required_columns = (
        *feed.UNIT_WEEK_KEY,
        "region",
        "active_flag",
        *feed.MEASURE_COLUMNS,
    )
    (latest,) = materialize(feed.latest_reports(weekly).select(*required_columns))
    plan = narrative.action_plan(latest, roster)
    with Store.for_job(spark, output_dir, "review_action_plan").revise() as revision:
        return revision.write("action_plan", to_report(plan))


def _merge_reports(revision: Revision, reports: DataFrame) -> None:
    week_partitions = Partitions.of(reports, "week_num")
    key = ("week_num", *feed.UNIT_PARTITION_KEY)
    revision.merge(
        "unit_weekly",
        feed.to_merge_schema(reports),
        week_partitions,
        feed.merge_reports,
        key,
    )
