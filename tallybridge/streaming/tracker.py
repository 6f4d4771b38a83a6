"""Streaming job that compares KPI guidance with actuals as they are filed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybridge.functions.arithmetic import Number
from tallybridge.operators.groups import aggregate, with_columns
from tallybridge.operators.kpi import (
    KPI_KEY_NOT_NULL,
    KPI_KEY,
    exceeds_variance_threshold,
)
from tallybridge.session import run_concurrently
from tallybridge.sources.frames import to_report
from tallybridge.sources.store import Revision, Store
from tallybridge.streaming.runner import follow, replay_table


def follow_kpi_alerts(
    guidance: DataFrame,
    actuals: DataFrame,
    store: Store,
    every: str | None = None,
    threshold_pct: Number = 5,
) -> StreamingQuery:
    """Maintain ``open_alerts``: actuals that deviate from guidance by more than the threshold.

    The streaming state holds the latest guidance and actual per key, so they can arrive in either
    order and with any delay. A revised filing that resolves a breach removes its alert.
    """

    def upsert_alerts(revision: Revision, batch_df: DataFrame) -> None:
        alerts_df = with_columns(
            batch_df,
            variance="actual - guidance",
            direction="if(actual > guidance, 'above', 'below')",
        )
        is_breach = exceeds_variance_threshold("actual", "guidance", threshold_pct)
        revision.upsert("open_alerts", alerts_df, KPI_KEY, live=is_breach)

    guidance_df = guidance.selectExpr(*KPI_KEY, "guid_id", "kpi_value AS guidance")
    actuals_df = actuals.selectExpr(*KPI_KEY, "actual_id", "kpi_value AS actual")
    filings_df = guidance_df.unionByName(actuals_df, allowMissingColumns=True).filter(
        KPI_KEY_NOT_NULL
    )
    return follow(
        "kpi_alerts",
        _get_latest_guidance_and_actuals(filings_df),
        store,
        upsert_alerts,
        every,
    )


def stream_kpi_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay guidance and actuals as streams and return the open variance alerts."""
    store = Store.for_job(spark, output_dir, "stream_kpi_alerts")
    tables = ["guidance", "actuals"]
    streams = run_concurrently(
        spark, lambda table: replay_table(data_dir, table, store), tables
    )
    follow_kpi_alerts(streams["guidance"], streams["actuals"], store).awaitTermination()
    return to_report(store.read("open_alerts"))


def _get_latest_guidance_and_actuals(filings_df: DataFrame) -> DataFrame:
    return aggregate(
        filings_df,
        KPI_KEY,
        guid_id="max(guid_id)",
        actual_id="max(actual_id)",
        guidance="max_by(guidance, guid_id)",
        actual="max_by(actual, actual_id)",
    )
