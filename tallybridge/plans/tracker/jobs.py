"""Jobs that load the KPI tracker from filings, upsert its actuals and publish its reports."""

import logging
from collections.abc import Mapping
from contextlib import suppress
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from tallybridge.errors import SettingError
from tallybridge.operators import filings, kpi
from tallybridge.operators.keys import find_key_violations, require_no_violations
from tallybridge.operators.kpi import KPI_KEY
from tallybridge.plans.tracker import reports
from tallybridge.session import run_concurrently
from tallybridge.sources.frames import (
    to_report,
    conform_to_schema,
    sort_within_partitions,
    materialize,
    table_from_records,
)
from tallybridge.sources.schemas import ID, TEXT, record
from tallybridge.sources.store import Revision, Store
from tallybridge.sources.tables import read_validated_tables

logger = logging.getLogger(__name__)

# Maps each report name to its operator and the shared input DataFrame that it reads.
NAMED_REPORTS = {
    "revenue_variance": (kpi.kpi_variance, "results"),
    "margin_beats": (kpi.margin_beats, "results"),
    "operating_income_notes": (kpi.annotated_variance, "results"),
    "kpi_scorecard": (kpi.kpi_scorecard, "results"),
    "hit_rate": (kpi.placed_by_hit_rate, "counts"),
}
RUN_LOG_SCHEMA = record(report=TEXT, row_count=ID, error=TEXT)

_OUTPUT_SORT_COLUMNS = ("company_id", "place", "metric", "quarter_id")


def kpi_tracker_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Normalise nested company filings into the five tracker tables, and return the joined facts.

    Rows whose quarter is missing from the fiscal calendar are quarantined in ``set_aside``. Nothing
    is published if key validation fails.
    """
    companies, quarters = read_validated_tables(
        spark, data_dir, "companies", "fiscal_quarters"
    )
    filings_with_ids = filings.flatten_filings_with_calendar(
        companies, quarters
    ).withColumn("row_id", monotonically_increasing_id() + 1)
    # Materialize the ids so that a task retry cannot give the three fact tables different ones.
    (filings_df,) = materialize(filings_with_ids)
    facts = filings_df.filter("quarter_id IS NOT NULL")
    with Store.for_job(spark, output_dir, "kpi_tracker_load").revise() as revision:
        tables = revision.write_all(
            {
                "companies": companies.drop("kpi_store"),
                "fiscal_quarters": filings.with_quarter_end_date(quarters),
                "guidance": conform_to_schema(
                    facts, "guidance", guid_id="row_id", kpi_value="guidance"
                ),
                "actuals": conform_to_schema(
                    facts, "actuals", actual_id="row_id", kpi_value="actual"
                ),
                "variance_log": conform_to_schema(
                    facts, "variance_log", log_id="row_id"
                ),
                "set_aside": filings_df.filter("quarter_id IS NULL").drop(
                    "quarter_id", "period_end"
                ),
            }
        )
        _require_valid_keys(tables)
    calendar = tables["fiscal_quarters"].selectExpr(
        "quarter_id", "end_date AS period_end"
    )
    return (
        tables["guidance"]
        .withColumnRenamed("kpi_value", "guidance")
        .join(
            tables["actuals"].selectExpr(*KPI_KEY, "kpi_value AS actual"), list(KPI_KEY)
        )
        .join(tables["variance_log"], list(KPI_KEY))
        .join(calendar, "quarter_id")
        .select(
            *KPI_KEY,
            "period_end",
            "guidance",
            "actual",
            "unit",
            "status",
            "analyst_note",
        )
    )


def kpi_tracker_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    report: str | None = None,
) -> DataFrame:
    """Publish one named report, or all five, and return each company's beat and miss counts.

    ``run_log`` records the row count or error from each report's latest run. A failed report keeps
    its previous output and does not block the others.
    """
    if report is not None and report not in NAMED_REPORTS:
        raise SettingError(
            f"unknown report {report!r}; choose from {', '.join(NAMED_REPORTS)}"
        )
    companies, quarters, guidance, actuals, variance_log = read_validated_tables(
        spark, data_dir, *reports.TABLES
    )
    report_names = list(NAMED_REPORTS) if report is None else [report]
    (counts,) = materialize(kpi.beat_miss_breakdown(variance_log))
    inputs = {
        "counts": counts,
        "results": kpi.build_kpi_results(guidance, actuals, quarters, variance_log),
    }
    if report is None:
        # Safe to suppress: each dependent report will hit the same error and log it separately.
        with suppress(Py4JJavaError, PySparkException):
            (inputs["results"],) = materialize(inputs["results"])
    summary = counts.join(companies, "company_id", "left").select(
        *kpi.SERIES_KEY, "ticker", "company_name", *counts.drop(*kpi.SERIES_KEY).columns
    )
    with Store.for_job(spark, output_dir, "kpi_tracker_report").revise() as revision:
        log_entries = run_concurrently(
            spark, lambda name: _publish_report(revision, name, inputs), report_names
        )
        run_log = table_from_records(spark, log_entries.values(), RUN_LOG_SCHEMA)
        if "run_log" in revision.tables:
            run_log = run_log.union(
                revision.read("run_log").filter(~col("report").isin(report_names))
            )
        tables = {
            "run_log": run_log,
            "summary": sort_within_partitions(summary, _OUTPUT_SORT_COLUMNS),
        }
        return revision.write_all(tables)["summary"]


def kpi_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish dashboard ``cards``, one per company and metric, and the underlying ``quarters``."""
    (companies,) = read_validated_tables(spark, data_dir, "companies")
    quarterly_kpis = filings.kpi_favourability(
        filings.flatten_metrics(companies), "unit"
    )
    tables = {
        "cards": to_report(filings.kpi_summary(quarterly_kpis)),
        "quarters": to_report(quarterly_kpis),
    }
    with Store.for_job(spark, output_dir, "kpi_dashboard").revise() as revision:
        return revision.write_all(tables)["cards"]


def kpi_actuals_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest filings into ``merged_actuals``, and append the changes to ``change_log``.

    The first run starts from the latest row per key in ``actuals``. Later runs with the same output
    directory start from the previous ``merged_actuals`` plus any rows added to ``actuals`` since.
    """
    actuals, *filing_tables = read_validated_tables(
        spark, data_dir, "actuals", "companies", "fiscal_quarters"
    )
    filings_df = filings.flatten_filings_with_calendar(*filing_tables)
    with Store.for_job(spark, output_dir, "kpi_actuals_merge").revise() as revision:
        previous = (
            revision.read("merged_actuals")
            if "merged_actuals" in revision.tables
            else None
        )
        current = filings.apply_newer_actuals(
            kpi.get_latest_filings(actuals, "actual_id"), previous
        )
        merged = revision.write(
            "merged_actuals", filings.merge_actuals(current, filings_df)
        )
        changes = merged.drop("seen").filter("action IN ('inserted', 'updated')")
        revision.append(
            "change_log", changes.withColumn("revision", lit(revision.number))
        )
    return merged.drop("seen")


def _require_valid_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise if a primary key is null or duplicated, or if a fact table has a key violation."""
    primary_key_dfs = [
        tables[name].selectExpr(
            f"'{name}' AS table_name", f"{tables[name].columns[0]} AS row_id"
        )
        for name in reports.TABLES
    ]
    pk_violations = find_key_violations(
        reduce(DataFrame.unionByName, primary_key_dfs), ["table_name", "row_id"]
    )
    require_no_violations(
        pk_violations.unionByName(reports.find_fact_key_violations(tables)),
        ["table_name"],
    )


def _publish_report(
    revision: Revision, name: str, inputs: Mapping[str, DataFrame]
) -> dict:
    operator, input_name = NAMED_REPORTS[name]
    try:
        report_df = to_report(operator(inputs[input_name]))
        written = revision.write(
            name, sort_within_partitions(report_df, _OUTPUT_SORT_COLUMNS)
        )
        return {"report": name, "row_count": written.count()}
    except Exception as error:
        logger.exception("report %s failed", name)
        return {"report": name, "error": f"{type(error).__name__}: {error}"}
