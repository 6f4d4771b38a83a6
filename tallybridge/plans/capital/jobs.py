"""Capital project underwriting job."""

from pyspark.sql import DataFrame, SparkSession

from tallybridge.functions.arithmetic import Number
from tallybridge.operators import capital
from tallybridge.sources.frames import to_report
from tallybridge.sources.store import Store
from tallybridge.sources.tables import read_validated_tables


def project_underwriting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_dscr: Number = capital.MIN_DSCR,
) -> DataFrame:
    """Underwrite each project and return its capex, debt, NPV, IRR, DSCR and go/no-go decision.

    Publishes ``verdicts`` with the supporting schedules and sensitivities. Projects with invalid
    assumptions are written to ``quarantine`` with the reason. Underwritten projects for which no
    capex schedule can be built are written to ``unscheduled``.
    """
    (raw_projects_df,) = read_validated_tables(spark, data_dir, "projects")
    valid_projects_df = capital.usable(raw_projects_df, capital.REQUIRED_EXIT_COLUMNS)
    tables = {
        "verdicts": to_report(capital.investment_screen(valid_projects_df, min_dscr)),
        "quarantine": capital.find_invalid_projects(
            raw_projects_df, capital.REQUIRED_EXIT_COLUMNS
        ),
        "capex_schedule": capital.capex_phasing(valid_projects_df),
        "unscheduled": capital.find_invalid_projects(
            valid_projects_df, capital.REQUIRED_BUILD_COLUMNS
        ),
        "cash_flows": to_report(capital.project_cash_flows(valid_projects_df)),
        "debt_cover": to_report(capital.dscr_schedule(valid_projects_df)),
    }
    for assumption, shifts_bps in capital.SHIFTS_BPS.items():
        sensitivity_df = capital.irr_sensitivity(
            valid_projects_df, {assumption: shifts_bps}
        )
        tables[f"{assumption}_sensitivity"] = to_report(sensitivity_df)
    with Store.for_job(spark, output_dir, "project_underwriting").revise() as revision:
        return revision.write_all(tables)["verdicts"]
