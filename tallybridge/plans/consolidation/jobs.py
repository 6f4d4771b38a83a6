"""Monthly close jobs, using either flat or invoice-matched intercompany elimination."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybridge.errors import ReconciliationError
from tallybridge.functions.arithmetic import Number
from tallybridge.operators import consolidation, intercompany
from tallybridge.operators.consolidation import ConsolidationTerms
from tallybridge.session import run_concurrently
from tallybridge.sources.frames import to_report, materialize
from tallybridge.sources.store import Partitions, Store
from tallybridge.sources.tables import read_validated_tables


def consolidation_close(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    terms: ConsolidationTerms = ConsolidationTerms(),
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Close the given months and return their consolidated statements for every scenario.

    Defaults to all months with postings. Publishes ``statement``, ``entity_revenue`` and
    ``quarantine`` (unpriced postings), each partitioned by month, so rerunning a month overwrites
    only that partition. Nothing is published unless entity revenue reconciles to the statements.
    """
    postings, fx_rates = read_validated_tables(
        spark, data_dir, "entity_gmv", "fx_rates"
    )
    if months is not None:
        postings = postings.filter(col("month_start").isin(list(months)))
    (entity_books_df,) = materialize(consolidation.aggregate_entity_books(postings))
    if months is None:
        target_partitions = Partitions.of(entity_books_df, "month_start")
    else:
        target_partitions = Partitions(
            "month_start", sorted({month.isoformat() for month in months})
        )

    postings_with_fx_df = consolidation.with_fx_rate(postings, fx_rates, terms)
    tables = {
        "statement": consolidation.consolidate(entity_books_df, fx_rates, terms),
        "entity_revenue": consolidation.entity_revenue(
            entity_books_df, fx_rates, terms
        ),
        "quarantine": consolidation.unpriced_postings(postings_with_fx_df),
    }
    with Store.for_job(spark, output_dir, "consolidation_close").revise() as revision:
        written_tables = run_concurrently(
            spark,
            lambda name: revision.replace(name, tables[name], target_partitions),
            tables,
        )
        statement_df = written_tables["statement"]
        mismatches_df = consolidation.reconciliation_breaks(
            written_tables["entity_revenue"], statement_df
        )
        if first_mismatch := mismatches_df.first():
            raise ReconciliationError(
                f"entities and statement differ: {first_mismatch.asDict()}"
            )
    return to_report(statement_df)


def intercompany_matching(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    take_rate: Number = ConsolidationTerms.take_rate,
    overhead: Number = ConsolidationTerms.overhead,
    tolerance: Number = intercompany.TOLERANCE,
) -> DataFrame:
    """Eliminate matched intercompany invoices and return each month's statement.

    An invoice matches if the seller and buyer totals differ by at most ``tolerance``. Publishes
    ``statement``, all ``invoices``, the ``schedule`` by seller and buyer, and invalid bookings as
    ``quarantine``. Nothing is published unless the schedule reconciles to the eliminations.
    """
    input_tables = ("intercompany_bookings", "entity_gmv", "fx_rates")
    bookings, postings, fx_rates = read_validated_tables(spark, data_dir, *input_tables)
    terms = ConsolidationTerms(take_rate, overhead=overhead)
    validated_df = intercompany.validate_bookings(bookings)
    with Store.for_job(spark, output_dir, "intercompany_matching").revise() as revision:
        invoices = revision.write(
            "invoices", intercompany.match_invoices(validated_df, tolerance)
        )
        written_tables = revision.write_all(
            {
                "quarantine": validated_df.filter("reason IS NOT NULL"),
                "schedule": intercompany.reconciliation_schedule(
                    invoices, fx_rates, terms
                ),
                "statement": intercompany.build_matched_statement(
                    invoices, postings, fx_rates, terms
                ),
            }
        )
        mismatches_df = intercompany.find_elimination_breaks(
            written_tables["schedule"], written_tables["statement"]
        )
        if first_mismatch := mismatches_df.first():
            raise ReconciliationError(
                f"schedule and statement differ: {first_mismatch.asDict()}"
            )
    return to_report(written_tables["statement"])
