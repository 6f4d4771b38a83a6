"""Consolidation reports built from entity postings and FX rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallybridge.operators import consolidation
from tallybridge.operators.consolidation import (
    BASE_SCENARIO,
    TAKE_RATES_BPS,
    ConsolidationTerms,
)
from tallybridge.sources.frames import to_report
from tallybridge.sources.tables import read_table


def entity_revenue(
    spark: SparkSession, data_dir: str, terms: ConsolidationTerms = ConsolidationTerms()
) -> DataFrame:
    """Return each entity's local and translated revenue under every FX scenario.

    The output has one row per entity, currency, month and scenario. Entities without an FX rate are
    flagged ``rate_missing`` rather than dropped from the group.
    """
    return to_report(
        consolidation.entity_revenue(
            *_read_postings_and_fx_rates(spark, data_dir), terms
        )
    )


def entity_ledger(
    spark: SparkSession,
    data_dir: str,
    terms: ConsolidationTerms = ConsolidationTerms(),
    scenario: str = BASE_SCENARIO,
) -> DataFrame:
    """Return each entity's monthly five-line ledger, from GMV to translated revenue.

    This lets an entity's controller trace each step of the translation. Lines that cannot be
    computed are kept with a null amount.
    """
    revenue_df = consolidation.entity_revenue(
        *_read_postings_and_fx_rates(spark, data_dir), terms, scenario
    )
    return to_report(consolidation.entity_ledger(revenue_df, terms))


def entity_contribution(
    spark: SparkSession,
    data_dir: str,
    terms: ConsolidationTerms = ConsolidationTerms(),
    scenario: str = BASE_SCENARIO,
) -> DataFrame:
    """Return each entity's monthly revenue and share of its group's gross revenue.

    Revenue is rounded to the nearest thousand; the share is computed from unrounded amounts.
    """
    return to_report(
        consolidation.entity_contribution(
            *_read_postings_and_fx_rates(spark, data_dir), terms, scenario
        )
    )


def scenario_grid(
    spark: SparkSession,
    data_dir: str,
    take_rates_bps: Sequence[int] = TAKE_RATES_BPS,
    terms: ConsolidationTerms = ConsolidationTerms(),
) -> DataFrame:
    """Return consolidated net revenue for every combination of FX scenario and take rate.

    All combinations are precomputed per group and month, so a dashboard can look them up instead
    of recomputing.
    """
    return to_report(
        consolidation.scenario_grid(
            *_read_postings_and_fx_rates(spark, data_dir), take_rates_bps, terms
        )
    )


def fx_swing(
    spark: SparkSession, data_dir: str, terms: ConsolidationTerms = ConsolidationTerms()
) -> DataFrame:
    """Return each group's monthly net revenue swing between strong and weak dollar scenarios.

    The swing is a percentage of the base case and measures translation risk. It is zero for a group
    that posts only in the reporting currency.
    """
    return to_report(
        consolidation.fx_swing(*_read_postings_and_fx_rates(spark, data_dir), terms)
    )


def fx_exposure(
    spark: SparkSession, data_dir: str, terms: ConsolidationTerms = ConsolidationTerms()
) -> DataFrame:
    """Return each currency's share of a group's monthly revenue and FX swing, to guide hedging.

    As in ``fx_swing``, only postings with an FX rate in all three scenarios are included.
    """
    return to_report(
        consolidation.fx_exposure(*_read_postings_and_fx_rates(spark, data_dir), terms)
    )


def take_rate_sensitivity(
    spark: SparkSession, data_dir: str, terms: ConsolidationTerms = ConsolidationTerms()
) -> DataFrame:
    """Return net revenue per point of take rate and the break-even take rate that covers overhead.

    The output has one row per group, month and scenario. There is no break-even take rate unless
    GMV is positive.
    """
    return to_report(
        consolidation.take_rate_sensitivity(
            *_read_postings_and_fx_rates(spark, data_dir), terms
        )
    )


def consolidation_schedule(
    spark: SparkSession,
    data_dir: str,
    terms: ConsolidationTerms = ConsolidationTerms(),
    scenario: str = BASE_SCENARIO,
) -> DataFrame:
    """Return a signed schedule per group and month that reconciles entity books to the statement.

    Entity lines come first, followed by gross, elimination, overhead and net. ``shown`` is the
    amount formatted for display, with deductions in parentheses.
    """
    input_dfs = _read_postings_and_fx_rates(spark, data_dir)
    return to_report(consolidation.consolidation_schedule(*input_dfs, terms, scenario))


def constant_currency_growth(
    spark: SparkSession,
    data_dir: str,
    terms: ConsolidationTerms = ConsolidationTerms(),
    scenario: str = BASE_SCENARIO,
) -> DataFrame:
    """Return each group's year-over-year revenue growth, as reported and in constant currency.

    This separates underlying growth from FX effects. A month is included only if the group also
    has postings twelve months earlier.
    """
    input_dfs = _read_postings_and_fx_rates(spark, data_dir)
    return to_report(
        consolidation.constant_currency_growth(*input_dfs, terms, scenario)
    )


def _read_postings_and_fx_rates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "entity_gmv"), read_table(
        spark, data_dir, "fx_rates"
    )
