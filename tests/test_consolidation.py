"""Tests for consolidation and the monthly close, using a four-entity group with known results."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tallybridge.errors import ReconciliationError
from tallybridge.operators import consolidation
from tallybridge.operators.consolidation import ConsolidationTerms
from tallybridge.plans.consolidation.jobs import consolidation_close
from tests.tables import make_df, values, write_tables

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
# Monthly gross merchandise value (GMV) per entity, and FX rates for the three scenarios.
GMV_BY_CURRENCY = {"USD": 2400, "GBP": 1450, "EUR": 980, "AUD": 620}
FX_RATES_BY_SCENARIO = {
    "strong": {"GBP": 1.15, "EUR": 0.98, "AUD": 0.60},
    "base": {"GBP": 1.27, "EUR": 1.08, "AUD": 0.66},
    "weak": {"GBP": 1.38, "EUR": 1.18, "AUD": 0.72},
}


def make_posting_row(entity_id, currency, gmv, month=MARCH):
    entity_fields = {
        "group_id": 1,
        "entity_id": entity_id,
        "entity_name": f"{currency} Marketplace",
    }
    posting_fields = {
        "posting_id": entity_id,
        "currency": currency,
        "month_start": month,
        "gmv": gmv,
    }
    return entity_fields | posting_fields


def make_fx_rate_row(scenario, currency, rate, month=MARCH):
    return {
        "scenario": scenario,
        "currency": currency,
        "month_start": month,
        "rate": rate,
    }


POSTING_ROWS = [
    make_posting_row(entity_id, *currency_gmv)
    for entity_id, currency_gmv in enumerate(GMV_BY_CURRENCY.items(), start=1)
]
FX_RATE_ROWS = [
    make_fx_rate_row(scenario, *rate)
    for scenario, rates in FX_RATES_BY_SCENARIO.items()
    for rate in rates.items()
]


@pytest.fixture(scope="module")
def books(spark):
    return make_df(spark, "entity_gmv", POSTING_ROWS), make_df(
        spark, "fx_rates", FX_RATE_ROWS
    )


def test_consolidated_statement_per_scenario(books):
    columns = ("scenario", "gross_revenue", "elimination", "net_revenue")
    assert values(consolidation.consolidate(*books), *columns) == [
        ("base", 685.092, 13.70184, 521.39016),
        ("strong", 647.988, 12.95976, 485.02824),
        ("weak", 720.456, 14.40912, 556.04688),
    ]


def test_consolidate_with_custom_terms(books):
    terms = ConsolidationTerms(take_rate=0.1025, elimination=0.0125, overhead=99.5)
    base_df = consolidation.consolidate(*books, terms).filter("scenario = 'base'")
    assert values(base_df, "net_revenue") == [(478.367965625,)]


def test_entity_contribution_fx_swing_and_take_rate_sensitivity(books):
    largest_entity_df = consolidation.entity_contribution(*books).filter(
        "entity_id = 1"
    )
    assert values(largest_entity_df, "label", "usd_revenue") == [("USD", 288)]
    assert largest_entity_df.first().share_pct == pytest.approx(42.04, abs=0.005)
    assert consolidation.fx_swing(*books).first().swing_pct == pytest.approx(
        13.62, abs=0.005
    )
    sensitivity_df = consolidation.take_rate_sensitivity(*books).filter(
        "scenario = 'base'"
    )
    assert values(sensitivity_df, "net_per_point") == [(55.94918,)]


def test_fx_exposures_sum_to_total_swing(books):
    swings = dict(values(consolidation.fx_exposure(*books), "currency", "net_swing"))
    assert swings["USD"] == 0 and sum(swings.values()) == pytest.approx(
        556.04688 - 485.02824
    )


def test_scenario_grid_covers_all_combinations(books):
    grid_df = consolidation.scenario_grid(*books)
    assert grid_df.count() == 45
    baseline_df = grid_df.filter("scenario = 'base' AND take_rate_bps = 1200")
    assert values(baseline_df, "net_revenue") == [(521.39016,)]


def test_entity_ledger_and_consolidation_schedule(books):
    gbp_df = consolidation.entity_revenue(*books, scenario="base").filter(
        "currency = 'GBP'"
    )
    ledger = values(consolidation.entity_ledger(gbp_df), "line_num", "amount")
    assert [amount for _, amount in ledger] == [1450, 12, 174, 1.27, 220.98]
    schedule = values(consolidation.consolidation_schedule(*books), "line_num", "shown")
    expected_amounts = "$288K $221K $127K $49K $685K ($14K) ($150K) $521K"
    assert schedule == list(enumerate(expected_amounts.split(), start=1))


def test_constant_currency_growth_is_zero_when_only_fx_rate_changes(spark):
    prior_year_march = date(2024, 3, 1)
    postings = [
        make_posting_row(1, "EUR", 100, prior_year_march),
        make_posting_row(2, "EUR", 100),
        make_posting_row(3, "GBP", 9),
    ]
    rates = [make_fx_rate_row("base", "EUR", 0.9, prior_year_march), *FX_RATE_ROWS]
    result_df = consolidation.constant_currency_growth(
        make_df(spark, "entity_gmv", postings), make_df(spark, "fx_rates", rates)
    )
    columns = ("growth_pct", "constant_growth_pct", "skipped_postings")
    assert values(result_df, *columns) == [(pytest.approx(20), 0, 1)]


def test_close_quarantines_unpriced_postings(spark, tmp_path, output_dir, store):
    invalid_rows = [
        make_posting_row(5, "XXX", 1),
        make_posting_row(6, None, 1),
        make_posting_row(7, "USD", None),
    ]
    data_dir = write_tables(
        tmp_path / "in", entity_gmv=POSTING_ROWS + invalid_rows, fx_rates=FX_RATE_ROWS
    )
    base_df = consolidation_close(spark, data_dir, output_dir).filter(
        "scenario = 'base'"
    )
    assert values(base_df, "entities", "unpriced_postings", "net_revenue") == [
        (7, 3, 521.39016)
    ]
    quarantine_df = store.read("quarantine")
    assert quarantine_df.count() == 9
    expected_reasons = [(5, "no_rate"), (6, "no_currency"), (7, "no_value")]
    assert (
        values(quarantine_df.filter("scenario = 'weak'"), "posting_id", "reason")
        == expected_reasons
    )


def test_close_rerun_overwrites_only_requested_month(
    spark, tmp_path, output_dir, store
):
    initial_rows = [
        make_posting_row(1, "USD", 100),
        make_posting_row(2, "XXX", 100, APRIL),
    ]
    corrected_rows = [
        make_posting_row(1, "USD", 900),
        make_posting_row(2, "USD", 200, APRIL),
    ]
    data_dir = write_tables(
        tmp_path / "a", entity_gmv=initial_rows, fx_rates=FX_RATE_ROWS
    )
    consolidation_close(spark, data_dir, output_dir)
    march_paths = [
        path for path in store.paths("statement") if path.endswith(str(MARCH))
    ]

    data_dir = write_tables(
        tmp_path / "b", entity_gmv=corrected_rows, fx_rates=FX_RATE_ROWS
    )
    consolidation_close(spark, data_dir, output_dir, months=[APRIL])
    base_df = store.read("statement").filter("scenario = 'base'")
    assert values(base_df, "month_start", "gross_revenue") == [(MARCH, 12), (APRIL, 24)]
    assert march_paths[0] in store.paths("statement")
    assert store.read("quarantine").isEmpty()


def test_close_is_not_published_when_reconciliation_fails(
    spark, tmp_path, output_dir, store, monkeypatch
):
    original_entity_revenue = consolidation.entity_revenue
    monkeypatch.setattr(
        consolidation,
        "entity_revenue",
        lambda *args: original_entity_revenue(*args).filter(col("entity_id") > 1),
    )
    data_dir = write_tables(
        tmp_path / "in", entity_gmv=POSTING_ROWS, fx_rates=FX_RATE_ROWS
    )
    with pytest.raises(ReconciliationError):
        consolidation_close(spark, data_dir, output_dir)
    assert store.table_names() == []
