"""Test intercompany invoice matching between two entities against hand-calculated results."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tallybridge.errors import ReconciliationError
from tallybridge.operators import intercompany
from tallybridge.plans.consolidation.jobs import intercompany_matching
from tests.tables import make_records, values, write_tables

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)


@pytest.fixture
def data_dir(tmp_path) -> str:
    booking_values = [
        (2, "sale", "IC-1", "EUR", MARCH, 10),
        (2, "purchase", "ic 1", "EUR", APRIL, 4),
        (2, "purchase", "IC1", "EUR", APRIL, 6.005),
        (2, "sale", "IC-2", "USD", MARCH, 5),
        (2, "purchase", "IC-2", "USD", MARCH, 5.006),
        (2, "purchase", "IC-3", "USD", APRIL, 7),
        (2, "sale", "IC-4", "XXX", MARCH, 1),
        (2, "purchase", "IC-4", "XXX", MARCH, 1),
        (1, "sale", "IC-5", "USD", MARCH, 1),
        (2, "Sale", "IC-5", "USD", MARCH, 1),
        (2, "sale", " - ", "USD", MARCH, 1),
        (2, "sale", "IC-5", "USD", MARCH, None),
    ]
    columns = "booking_id group_id seller_id buyer_id side invoice_no currency month_start amount"
    bookings = make_records(
        columns,
        *((booking_id, 1, 1, *row) for booking_id, row in enumerate(booking_values))
    )
    return write_tables(
        tmp_path,
        intercompany_bookings=[*bookings, bookings[0], bookings[-1]],
        entity_gmv=make_records(
            "group_id currency month_start gmv", (1, "USD", MARCH, 5000)
        ),
        fx_rates=make_records(
            "scenario currency month_start rate", ("base", "EUR", MARCH, 1.5)
        ),
    )


def test_eliminates_only_matched_invoices(spark, data_dir, output_dir, store):
    assert values(intercompany_matching(spark, data_dir, output_dir)) == [
        (1, MARCH, "base", 2, 1, 0, 1, 600, 15, 435),
        (1, APRIL, "base", 0, 0, 1, 0, 0, 0, -150),
    ]
    assert values(store.read("schedule")) == [
        (1, MARCH, "base", 1, 2, 15, 5, 5.006, 1),
        (1, APRIL, "base", 1, 2, 0, 0, 7, 0),
    ]
    invoices = values(
        store.read("invoices"), "invoice_key", "sold", "purchased", "status"
    )
    assert invoices[::2] == [
        ("IC1", 10, 10.005, "matched"),
        ("IC3", None, 7, "one_sided"),
    ]
    expected_reasons = ["same_party", "unknown_side", "no_invoice_no", "no_amount"]
    assert values(store.read("quarantine"), "booking_id", "reason") == list(
        enumerate(expected_reasons, 8)
    )


def test_matching_with_custom_terms(spark, data_dir):
    statement_df = intercompany_matching(
        spark, data_dir, take_rate=0.1, overhead=0, tolerance=0.01
    )
    assert values(statement_df, "matched", "net_revenue") == [(0, 0), (3, 480)]


def test_schedule_is_not_published_when_reconciliation_fails(
    spark, data_dir, output_dir, store, monkeypatch
):
    original_schedule = intercompany.reconciliation_schedule

    def double_eliminations(*args):
        return original_schedule(*args).withColumn("eliminated", col("eliminated") * 2)

    monkeypatch.setattr(intercompany, "reconciliation_schedule", double_eliminations)
    with pytest.raises(ReconciliationError):
        intercompany_matching(spark, data_dir, output_dir)
    assert store.table_names() == []
