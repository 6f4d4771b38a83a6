"""Intercompany invoice matching and elimination from consolidated revenue.

The seller and buyer each book an invoice, possibly split across multiple bookings and months. Only
matched invoices are eliminated; the rest are reported for the two parties to reconcile.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, translate

from tallybridge.functions.arithmetic import Number, decimal_lit, to_decimal
from tallybridge.operators.consolidation import (
    GROUP_MONTH_KEY,
    ConsolidationTerms,
    with_fx_rate,
    aggregate_priced_postings,
    compute_gross_revenue,
)
from tallybridge.operators.groups import aggregate, with_columns

TOLERANCE = 0.005
STATUSES = ("matched", "disputed", "one_sided")

_PARTY_COLUMNS = ("seller_id", "buyer_id")
_STATEMENT_KEY = (*GROUP_MONTH_KEY, "scenario")
_AMOUNT_TYPE = "decimal(24,3)"
_TRANSLATED_AMOUNT_TYPE = "decimal(33,12)"


def validate_bookings(bookings: DataFrame) -> DataFrame:
    """Deduplicate bookings and add ``invoice_key`` and a rejection ``reason`` (null if valid).

    The key is the invoice number with spaces and hyphens removed and ASCII letters uppercased.
    """
    required_columns = (*_PARTY_COLUMNS, "side", "invoice_no", "currency", "amount")
    reason_sql = f"""
        CASE {" ".join(f"WHEN {name} IS NULL THEN 'no_{name}'" for name in required_columns)}
             WHEN invoice_key = '' THEN 'no_invoice_no'
             WHEN seller_id = buyer_id THEN 'same_party'
             WHEN side NOT IN ('sale', 'purchase') THEN 'unknown_side' END
    """
    invoice_key = translate("invoice_no", f"{ascii_lowercase} -", ascii_uppercase)
    return with_columns(
        with_columns(bookings.distinct(), invoice_key=invoice_key), reason=reason_sql
    )


def match_invoices(
    validated_bookings: DataFrame, tolerance: Number = TOLERANCE
) -> DataFrame:
    """Return one row per invoice with its first booking month, both sides' totals and its status."""
    invoices = aggregate(
        validated_bookings.filter("reason IS NULL"),
        ["group_id", *_PARTY_COLUMNS, "currency", "invoice_key"],
        month_start="min(month_start)",
        sold=f"CAST(sum(amount) FILTER (WHERE side = 'sale') AS {_AMOUNT_TYPE})",
        purchased=f"CAST(sum(amount) FILTER (WHERE side = 'purchase') AS {_AMOUNT_TYPE})",
    )
    status_sql = f"""
        CASE WHEN sold IS NULL OR purchased IS NULL THEN 'one_sided'
             WHEN abs(sold - purchased) <= {to_decimal(tolerance):f} THEN 'matched'
             ELSE 'disputed' END
    """
    return with_columns(invoices, status=status_sql)


def reconciliation_schedule(
    invoices: DataFrame, fx_rates: DataFrame, terms: ConsolidationTerms
) -> DataFrame:
    """Sum eliminated and unmatched amounts by group, seller, buyer, month and scenario."""
    return aggregate(
        with_fx_rate(invoices, fx_rates, terms),
        [*_STATEMENT_KEY, *_PARTY_COLUMNS],
        eliminated=_translated_sum_sql("sold", "status = 'matched'"),
        unmatched_sales=_translated_sum_sql("sold", "status <> 'matched'"),
        unmatched_purchases=_translated_sum_sql("purchased", "status <> 'matched'"),
        unpriced_invoices="count_if(fx_rate IS NULL)",
    )


def build_matched_statement(
    invoices: DataFrame,
    postings: DataFrame,
    fx_rates: DataFrame,
    terms: ConsolidationTerms,
) -> DataFrame:
    """Build each group's monthly statement, eliminating matched invoices from revenue."""
    invoice_totals = aggregate(
        with_fx_rate(invoices, fx_rates, terms),
        _STATEMENT_KEY,
        **{status: f"count_if(status = '{status}')" for status in STATUSES},
        unpriced_invoices="count_if(status = 'matched' AND fx_rate IS NULL)",
        elimination=_translated_sum_sql("sold", "status = 'matched'"),
    )
    posting_totals = aggregate_priced_postings(
        with_fx_rate(postings, fx_rates, terms), _STATEMENT_KEY
    )
    monthly_totals = invoice_totals.join(
        posting_totals, list(_STATEMENT_KEY), "full"
    ).fillna(0)
    gross_revenue = compute_gross_revenue("usd_gmv", terms)
    return monthly_totals.select(
        *_STATEMENT_KEY,
        *STATUSES,
        expr("unpriced_postings + unpriced_invoices AS unpriced"),
        gross_revenue.alias("gross_revenue"),
        "elimination",
        (gross_revenue - col("elimination") - decimal_lit(terms.overhead)).alias(
            "net_revenue"
        ),
    )


def find_elimination_breaks(schedule: DataFrame, statement: DataFrame) -> DataFrame:
    """Find statements whose elimination differs from their reconciliation schedule total."""
    signed_amounts = schedule.selectExpr(
        *_STATEMENT_KEY, "eliminated AS amount"
    ).unionByName(statement.selectExpr(*_STATEMENT_KEY, "-elimination AS amount"))
    return aggregate(signed_amounts, _STATEMENT_KEY, difference="sum(amount)").filter(
        "difference <> 0"
    )


def _translated_sum_sql(amount: str, where: str) -> str:
    return f"CAST(zeroifnull(sum({amount} * fx_rate) FILTER (WHERE {where})) AS {_TRANSLATED_AMOUNT_TYPE})"
