"""IRR solver tests that verify each root by the sign of the exact NPV on either side of it."""

from fractions import Fraction

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallybridge.functions.root_search import solve_irr
from tallybridge.sources.tables import table_path
from tests.tables import values

NONZERO_AMOUNTS = st.integers(-(10**12), 10**12).filter(bool)
CASH_FLOWS_TYPE = pa.list_(pa.struct({"year_num": pa.int32(), "amount": pa.float64()}))


def net_present_value(flows: dict, rate: Fraction) -> Fraction:
    return sum(Fraction(amount) / (1 + rate) ** year for year, amount in flows.items())


def assert_valid_irr(flows: dict, irr: float | None) -> None:
    if (
        net_present_value(flows, Fraction(-99, 100))
        * net_present_value(flows, Fraction(10))
        >= 0
    ):
        assert irr is None
    else:
        tolerance = Fraction(1, 10**9)
        assert (
            net_present_value(flows, Fraction(irr) - tolerance)
            * net_present_value(flows, Fraction(irr) + tolerance)
            <= 0
        )


def compute_break_even_rates(*series: dict | None) -> list[float | None]:
    sorted_flows = [
        None if flows is None else sorted(flows.items()) for flows in series
    ]
    return solve_irr(pa.array(sorted_flows, CASH_FLOWS_TYPE)).to_pylist()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 60), NONZERO_AMOUNTS, max_size=8), min_size=1
    )
)
def test_irr_is_valid_for_arbitrary_cash_flows(series):
    for flows, irr in zip(series, compute_break_even_rates(*series), strict=True):
        assert_valid_irr(flows, irr)


def test_large_year_numbers_do_not_overflow():
    calendar_year_flows = {2025: -100, 2027: 121}
    long_horizon_flows = {0: -1, 1000: 2}
    assert compute_break_even_rates(
        calendar_year_flows, long_horizon_flows
    ) == pytest.approx([0.1, 2**0.001 - 1], abs=1e-12)


def test_irr_is_null_without_root_strictly_inside_search_bounds():
    series = [
        {0: -1, 1: 11},
        {0: -100, 1: 1},
        {0: -1, 1: 50},
        {0: 5, 3: 5},
        {2: -1},
        None,
    ]
    assert compute_break_even_rates(*series) == [None] * len(series)
