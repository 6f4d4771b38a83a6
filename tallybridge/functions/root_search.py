"""Root finding for the internal rate of return (IRR), the only step that runs in Python.

Spark has no root finder, and an iteration written with its array functions is interpreted element
by element. Vectorizing over a whole Arrow batch in NumPy is more than ten times faster.
"""

import sys
from decimal import MAX_EMAX, MIN_EMIN, Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

MIN_RATE = -0.99
MAX_RATE = 10.0

# Typical cash flows converge in about ten secant steps. The bisection steps that follow are enough
# to narrow the full range to the tolerance, so the search converges for any cash flow pattern.
_SECANT_STEPS = 16
_BISECTION_STEPS = 48
_TOLERANCE = 1e-13
# A root is confirmed by a sign change within this distance, in continuously compounded rates.
_ROOT_CHECK_TOLERANCE = 5e-11

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve_irr(flows: pa.Array) -> pa.Array:
    """Return an IRR (a rate with zero NPV) for each list of nonzero annual cash flows.

    The result is null unless the NPV has opposite signs at ``MIN_RATE`` and ``MAX_RATE``. The
    bracket is narrowed with the Pegasus method (Dowell and Jarratt, 1972). The few roots that are
    too ill-conditioned for double precision are recomputed in decimal arithmetic.
    """
    lengths = flows.value_lengths().fill_null(0).to_numpy()
    entries = flows.flatten()
    years = entries.field("year_num").to_numpy().astype(float)
    amounts = entries.field("amount").cast(pa.float64()).to_numpy()
    row_ids = np.repeat(np.arange(len(flows)), lengths)
    ends = np.cumsum(lengths)[row_ids]
    since_first = years - years[ends - lengths[row_ids]]
    since_last = years - years[ends - 1]
    bucket_ids = 2 * row_ids + (amounts < 0)
    abs_amounts = np.abs(amounts)

    def objective(rate: np.ndarray) -> np.ndarray:
        """Return log(discounted inflows / discounted outflows) at continuously compounded rates.

        This has the same sign as the NPV but is nearly linear. Discounting to the least
        discounted year keeps every factor at or below 1, so distant years cannot overflow.
        """
        flow_rate = rate[row_ids]
        pv = abs_amounts * np.exp(
            -flow_rate * np.where(flow_rate < 0, since_last, since_first)
        )
        sums = np.bincount(bucket_ids, pv, 2 * len(flows))
        logs = np.log(np.maximum(sums, np.finfo(float).tiny))
        return logs[0::2] - logs[1::2]

    bound, guess = (
        np.full(len(flows), np.log1p(limit)) for limit in (MIN_RATE, MAX_RATE)
    )
    f_bound = objective(bound)
    f_guess = objective(guess)
    bracketed = _have_opposite_signs(f_bound, f_guess)

    for step in range(_SECANT_STEPS + _BISECTION_STEPS):
        active = np.flatnonzero(bracketed & (abs(f_guess) > _TOLERANCE))
        if not active.size:
            break
        prev, f_prev = guess[active], f_guess[active]
        step_fraction = (
            f_prev / (f_prev - f_bound[active]) if step < _SECANT_STEPS else 0.5
        )
        guess[active] += step_fraction * (bound[active] - prev)
        f_guess = objective(guess)
        sign_changed = f_guess[active] * f_prev < 0
        damping = abs(f_prev) / (abs(f_prev) + abs(f_guess[active]))
        bound[active] = np.where(sign_changed, prev, bound[active])
        f_bound[active] = np.where(sign_changed, f_prev, f_bound[active] * damping)

    rates = np.expm1(guess)
    f_lo = objective(guess - _ROOT_CHECK_TOLERANCE)
    f_hi = objective(guess + _ROOT_CHECK_TOLERANCE)
    for row in np.flatnonzero(bracketed & ~_have_opposite_signs(f_lo, f_hi)):
        rates[row] = _bisect_high_precision(flows[row].as_py())
    return pa.array(rates, mask=~bracketed)


def _have_opposite_signs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * b < 0) & (np.minimum(abs(a), abs(b)) > _TOLERANCE)


def _bisect_high_precision(flows: list[dict]) -> float:
    """Bisect the full rate range, with enough precision for a root of multiplicity 100."""
    amounts = {flow["year_num"]: Decimal(str(flow["amount"])) for flow in flows}

    def is_npv_positive(rate: float) -> bool:
        return (
            sum(
                amount / (1 + Decimal(rate)) ** year for year, amount in amounts.items()
            )
            > 0
        )

    with localcontext(
        prec=50 + 12 * min(len(flows), 100), Emin=MIN_EMIN, Emax=MAX_EMAX
    ):
        low, high, positive_at_low = MIN_RATE, MAX_RATE, is_npv_positive(MIN_RATE)
        while high - low > _TOLERANCE:
            mid = (low + high) / 2
            low, high = (
                (mid, high) if is_npv_positive(mid) == positive_at_low else (low, mid)
            )
    return low
