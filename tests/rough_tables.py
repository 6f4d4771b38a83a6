"""Synthetic dirty test data for all thirteen input tables.

Only the keys are guaranteed to be valid. Other columns are sampled from small value pools so that
nulls, zeros, negatives, ties, rounding midpoints, duplicates and edge-case strings occur together.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product

TEXTS = [
    None,
    "",
    " ",
    "East",
    "east",
    "East ",
    'a,"b"',
    "two\r\nlines",
    "back\\",
    "Zoë",
    "￮",
    "😀",
]
METRICS = [
    "Revenue",
    "Gross_Margin",
    "Op_Income",
    "Op_Expense",
    "revenue",
    "",
    "￮",
    "😀",
    None,
]
STATUSES = ["Above", "Beat", "In-Line", "Below", "Missed", "beat", "", None]
KPI_VALUES = [
    None,
    0,
    -100,
    -95,
    0.005,
    0.05,
    0.25,
    8,
    95,
    100,
    100.125,
    105,
    105.0001,
    160,
]
AMOUNTS = [None, 0, -40, 0.05, 0.25, 8, 16, 40, 40, 100, 125.55, 400, 2000, 2001]
FRACTIONS = [None, 0, -0.5, 0.04, 0.4]
FLAGS = [None, False, True]
CURRENCIES = ["USD", "EUR", "GBP", "usd", "XXX", None]
MONTHS = [date(year, month, 1) for year in (2023, 2024) for month in (1, 12)]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate records for every table, keyed by table name. Deterministic for a given seed."""
    draw = random.Random(seed)
    generators = (
        _generate_delivery_tables,
        _generate_tracker_tables,
        _generate_growth_tables,
        _generate_consolidation_tables,
        _generate_capital_tables,
        _generate_intercompany_tables,
    )
    return {
        name: rows for generate in generators for name, rows in generate(draw).items()
    }


def _random_nullable_list(
    draw: random.Random, make_element, max_length: int
) -> list | None:
    """Return a list of up to ``max_length`` elements. The list or any element may be null."""
    if draw.random() < 0.1:
        return None
    return [
        make_element() if draw.random() < 0.95 else None
        for _ in range(draw.randint(0, max_length))
    ]


def _generate_delivery_tables(draw: random.Random) -> dict[str, list[dict]]:
    pick = draw.choice
    unit_ids = [f"U{n}" for n in range(14)] + ["u1", "U1 ", "", '#"U,"', "￮", "😀"]

    def make_outlook_entry() -> dict:
        return {
            "week_num": pick([None, -1, 0, 1, 2, 5, 6, 6, 7, 9, 26, 27]),
            "demand_shock": pick([None, -2, -1, -0.5, 0, 0.25, 3]),
            "rate_shock": pick([None, -1.5, -0.05, 0, 0.001, 0.1]),
            "churn_signal": pick([*FLAGS, False]),
        }

    roster = [
        {
            "unit_id": unit_id,
            "network_id": pick([1, 1, 2, 3]),
            "region": pick(TEXTS),
            "onboard_week": pick([None, -8, -1, 0, 0, 1, 1, 3, 3, 25, 26, 40]),
            "daily_capacity": pick([None, -10, 0, 2, 10, 14, 500, 1500]),
            "outlook": _random_nullable_list(draw, make_outlook_entry, 12),
        }
        for unit_id in unit_ids[2:] + [f"idle {n}" for n in range(25)]
    ]
    weekly_reports = []
    for report_id in draw.sample(range(-50, 5000), 1100):
        week = pick([0, *range(1, 17), 39, 40, 49])
        network_id = pick([1, 1, 1, 1, 2, -3]) if week < 17 else 2
        jittered_start = date(2025, 1, 6) + timedelta(
            weeks=week - 1, days=pick([0, 0, 0, 1])
        )
        row = {
            "report_id": report_id,
            "network_id": network_id,
            "unit_id": pick(unit_ids),
            "region": pick(TEXTS),
            "week_start": pick([jittered_start] * 9 + [None]),
            "week_num": week,
            "plan_volume": pick([None, 0, -16] + [16, 80, 100, 104.6, 104.7, 400] * 3),
            "plan_rate": pick([None, 0, -1] + [2, 2.0001, 2.85] * 5),
            "plan_cost": pick([None, 0, -200, 200, 200, 800]),
            "actual_volume": pick([None, 0, -5.5] + [1, 80, 100, 101, 107.3] * 3),
            "actual_rate": pick([None, 0, -1] + [2, 2.0001, 2.0002, 3.1] * 3),
            "actual_cost": pick([None, 0, -11, 200, 200.01, 200.11, 200.12, 310]),
            "active_flag": pick([None, False] + [True] * 14),
            "reported_at": datetime(2025, 1, 5, 23, 59, 59, 999999)
            + timedelta(
                weeks=week, days=pick([0, 0, 7, 30]), microseconds=pick([0, 1])
            ),
        }
        weekly_reports += [row] * pick([1] * 12 + [2, 5])
    minimal_report = {
        "network_id": 4,
        "unit_id": "U3",
        "week_num": 2,
        "reported_at": datetime(1969, 7, 20),
    }
    weekly_reports.append({"report_id": 5001, **minimal_report})
    draw.shuffle(weekly_reports)
    return {"unit_roster": roster, "unit_weekly": weekly_reports}


def _generate_tracker_tables(draw: random.Random) -> dict[str, list[dict]]:
    pick = draw.choice
    calendar = [
        (2023, "Q3"),
        (2023, "Q4"),
        (2024, "Q1"),
        (2024, "Q2"),
        (2024, "Q4"),
        (2025, "Q1"),
    ]
    period_ends = [
        "Sep 30 2023",
        "Dec 31 2023",
        "Mar 1 2024",
        "Feb 30 2024",
        "soon",
        "",
    ]
    quarter_ids = draw.sample(range(1, 7), 6)
    quarters = [
        {
            "quarter_id": quarter_id,
            "fiscal_year": year,
            "quarter_label": label,
            "period_end": period_end,
        }
        for quarter_id, (year, label), period_end in zip(
            quarter_ids, calendar, period_ends, strict=True
        )
    ]

    def make_kpi_entry() -> dict:
        return {
            "metric": pick(METRICS),
            "unit": pick([None, "PCT", "USD_M"]),
            "higher_is_better": pick(FLAGS),
            "guidance": _random_nullable_list(draw, lambda: pick(KPI_VALUES), 6),
            "actual": _random_nullable_list(draw, lambda: pick(KPI_VALUES), 6),
            "status": _random_nullable_list(draw, lambda: pick(STATUSES), 5),
            "notes": _random_nullable_list(draw, lambda: pick(TEXTS), 5),
        }

    companies = [
        {
            "company_id": company_id,
            "ticker": pick(TEXTS),
            "company_name": pick(TEXTS),
            "currency": pick(CURRENCIES),
            "sector": pick([None, "", "Audio", "video"] + ["Video"] * 5),
            "fiscal_year": pick([None, 2022, 2024, 2024, 2024, 2025]),
            "kpi_store": _random_nullable_list(draw, make_kpi_entry, 9),
        }
        for company_id in range(1, 25)
    ]

    def make_fact_rows(id_column: str, **choices: list) -> list[dict]:
        return [
            {
                id_column: row_id,
                "company_id": pick([None, 99, 1, 1, 2, 3, 4]),
                "quarter_id": pick([None, -9, *quarter_ids, *quarter_ids]),
                "metric": pick(METRICS + METRICS[:3]),
                **{column: pick(options) for column, options in choices.items()},
            }
            for row_id in draw.sample(range(-20, 2000), 450)
        ]

    return {
        "companies": companies,
        "fiscal_quarters": quarters,
        "guidance": make_fact_rows(
            "guid_id", kpi_value=KPI_VALUES, unit=[None, "PCT", "USD_M"]
        ),
        "actuals": make_fact_rows(
            "actual_id", kpi_value=KPI_VALUES, unit=[None, "pct", "USD_M"]
        ),
        "variance_log": make_fact_rows(
            "log_id", status=STATUSES, analyst_note=[*TEXTS, "long " * 5000]
        ),
    }


def _generate_growth_tables(draw: random.Random) -> dict[str, list[dict]]:
    pick = draw.choice
    amount_columns = [
        "revenue",
        "operating_income",
        "net_income",
        "content_cost",
        "marketing_cost",
    ]
    segments, financials = [], []
    for company_id, year in product(range(1, 28), range(2019, 2026)):
        if company_id % 9 == 0 and year != 2024:
            continue
        key = {"company_id": company_id, "fiscal_year": year}
        annual_row = key | {
            name: pick(AMOUNTS)
            for name in [*amount_columns, "active_users", "gross_adds"]
        }
        annual_row |= {
            name: pick(FRACTIONS) for name in ["gross_margin", "monthly_churn"]
        }
        financials += [annual_row] * pick([0, 1, 1, 1, 1, 3])
        for segment in ["Home", "home", "Total", "", "North"]:
            metric_columns = ["subscribers", "arpu", "revenue", "direct_cost"]
            row = (
                key
                | {"segment": segment}
                | {name: pick(AMOUNTS) for name in metric_columns}
            )
            segments += [row] * pick([0, 0, 1, 1, 2])
    return {"segment_years": segments, "financials": financials}


def _generate_consolidation_tables(draw: random.Random) -> dict[str, list[dict]]:
    pick = draw.choice
    scenarios = ["strong", "base", "weak", "Base"]
    rates = [
        {"scenario": scenario, "currency": currency, "month_start": month, "rate": rate}
        for scenario, currency, month in product(scenarios, CURRENCIES[:4], MONTHS)
        for rate in [pick([None, 0, -1] + [0.000001, 0.5, 1.25, 1.333333] * 3)]
        if draw.random() < 0.9
    ]
    entity_names = [None, "", "A Marketplace", "A Marketplace Marketplace EU"]
    entity_names += ["A marketplace", "😀 Marketplace"]
    postings = [
        {
            "posting_id": posting_id,
            "group_id": pick([1] * 12 + list(range(2, 20))),
            "entity_id": pick([-70_000, -1, 1, 2, 3, 70_000, 2**40]),
            "entity_name": pick(entity_names),
            "currency": pick(CURRENCIES + CURRENCIES[:3]),
            "month_start": (month := pick(MONTHS)),
            "gmv": pick([None, 0, 0.01, -12.5, 12.5, 37.5, -1000, 1000, 87_654_321.99]),
            "posted_at": datetime(month.year, month.month, 1)
            + timedelta(
                days=pick([-5, 31, 59, 60, 62, 400]), microseconds=pick([-1, 0])
            ),
        }
        for posting_id in draw.sample(range(1, 2000), 260)
    ]
    return {"entity_gmv": postings, "fx_rates": rates}


def _generate_capital_tables(draw: random.Random) -> dict[str, list[dict]]:
    pick = draw.choice

    def sample_assumption(*candidates: float) -> float | None:
        return (
            pick(candidates)
            if draw.random() < 0.92
            else pick([None, 0, -candidates[0]])
        )

    def make_sponsor_flow() -> dict:
        return {
            "year_num": pick([None, -1, 0, 0, 1, 2, 3, 7, 40]),
            "amount": pick([None, 0, -100, -0.3, 0.1, 0.2, 60, 100, 5000]),
        }

    projects = [
        {
            "project_id": project_id,
            "portfolio_id": pick([None, 1, 1, 1, draw.randint(2, 60)]),
            "project_name": pick(TEXTS),
            "size_mw": sample_assumption(50, 0.0001, 0.0015, 33.3333, 900),
            "cost_per_mw": sample_assumption(13, 0.001, 7.7777),
            "yield_on_cost": sample_assumption(0.119, 0.01, 0.02, 0.075, 0.1, 40),
            "loan_to_cost": sample_assumption(0.55, 0, 0.5, 1, 1.5),
            "debt_rate": sample_assumption(0.055, 0.05, 0.1),
            "discount_rate": sample_assumption(1, 0.085, -0.5, -2),
            "exit_cap_rate": sample_assumption(0.065, 0.005, 0.01, 0.1, 900),
            "build_months": sample_assumption(1, 2, 3, 7, 22),
            "hold_years": sample_assumption(1, 2, 3, 6, 30),
            "ramp": _random_nullable_list(
                draw, lambda: pick([-10, -0.5, 0, 0.25, 0.5, 0.75, 0.85, 1.2]), 4
            ),
            "draw_weights": _random_nullable_list(
                draw, lambda: pick([-3, 0, 0, 0.0001, 1, 1, 7]), 8
            ),
            "sponsor_flows": _random_nullable_list(draw, make_sponsor_flow, 9),
        }
        for project_id in range(400)
    ]
    return {"projects": projects}


def _generate_intercompany_tables(draw: random.Random) -> dict[str, list[dict]]:
    pick, bookings = draw.choice, []
    for booking_id in range(900):
        booking = {
            "booking_id": booking_id,
            "group_id": pick([1, 1, 2, 77]),
            "seller_id": pick([None, 1, 2, 1, 2, 3]),
            "buyer_id": pick([None, 1, 2, 1, 2, 3]),
            "side": pick([None, "Sale"] + ["sale", "purchase"] * 5),
            "invoice_no": pick(
                [None, " -", "IC-1", "ic 1", "IC1", "IC-2", "é", "É", "IC\t1"]
            ),
            "currency": pick(CURRENCIES + CURRENCIES[:2] * 3),
            "month_start": pick(MONTHS),
            "amount": pick([None, 0, -5, 5, 5, 5, 5.005, 5.006, 10]),
        }
        bookings += [booking] * pick([1, 1, 2])
    return {"intercompany_bookings": bookings}
