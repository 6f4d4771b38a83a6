"""The declared schemas of the thirteen input tables. Types are never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallybridge.errors import SchemaMismatchError

ID = LongType()
INT = IntegerType()
TEXT = StringType()
FLAG = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
VOLUME = DecimalType(14, 1)
RATE = DecimalType(12, 4)
MONEY = DecimalType(18, 2)
FIGURE = DecimalType(18, 4)
FRACTION = DecimalType(8, 4)


def record(**fields: DataType) -> StructType:
    """Build a struct type from the given fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SCHEMAS: dict[str, StructType] = {
    # One row per weekly report submitted for a delivery unit. Duplicates share a report_id.
    "unit_weekly": record(
        report_id=ID,
        network_id=ID,
        unit_id=TEXT,
        region=TEXT,
        week_start=DATE,
        week_num=INT,
        plan_volume=VOLUME,
        plan_rate=RATE,
        plan_cost=MONEY,
        actual_volume=VOLUME,
        actual_rate=RATE,
        actual_cost=MONEY,
        active_flag=FLAG,
        reported_at=TIME,
    ),
    # One row per delivery unit, with planning assumptions for individual weeks of the next cycle.
    "unit_roster": record(
        unit_id=TEXT,
        network_id=ID,
        region=TEXT,
        onboard_week=INT,
        daily_capacity=INT,
        outlook=ArrayType(
            record(
                week_num=INT,
                demand_shock=FRACTION,
                rate_shock=FRACTION,
                churn_signal=FLAG,
            )
        ),
    ),
    # One row per company, with its latest filing: four arrays per metric, indexed by quarter.
    "companies": record(
        company_id=ID,
        ticker=TEXT,
        company_name=TEXT,
        currency=TEXT,
        sector=TEXT,
        fiscal_year=INT,
        kpi_store=ArrayType(
            record(
                metric=TEXT,
                unit=TEXT,
                higher_is_better=FLAG,
                guidance=ArrayType(FIGURE),
                actual=ArrayType(FIGURE),
                status=ArrayType(TEXT),
                notes=ArrayType(TEXT),
            )
        ),
    ),
    # Fiscal calendar: one row per fiscal year and quarter.
    "fiscal_quarters": record(
        quarter_id=ID, fiscal_year=INT, quarter_label=TEXT, period_end=TEXT
    ),
    # Guidance, actuals and commentary per company and quarter. A higher ID means a later filing.
    "guidance": record(
        guid_id=ID,
        company_id=ID,
        quarter_id=ID,
        metric=TEXT,
        kpi_value=FIGURE,
        unit=TEXT,
    ),
    "actuals": record(
        actual_id=ID,
        company_id=ID,
        quarter_id=ID,
        metric=TEXT,
        kpi_value=FIGURE,
        unit=TEXT,
    ),
    "variance_log": record(
        log_id=ID,
        company_id=ID,
        quarter_id=ID,
        metric=TEXT,
        status=TEXT,
        analyst_note=TEXT,
    ),
    # One row per company, geographic segment and year: subscribers in thousands, money in millions.
    "segment_years": record(
        company_id=ID,
        segment=TEXT,
        fiscal_year=INT,
        subscribers=MONEY,
        arpu=MONEY,
        revenue=MONEY,
        direct_cost=MONEY,
    ),
    # One row per company annual report: users in thousands, money in millions.
    "financials": record(
        company_id=ID,
        fiscal_year=INT,
        revenue=MONEY,
        operating_income=MONEY,
        net_income=MONEY,
        content_cost=MONEY,
        marketing_cost=MONEY,
        gross_margin=FRACTION,
        active_users=MONEY,
        gross_adds=MONEY,
        monthly_churn=FRACTION,
    ),
    # One row per gross merchandise value posting by a legal entity, in thousands of its currency.
    "entity_gmv": record(
        posting_id=ID,
        group_id=ID,
        entity_id=ID,
        entity_name=TEXT,
        currency=TEXT,
        month_start=DATE,
        gmv=MONEY,
        posted_at=TIME,
    ),
    # Reporting currency per unit of local currency: one row per scenario, currency and month.
    "fx_rates": record(
        scenario=TEXT, currency=TEXT, month_start=DATE, rate=DecimalType(12, 6)
    ),
    # One row per party's booking of an intercompany invoice. Duplicates share a booking_id.
    "intercompany_bookings": record(
        booking_id=ID,
        group_id=ID,
        seller_id=ID,
        buyer_id=ID,
        side=TEXT,
        invoice_no=TEXT,
        currency=TEXT,
        month_start=DATE,
        amount=DecimalType(18, 3),
    ),
    # One row of assumptions per capital project: money in millions, rates as annual fractions.
    "projects": record(
        project_id=ID,
        portfolio_id=ID,
        project_name=TEXT,
        size_mw=RATE,
        cost_per_mw=RATE,
        yield_on_cost=RATE,
        loan_to_cost=RATE,
        debt_rate=RATE,
        discount_rate=RATE,
        exit_cap_rate=RATE,
        build_months=INT,
        hold_years=INT,
        ramp=ArrayType(DecimalType(6, 4)),
        draw_weights=ArrayType(RATE),
        sponsor_flows=ArrayType(record(year_num=INT, amount=FIGURE)),
    ),
}

# If missing from a table, these columns are read as null, meaning no outlook or no new filing.
OPTIONAL_COLUMNS = ("outlook", "kpi_store")

# The roster schema without the nested outlook column, used for CSV import and export.
FLAT_ROSTER_SCHEMA = StructType(
    [field for field in SCHEMAS["unit_roster"] if field.name != "outlook"]
)


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` listing every declared column that is missing or mistyped.

    Column order, nullability, extra columns and missing ``OPTIONAL_COLUMNS`` are ignored.
    """
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in SCHEMAS[table_name]
        if actual_types.get(field.name) != field.dataType.simpleString()
        and (field.name in actual_types or field.name not in OPTIONAL_COLUMNS)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(mismatches)}")
