"""Tests for schema validation, CSV I/O, parameterized SQL and the shared working directory."""

from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallybridge.errors import SchemaMismatchError, SettingError, SqlStatementError
from tallybridge.plans.tracker.reports import named_sql_report
from tallybridge.session import new_work_dir
from tallybridge.sources import frames, schemas, tables
from tallybridge.sources.csv_files import read_csv, write_csv
from tests.tables import make_df, report, values, write_tables

NULLABLE_TEXT = st.none() | st.text(max_size=6)
# Synthetic data: every short combination of characters that are special to a CSV parser.
CSV_SPECIAL_CHAR_STRINGS = [
    "".join(chars)
    for size in range(5)
    for chars in product('a", \r\n\\#\0', repeat=size)
]
SIMPLE_SCHEMA = schemas.record(id=schemas.INT, amount=schemas.MONEY, flag=schemas.FLAG)


def read_csv_text(spark, tmp_path, text):
    (tmp_path / "lines.csv").write_bytes(text.encode())
    return read_csv(spark, str(tmp_path / "lines.csv"), SIMPLE_SCHEMA).collect()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    # Synthetic data: strings that CSV readers are known to corrupt.
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"',
        "\n",
        "\r",
        "a\r\nb",
        "\\",
        '\\"',
        "#",
    ]
    texts += [
        "\0",
        "\N{BOM}a",
        "null",
        "\\N",
        "é😀\N{LINE SEPARATOR}",
        "long " * 20_000,
    ]
    boundary_values = {
        "actual_cost": Decimal("-9999999999999999.99"),
        "plan_rate": Decimal("0.0001"),
        "reported_at": datetime(2025, 3, 9, 2, 30, 0, 999_999),
    }
    rows = [report("U1", 1, region=text, **boundary_values) for text in texts] + [
        {"report_id": -(2**63)}
    ]
    weekly_df = make_df(spark, "unit_weekly", rows)
    write_csv(weekly_df, str(tmp_path / "csv"))
    assert values(read_csv(spark, str(tmp_path / "csv"), weekly_df.schema)) == values(
        weekly_df
    )
    assert (
        read_csv(spark, str(tmp_path / "csv"), weekly_df.schema)
        .exceptAll(weekly_df)
        .isEmpty()
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@example([(text, text) for text in CSV_SPECIAL_CHAR_STRINGS])
@example([(text * 20_000, text) for text in CSV_SPECIAL_CHAR_STRINGS[::97]])
@given(st.lists(st.tuples(NULLABLE_TEXT, NULLABLE_TEXT), min_size=60))
def test_csv_round_trip_preserves_arbitrary_text_in_any_column(
    spark, tmp_path_factory, rows
):
    schema = schemas.record(a=schemas.TEXT, b=schemas.TEXT)
    csv_dir = tmp_path_factory.mktemp("csv")
    df = frames.table_from_records(spark, [{"a": a, "b": b} for a, b in rows], schema)
    write_csv(df, str(csv_dir / "out"))
    assert read_csv(spark, str(csv_dir / "out"), schema).collect() == rows


def test_csv_round_trip_preserves_small_decimals(spark, tmp_path):
    df = spark.sql("SELECT explode(array(0.0000000001, 0)) AS amount")
    write_csv(df, str(tmp_path / "csv"))
    assert values(read_csv(spark, str(tmp_path / "csv"), df.schema)) == [(0,), (1e-10,)]


def test_booleans_are_written_as_true_false_and_also_parsed_from_digits(
    spark, tmp_path
):
    write_csv(spark.sql("SELECT true AS yes, false AS no"), str(tmp_path / "out"))
    assert next((tmp_path / "out").glob("*.csv")).read_text() == "yes,no\nTrue,False\n"
    text = "id,amount,flag\r\n1,1.500,True\r\n2,,0\r\n3,-2,1\r\n4,0,\r\n"
    rows = read_csv_text(spark, tmp_path, text)
    assert rows == [(1, 1.5, True), (2, None, False), (3, -2, True), (4, 0, None)]


# Synthetic data: each file is malformed in one way.
@pytest.mark.parametrize(
    "text",
    [
        "id,amount,flag\none,1,True\n",
        "id,amount,flag\n1,1.005,True\n",
        'id,amount,flag\n1,"1,5",True\n',
        "id,amount,flag\n1,99999999999999999,True\n",
        "id,amount,flag\n1,1,yes\n",
        "id,amount,flag\n1,1\n",
        "id,amount,flag\n1,1,True,surplus\n",
        "amount,id,flag\n1,1,True\n",
    ],
)
def test_read_csv_fails_on_malformed_input(spark, tmp_path, text):
    with pytest.raises(Exception, match="does not fit|FAILED_READ_FILE"):
        read_csv_text(spark, tmp_path, text)


def test_schema_validation_reports_all_mismatches(spark, tmp_path):
    invalid_df = spark.sql(
        "SELECT 'base' AS scenario, 'EUR' AS currency, 1D AS rate, 1 AS extra"
    )
    invalid_df.write.parquet(tables.table_path(tmp_path, "fx_rates"))
    with pytest.raises(
        SchemaMismatchError, match="month_start .* missing; rate .* but is double$"
    ):
        tables.read_validated_tables(spark, tmp_path, "fx_rates")


def test_conform_to_schema_maps_source_columns(spark):
    source_df = spark.sql(
        "SELECT 'EUR' AS ccy, '2025-03-01' AS month_start, 1.08D AS rate"
    )
    rates_df = frames.conform_to_schema(
        source_df, "fx_rates", scenario="'base'", currency="ccy"
    )
    schemas.validate_schema("fx_rates", rates_df.schema)
    assert values(rates_df, "scenario", "currency", "rate") == [("base", "EUR", 1.08)]


def test_table_from_records_enforces_schema(spark):
    assert frames.table_from_records(spark, [{"id": 1}], SIMPLE_SCHEMA).collect() == [
        (1, None, None)
    ]
    with pytest.raises(pa.ArrowInvalid):
        frames.table_from_records(spark, [{"id": "one"}], SIMPLE_SCHEMA)


def test_bound_parameters_prevent_sql_injection(spark, tmp_path, rough):
    # Synthetic data: a name that would break the statement if interpolated into it.
    name = "O'Neil' OR '1' = '1"
    companies = [{"company_id": 1, "company_name": name}, {"company_id": 2}]
    data_dir = write_tables(tmp_path, **rough | {"companies": companies})
    statement = "SELECT company_id FROM companies WHERE company_name = :name"
    assert named_sql_report(spark, data_dir, statement, {"name": name}).collect() == [
        (1,)
    ]


@pytest.mark.parametrize(
    ("statement", "fault"),
    [
        ("SELEC 1", "SYNTAX"),
        ("SELECT nope FROM guidance", "nope"),
        ("SELECT :unset", "unset"),
    ],
)
def test_invalid_sql_raises_descriptive_error(spark, small_dir, statement, fault):
    with pytest.raises(SqlStatementError, match=fault):
        named_sql_report(spark, small_dir, statement)


def test_sql_report_accepts_only_read_only_queries(spark, small_dir, tmp_path):
    query = "WITH one AS (SELECT 1 AS n) SELECT * FROM one ORDER BY n;"
    assert named_sql_report(spark, small_dir, query).collect() == [(1,)]
    insert = f"INSERT OVERWRITE DIRECTORY '{tmp_path}/out' USING parquet SELECT 1 AS n"
    for statement in (insert, f"WITH one AS (SELECT 1) {insert}", "DROP VIEW guidance"):
        with pytest.raises(SqlStatementError):
            named_sql_report(spark, small_dir, statement)
    assert not list(tmp_path.iterdir())


def make_stub_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_work_dirs_are_unique_and_under_configured_checkpoint_dir():
    session = make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_work_dir(session, "job").startswith("hdfs:///shared/tallybridge/job-")
    assert new_work_dir(session, "job") != new_work_dir(session, "job")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        new_work_dir(make_stub_session({}), "job")


def test_local_session_without_checkpoint_dir_creates_and_reuses_fallback_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    first_dir, second_dir = (Path(new_work_dir(session, "job")) for _ in range(2))
    assert first_dir.parent == second_dir.parent and first_dir.parents[1].is_dir()
