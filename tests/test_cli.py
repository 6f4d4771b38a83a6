"""CLI tests that run in the shared test Spark session."""

import inspect

import pytest
from tallybridge.errors import SettingError
from tallybridge.parameters import parse_settings
from tallybridge.plans.consolidation.jobs import consolidation_close
from tallybridge.registry import discover_queries
from tallybridge.sources.csv_files import write_csv
from tests.tables import values

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    "setting",
    [
        "terms",
        "month=2025-03-01",
        "terms.tax=1",
        "months=March",
        "output_dir=elsewhere",
    ],
)
def test_rejects_invalid_setting(setting):
    with pytest.raises(SettingError):
        parse_settings(consolidation_close, [setting])
