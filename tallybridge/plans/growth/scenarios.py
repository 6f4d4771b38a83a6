"""Bull, base and bear scenarios shared by all forecasts."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from tallybridge.errors import SettingError
from tallybridge.sources.frames import table_from_records
from tallybridge.sources.schemas import TEXT, record


@dataclass(frozen=True)
class Scenario:
    """Forecast assumptions, expressed as annual rates (0.15 means 15%)."""

    scenario: str
    growth: float  # growth in users, subscribers and revenue
    margin_shift: float = 0.0  # added to the operating margin
    churn_growth: float = 0.0  # growth in the monthly churn rate
    cac_growth: float = 0.0  # growth in customer acquisition cost


SCENARIOS = (
    Scenario("bull", growth=0.15, margin_shift=0.01, churn_growth=-0.05),
    Scenario("base", growth=0.08, cac_growth=0.03),
    Scenario(
        "bear", growth=-0.02, margin_shift=-0.01, churn_growth=0.05, cac_growth=0.06
    ),
)


def build_scenario_table(
    spark: SparkSession, scenarios: Sequence[Scenario], *fields: str
) -> DataFrame:
    """Build a DataFrame with one row per scenario, holding its name and the requested fields."""
    if len({scenario.scenario for scenario in scenarios}) < len(scenarios):
        raise SettingError("scenario names must differ")
    schema = record(scenario=TEXT, **dict.fromkeys(fields, DoubleType()))
    return table_from_records(spark, map(asdict, scenarios), schema)
