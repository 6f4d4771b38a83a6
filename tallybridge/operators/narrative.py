"""Narrative text for the weekly review: a summary and recommended actions for each network."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    isnotnull,
    lit,
    map_from_arrays,
    when,
)

from tallybridge.functions.arithmetic import Expr, rounded_percent, to_column
from tallybridge.functions.text import format_money
from tallybridge.operators import diagnostics, variance
from tallybridge.operators.groups import aggregate, with_columns
from tallybridge.operators.variance import NETWORK_KEY, VARIANCE_EXPR
from tallybridge.sources.frames import materialize

# Maps each volume shortfall cause to its description and recommended action.
_SHORTFALL_ADVICE = {
    "churn": ("units that left", "Replace their capacity or take them out of the plan"),
    "capacity": ("plans above capacity", "Add capacity or cap those units' targets"),
    "ramp": ("new units still ramping up", "Review onboarding and plan a slower ramp"),
    "unknown_unit": (
        "units missing from the roster",
        "Complete the roster before judging them",
    ),
    "demand": (
        "demand",
        "Tell soft demand from a high forecast before cutting targets",
    ),
}


def action_plan(
    latest: DataFrame, roster: DataFrame, weeks: int = 4, k: int = 5
) -> DataFrame:
    """Build numbered paragraphs for each network: a summary followed by recommended actions.

    ``amount`` is the monetary amount that a paragraph refers to. Unit-level actions cover the last
    ``weeks`` weeks and list at most ``k`` units.
    """
    (weekly_totals,) = materialize(
        variance.aggregate_bridge_totals(latest, [*NETWORK_KEY, "week_num"])
    )
    (recent_variances,) = materialize(
        variance.aggregate_recent_unit_variances(latest, weeks, totals=weekly_totals)
    )
    sections = [
        _to_narrative_section(_summary(weekly_totals), 1, "summary", "Finance"),
        _to_narrative_section(
            _build_rate_review(latest, recent_variances, weeks, k),
            2,
            "rate_review",
            "Operations",
        ),
        _to_narrative_section(
            _build_volume_review(latest, roster), 3, "volume_review", "Planning"
        ),
        _to_narrative_section(
            _build_deep_dive(recent_variances, weeks, k),
            4,
            "unit_deep_dive",
            "Operations",
        ),
    ]
    sections_by_network = aggregate(
        reduce(DataFrame.unionByName, sections),
        NETWORK_KEY,
        items="sort_array(collect_list(struct(priority, topic, owner, amount, text)))",
    )
    return sections_by_network.selectExpr(
        *NETWORK_KEY, "posexplode(items) AS (position, item)"
    ).selectExpr(
        *NETWORK_KEY,
        "position + 1 AS item_num",
        "item.topic",
        "item.owner",
        "item.amount",
        "item.text",
    )


def _to_narrative_section(
    df: DataFrame, priority: int, topic: str, owner: str
) -> DataFrame:
    labels = (f"{priority} AS priority", f"'{topic}' AS topic", f"'{owner}' AS owner")
    return df.selectExpr(*NETWORK_KEY, *labels, "amount", "text")


def _format_sentence(template: str, *values: Expr) -> Column:
    """Fill the template's ``%s`` placeholders, returning null if the first value is null."""
    formatted = format_string(template, *map(to_column, values))
    return when(isnotnull(to_column(values[0])), formatted)


def _ranked_list_sql(item_sql: str) -> str:
    """Build SQL for a comma-separated list of an expression over a network's top units, by rank."""
    return f"array_join(sort_array(collect_list(struct(place, {item_sql} AS item))).item, ', ')"


def _summary(weekly_totals: DataFrame) -> DataFrame:
    totals = variance.with_variance_drivers(
        variance.aggregate_bridge_totals(weekly_totals, NETWORK_KEY, empty_as_zero=True)
    )
    abs_variance_pct = F.abs(rounded_percent("nullif(amount, 0)", "plan_cost", 1))
    direction_template = "if({} < 0, 'favourable', 'unfavourable')"
    text = concat_ws(
        "",
        _format_sentence(
            "Cost was %s against a plan of %s",
            format_money("actual_cost"),
            format_money("plan_cost"),
        ),
        _format_sentence(
            ", %s%% %s plan", abs_variance_pct, "if(amount < 0, 'under', 'over')"
        ),
        _format_sentence(
            ". The main driver was %s (%s %s)",
            "main_driver",
            format_money("main_effect"),
            direction_template.format("main_effect"),
        ),
        _format_sentence(
            ", offset by %s (%s %s)",
            "offset_by",
            format_money("offset_effect"),
            direction_template.format("offset_effect"),
        ),
        lit("."),
    )
    return with_columns(totals, amount=VARIANCE_EXPR).withColumn("text", text)


def _build_rate_review(
    latest: DataFrame, recent_variances: DataFrame, weeks: int, k: int
) -> DataFrame:
    top_rate_units = aggregate(
        variance.rate_concentration(recent_variances, k),
        NETWORK_KEY,
        amount="sum(rate_effect)",
        share="int(round(max(cumulative_share_pct)))",
        units=_ranked_list_sql("unit_id"),
    )
    regional_drift = diagnostics.regional_rate_drift(latest)
    positive_drift = regional_drift.filter("weekly_drift > 0 AND region IS NOT NULL")
    top_drift_region = aggregate(
        positive_drift, NETWORK_KEY, region="min_by(region, struct(drift_rank, region))"
    )
    text = concat_ws(
        " ",
        _format_sentence(
            "Review the rate cards of %s: they carry %s, or %s%% of the unfavourable rate effect"
            f" of the last {weeks} weeks.",
            "units",
            format_money("amount"),
            "share",
        ),
        _format_sentence("Rates are drifting up fastest in %s.", "region"),
    )
    return top_rate_units.join(top_drift_region, list(NETWORK_KEY), "left").withColumn(
        "text", text
    )


def _build_volume_review(latest: DataFrame, roster: DataFrame) -> DataFrame:
    shortfalls = aggregate(
        diagnostics.volume_shortfall_causes(latest, roster),
        NETWORK_KEY,
        amount="sum(volume_effect)",
        largest="min(struct(volume_effect, cause))",
    ).filter("amount < 0")
    advice = map_from_arrays(
        lit(list(_SHORTFALL_ADVICE)),
        lit([list(pair) for pair in _SHORTFALL_ADVICE.values()]),
    )[col("largest.cause")]
    text = _format_sentence(
        "Volume below plan lowered cost by %s, which is not a saving."
        " The largest cause is %s (%s). %s.",
        format_money("amount"),
        advice[0],
        format_money("largest.volume_effect"),
        advice[1],
    )
    return shortfalls.withColumn("text", text)


def _build_deep_dive(recent_variances: DataFrame, weeks: int, k: int) -> DataFrame:
    overruns = aggregate(
        variance.worst_units(recent_variances, k).filter("cost_variance > 0"),
        NETWORK_KEY,
        amount="sum(cost_variance)",
        units=_ranked_list_sql("unit_id"),
    )
    text = _format_sentence(
        f"Look into %s, %s over plan in the last {weeks} weeks, for local labour cost,"
        " onboarding delays or one-off disruptions.",
        "units",
        format_money("amount"),
    )
    return overruns.withColumn("text", text)
