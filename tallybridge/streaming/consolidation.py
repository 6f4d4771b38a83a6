"""Streaming job that updates each group's monthly statement as postings arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybridge.operators import consolidation
from tallybridge.operators.consolidation import (
    BASE_SCENARIO,
    GROUP_MONTH_KEY,
    UNPRICED_REASON_SQL,
    ConsolidationTerms,
)
from tallybridge.operators.groups import with_columns
from tallybridge.sources.frames import to_report
from tallybridge.sources.store import Revision, Store
from tallybridge.sources.tables import read_validated_tables
from tallybridge.streaming.runner import follow, replay_table

# A posting is late if posted in or after the second calendar month following its accounting month.
_IS_LATE_POSTING = "date(posted_at) >= add_months(trunc(month_start, 'month'), 2)"


def follow_consolidation(
    postings: DataFrame,
    fx_rates: DataFrame,
    store: Store,
    every: str | None = None,
    terms: ConsolidationTerms = ConsolidationTerms(),
    scenario: str = BASE_SCENARIO,
) -> StreamingQuery:
    """Upsert monthly totals into ``statement`` and append unpriced postings to ``quarantine``.

    Only counts and GMV accumulate in state. Revenue is recomputed from them, so overhead is charged
    once per month regardless of how many micro-batches its postings span.
    """

    def process_batch(revision: Revision, updates_df: DataFrame) -> None:
        revenue_df = with_columns(
            updates_df.filter("held IS NULL").drop("held"),
            gross_revenue=consolidation.compute_gross_revenue("usd_gmv", terms),
            late_revenue=consolidation.compute_gross_revenue("late_gmv", terms),
        )
        revision.upsert(
            "statement",
            consolidation.with_net_revenue(revenue_df, terms),
            GROUP_MONTH_KEY,
        )
        revision.append(
            "quarantine", updates_df.filter("held IS NOT NULL").select("held.*")
        )

    # An unpriced posting is emitted twice: once to count toward its month, and once under its own
    # grouping key so that it passes through the aggregation to quarantine.
    quarantine_struct_sql = f"struct({', '.join(postings.columns)}, scenario, reason)"
    priced_df = with_columns(
        consolidation.with_fx_rate(postings, fx_rates, terms, scenario),
        reason=UNPRICED_REASON_SQL,
    ).selectExpr(
        "*",
        f"explode(slice(array(NULL, {quarantine_struct_sql}), 1, nvl2(reason, 2, 1))) AS held",
    )
    totals_df = consolidation.aggregate_priced_postings(
        priced_df,
        [*GROUP_MONTH_KEY, "held"],
        postings="count(*)",
        late_gmv=consolidation.translated_total_sql(where=_IS_LATE_POSTING),
    )
    return follow("consolidation", totals_df, store, process_batch, every)


def stream_consolidation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    terms: ConsolidationTerms = ConsolidationTerms(),
) -> DataFrame:
    """Replay the postings as a stream and return each group's consolidated monthly revenue."""
    store = Store.for_job(spark, output_dir, "stream_consolidation")
    postings = replay_table(data_dir, "entity_gmv", store)
    (fx_rates,) = read_validated_tables(spark, data_dir, "fx_rates")
    follow_consolidation(postings, fx_rates, store, terms=terms).awaitTermination()
    metric_columns = (
        "postings",
        "unpriced_postings",
        "gross_revenue",
        "net_revenue",
        "late_revenue",
    )
    return to_report(store.read("statement"), *GROUP_MONTH_KEY, *metric_columns)
