"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Every stage accepts null ids, duplicate rows, extra columns
and empty tables; each docstring describes how null and empty texts are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tallybridge.llm.decontamination import drop_contaminated
from tallybridge.llm.documents import stored
from tallybridge.llm.packing import pack_sequences
from tallybridge.llm.queries import read_input, training_labels
from tallybridge.llm.repeated_lines import drop_repeated_lines
from tallybridge.llm.simhash import drop_near_duplicates
from tallybridge.llm.tokens import count_tokens
from tallybridge.llm.toxicity import drop_toxic, fit_toxicity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts get the lowest score.
    """
    labelled_docs = read_input(spark, sf_dir, "documents")
    return drop_toxic(
        docs, fit_toxicity_model(labelled_docs, training_labels(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents this empties.

    Texts with no lines are kept. ``n_chars`` is recomputed if the column exists.
    """
    deduped = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. A text with no tokens gets a row with no sequence."""
    return pack_sequences(count_tokens(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output of each stage."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
