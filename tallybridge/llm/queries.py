"""Queries that run each corpus operator on its full input table with production settings.

The input directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallybridge.llm.cross_entropy import cross_entropy_difference
from tallybridge.llm.decontamination import find_benchmark_overlaps
from tallybridge.llm.neighbours import build_index, search
from tallybridge.llm.packing import pack_sequences
from tallybridge.llm.quality import fit_quality_model, score_quality
from tallybridge.llm.repeated_lines import dedup_lines
from tallybridge.llm.repeated_substrings import MIN_PASSAGE_WORDS, dedup_substrings
from tallybridge.llm.simhash import group_near_duplicates
from tallybridge.llm.tokens import count_tokens
from tallybridge.llm.toxicity import fit_toxicity_model, score_toxicity
from tallybridge.operators.groups import broadcast_if_small
from tallybridge.sources.tables import table_path

# Hold out 25% of the documents from training so their labels can be used for evaluation.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 4 <=> 2"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the holdout set."""
    return read_input(spark, data_dir, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document's tokens to positions in sequences of 512 to 8,192 tokens."""
    return pack_sequences(count_tokens(read_input(spark, data_dir, "documents")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all document passages that match 11 of 13 words of a benchmark item."""
    docs = read_input(spark, data_dir, "documents")
    return find_benchmark_overlaps(docs, read_input(spark, data_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and flagged sentences."""
    docs = read_input(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, training_labels(spark, data_dir))
    return _with_holdout_flag(score_toxicity(docs, model))


def line_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of at least three lines or 50 words that appear earlier in the corpus."""
    return dedup_lines(read_input(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being good quality."""
    docs = read_input(spark, data_dir, "documents")
    return _with_holdout_flag(
        score_quality(docs, fit_quality_model(docs, training_labels(spark, data_dir)))
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_near_duplicates(read_input(spark, data_dir, "documents"))


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's removed duplicate spans (400+ bytes) and a digest of the remainder.

    ``n_repeated_words`` counts the words in duplicate passages of more than 50 words, whether or
    not they were removed.
    """
    docs = read_input(spark, data_dir, "documents")
    return dedup_substrings(docs, passage_words=MIN_PASSAGE_WORDS).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "spans",
        "aggregate(passages, 0L, (total, run) -> total + run.end - run.start) AS n_repeated_words",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose ID is divisible by 20."""
    embeddings = read_input(spark, data_dir, "embeddings")
    return search(build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), k=20)


def likeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's cross-entropy difference, using documents labelled good as the target."""
    positive_labels = (
        read_input(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id", "quality")
    )
    docs = read_input(spark, data_dir, "documents").select("doc_id", "text")
    labelled_docs = docs.join(
        broadcast_if_small(positive_labels.distinct()), "doc_id", "left"
    )
    return cross_entropy_difference(labelled_docs, col("quality") == 1)


def _with_holdout_flag(scores: DataFrame) -> DataFrame:
    return scores.selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "* EXCEPT (doc_id)"
    )
