"""Helpers for keying documents, joining results back to them, and sampling labelled examples.

The document key is the id plus a hash of the text, so rows with a null id, or with an id shared by
a different text, still get their own results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, size, xxhash64

from tallybridge.errors import SettingError
from tallybridge.operators.groups import MAX_BROADCAST_ROWS, aggregate
from tallybridge.sources.frames import materialize, spread

DOC_KEY = ["doc_id", "text_hash"]
DOC_KEY_SCHEMA = "doc_id long, text_hash long"

_COPIES_PER_CHUNK = 2**14


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage, so it survives executor loss, and read it back."""
    return materialize(df)[0]


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select only ``DOC_KEY`` and ``text``, to avoid name collisions with intermediate columns."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )


def join_doc_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join documents (alias ``doc``) to materialized results (alias ``found``) on ``DOC_KEY``.

    The results are broadcast if their combined row and array element count is small enough, which
    avoids shuffling the texts. Otherwise both sides are shuffled.
    """
    array_sizes = [
        size(name) for name, dtype in results.dtypes if dtype.startswith("array")
    ]
    n_entries = results.select(F.sum(sum(array_sizes, lit(1)))).first()[0] or 0
    if n_entries <= MAX_BROADCAST_ROWS:
        results = broadcast(results)
    join_condition = expr(
        "doc.doc_id <=> found.doc_id AND xxhash64(doc.text) = found.text_hash"
    )
    return docs.alias("doc").join(results.alias("found"), join_condition, how)


def collapse_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate rows, recording the number of occurrences in ``copies``.

    Identical rows always hash to the same partition, so they must be collapsed before grouping to
    avoid skew. Only the texts of duplicated rows are shuffled, after map-side partial aggregation.
    """
    duplicate_keys = stored(
        aggregate(select_keyed_text(docs), DOC_KEY, rows="count(*)").filter("rows > 1")
    )
    if duplicate_keys.isEmpty():
        return docs.selectExpr("*", "1L AS copies")
    unique_docs = join_doc_results(docs, duplicate_keys, "left_anti").selectExpr(
        "*", "1L AS copies"
    )
    duplicate_docs = join_doc_results(docs, duplicate_keys, "left_semi")
    return unique_docs.union(aggregate(duplicate_docs, docs.columns, copies="count(*)"))


def expand_duplicates(collapsed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, with a 0-based index in ``copy``.

    The extra copies are generated in bounded chunks that are distributed across tasks.
    """
    collapsed = stored(collapsed)
    chunks = collapsed.filter("copies > 1").selectExpr(
        "*", f"explode(sequence(1L, copies - 1, {_COPIES_PER_CHUNK})) AS lot"
    )
    extra_copies = spread(chunks, *chunks.columns).selectExpr(
        "* EXCEPT (copies, lot)",
        f"explode(sequence(lot, least(lot + {_COPIES_PER_CHUNK}, copies) - 1)) AS copy",
    )
    return collapsed.selectExpr("* EXCEPT (copies)", "0L AS copy").union(extra_copies)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` rows of ``doc_id``, ``label`` and ``text`` by hashing the id.

    Rows with a null id or a label other than 0 or 1 are dropped. Duplicate ids are reduced to one
    row, with the highest label and the text that sorts last.
    """
    if not 0 < sample_size <= MAX_BROADCAST_ROWS:
        raise SettingError(f"a sample holds from 1 to {MAX_BROADCAST_ROWS} examples")
    valid_labels = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("doc_id IS NOT NULL AND label IN (0, 1)")
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = aggregate(matched_labels, ["doc_id"], label="max(label)")
    sampled_labels = sampled_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        sample_size
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return aggregate(examples, ["doc_id", "label"], text="max(text)")
