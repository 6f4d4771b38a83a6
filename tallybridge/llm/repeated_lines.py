"""Line-level deduplication: use winnowing to remove runs of lines seen earlier in the corpus.

The minimum hash in each window of ``min_run`` consecutive lines is selected as a fingerprint, so
two occurrences of such a run are guaranteed to share one. Fingerprint matches are extended in both
directions to full runs. Each run is then compared with its earliest occurrence rather than with
every other occurrence. Overlapping matches merge into runs of any length.

A line may be a whole paragraph, so a shorter run also qualifies if it has at least ``min_words``
words. Each such run gets its own fingerprint. A word is a whitespace-delimited token, or a single
ideograph or kana.

Lines are trimmed and compared by a 64-bit hash. Blank lines are not counted: they are kept or
removed with the following line or, at the end of a text, with the preceding line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    btrim,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    struct,
    transform,
    when,
)

from tallybridge.errors import SettingError
from tallybridge.llm.documents import (
    DOC_KEY,
    join_doc_results,
    select_keyed_text,
    stored,
)
from tallybridge.operators.groups import aggregate, join_group_summary, with_columns

MIN_RUN = 3
MIN_WORDS = 50

_LINE_PATTERN = r"\G(\s*+[^\n]++(?:\s++\z)?+)\n?"
_WHITESPACE = " \t\n\v\f\r"
_CJK_RANGES = r"\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_WORD_PATTERN = rf"[^\s\h{_CJK_RANGES}]++|[{_CJK_RANGES}]"
# In this character range, the only word delimiters are the space and the no-break space.
_ALPHABETIC_TEXT_PATTERN = r"\A[ -\u167f]*+\z"


def dedup_lines(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and removal details for each input row.

    A line is removed if it belongs to a run that also starts earlier, either in a document with a
    lower ID or in the same document. A run is ``min_run`` consecutive lines, or fewer lines with at
    least ``min_words`` words. ``removed_lines`` lists the 1-based numbers of the removed lines,
    alongside the counts ``n_lines`` and ``n_removed``.

    Null and blank texts have no lines and are returned unchanged. Null IDs sort last, and ties on
    ID are broken by text hash. Rows with the same ID and text are treated as one document and get
    the same result.
    """
    return _strip_duplicate_lines(
        docs.select("doc_id", "text"), min_run, min_words
    ).select(
        "row.doc_id",
        "text",
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        size("removed").alias("n_removed"),
        col("removed").alias("removed_lines"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Replace each row's text with its ``dedup_lines`` result, dropping rows that lose every line."""
    remaining = _strip_duplicate_lines(docs, min_run, min_words).filter("NOT emptied")
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def winnow_fingerprints(
    docs: DataFrame, min_run: int = MIN_RUN, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return one row per ``fingerprint``, with its document key, ``line`` and surrounding hashes.

    ``nearby`` starts at line ``top`` and holds the hashes of all lines that can share a run of
    ``length`` lines with the selected line. For a run that qualifies by word count, it holds only
    that run.
    """
    if min_run < 1 or min_words < 1:
        raise SettingError("a run has at least one line and one word")
    lines = transform(
        _split_lines(col("text")), lambda line: btrim(line, lit(_WHITESPACE))
    )
    line_stats = with_columns(
        select_keyed_text(docs).select(*DOC_KEY, lines.alias("lines")),
        hashes="transform(lines, line -> xxhash64(line))",
        words=transform("lines", _count_words),
    )
    # Build the structs before exploding, otherwise every row would carry all its document's hashes.
    fingerprint_exprs = [
        _min_hash_fingerprints_sql(min_run),
        *(
            _short_run_fingerprints_sql(length, min_words)
            for length in range(1, min_run)
        ),
    ]
    return line_stats.selectExpr(
        *DOC_KEY, f"inline(concat({', '.join(fingerprint_exprs)}))"
    )


def _count_words(line: Column) -> Column:
    """Count the words in a trimmed line, with a fast path for words delimited by single spaces."""
    is_single_spaced = (
        line.rlike(_ALPHABETIC_TEXT_PATTERN)
        & ~line.contains("  ")
        & ~line.contains("\xa0")
    )
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    return when(is_single_spaced, n_spaces + 1).otherwise(
        regexp_count(line, lit(_WORD_PATTERN))
    )


def _window_elements_sql(array_col: str, length: int) -> list[str]:
    """Build a SQL expression for each of ``length`` consecutive array elements from ``start``."""
    # Avoid ``slice``: inside a lambda, it copies the whole array on every call.
    return [f"element_at({array_col}, start + {n})" for n in range(length)]


def _window_starts_sql(length: int) -> str:
    """Build SQL for the start positions of all windows of ``length`` consecutive lines."""
    return f"IF(size(hashes) >= {length}, sequence(1, size(hashes) - {length - 1}), array())"


def _min_hash_fingerprints_sql(min_run: int) -> str:
    """Build SQL for the fingerprints of all runs of ``min_run`` lines."""
    window = f"array({', '.join(_window_elements_sql('hashes', min_run))})"
    min_positions = f"""
        array_distinct(transform(
            {_window_starts_sql(min_run)},
            start -> start - 1 + int(array_position({window}, array_min({window})))))"""
    first_line = f"greatest(line - {min_run - 1}, 1)"
    last_line = f"least(line + {min_run - 1}, size(hashes))"
    return f"""
        transform({min_positions}, line -> struct(
            line AS line,
            element_at(hashes, line) AS fingerprint,
            size(hashes) AS n_lines,
            {min_run} AS length,
            {first_line} AS top,
            transform(sequence({first_line}, {last_line}), n -> element_at(hashes, n)) AS nearby))"""


def _short_run_fingerprints_sql(length: int, min_words: int) -> str:
    """Build SQL for the fingerprints of runs of ``length`` lines with at least ``min_words`` words."""
    run_hashes = f"array({', '.join(_window_elements_sql('hashes', length))})"
    word_count = " + ".join(_window_elements_sql("words", length))
    return f"""
        transform(filter({_window_starts_sql(length)}, start -> {word_count} >= {min_words}), start -> struct(
            start AS line,
            xxhash64({run_hashes}) AS fingerprint,
            size(hashes) AS n_lines,
            {length} AS length,
            start AS top,
            {run_hashes} AS nearby))"""


def _find_duplicate_runs(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    """Return the ``removed`` line numbers for each document that contains duplicate runs.

    ``emptied`` is true if all of the document's lines are removed.
    """
    fingerprints = stored(winnow_fingerprints(docs, min_run, min_words))
    shared_fingerprints = aggregate(
        fingerprints, ["fingerprint"], places="count(*)"
    ).filter("places > 1")
    candidate_runs = (
        join_group_summary(fingerprints, shared_fingerprints, ["fingerprint"], "inner")
        .selectExpr(
            "*", "explode(sequence(top, least(line, n_lines - length + 1))) AS start"
        )
        .selectExpr(
            "slice(nearby, start - top + 1, length) AS run",
            "struct(doc_id IS NULL AS unnamed, doc_id, text_hash, start) AS place",
            "n_lines",
        )
    )
    first_occurrences = aggregate(candidate_runs, ["run"], earliest="min(place)")
    duplicate_runs = join_group_summary(
        candidate_runs, first_occurrences, ["run"], "inner"
    ).filter("place > earliest")
    duplicate_lines = duplicate_runs.selectExpr(
        "place.*",
        "n_lines",
        "explode(sequence(place.start, place.start + size(run) - 1)) AS line",
    )
    removals = aggregate(
        duplicate_lines, [*DOC_KEY, "n_lines"], removed="sort_array(collect_set(line))"
    )
    return removals.selectExpr(
        *DOC_KEY, "removed", "size(removed) = n_lines AS emptied"
    )


def _strip_duplicate_lines(docs: DataFrame, min_run: int, min_words: int) -> DataFrame:
    joined = join_doc_results(
        docs, stored(_find_duplicate_runs(docs, min_run, min_words)), "left"
    ).select(
        struct("doc.*").alias("row"),
        coalesce("found.removed", array()).alias("removed"),
        coalesce("found.emptied", lit(False)).alias("emptied"),
        _split_lines(col("doc.text")).alias("lines"),
    )
    remaining_lines = "transform(array_except(sequence(1, size(lines)), removed), n -> element_at(lines, n))"
    return with_columns(
        joined,
        text=f"IF(size(removed) = 0, row.text, array_join({remaining_lines}, '\\n'))",
    )


def _split_lines(text: Column) -> Column:
    return regexp_extract_all(text, lit(_LINE_PATTERN), 1)
