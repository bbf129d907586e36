"""Deduplicate runs of lines across a corpus, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    element_at,
    exists,
    flatten,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pannier.llm.rows import wrap_rows


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove every line in a run of ``window`` consecutive lines that duplicates an earlier run.

    Occurrences are ordered by ``doc_id``, then by line number. Lines are split on line feeds and compared exactly.
    Whitespace-only windows never count as duplicates.

    Returns every input row with its cleaned ``text``, the number of ``removed_lines`` and the merged
    ``removed_spans`` (1-based ``first`` and ``last`` line). Input columns with those two names are replaced, and
    others pass through. Null texts stay null, texts shorter than a window are unchanged, and a text with all lines
    removed becomes empty. Null ids sort last. Different texts with the same id are ordered by hash; rows with the
    same id and text are treated as one document and get the same result.

    Only the first occurrence of each window is joined back to its document, whose other windows are treated as
    duplicates. A very common window therefore collapses in the map-side aggregate and never becomes a hot join key.
    """
    if window < 1:
        raise ValueError("A window needs at least one line.")
    rows = wrap_rows(docs, "removed_lines", "removed_spans").withColumn(
        "place", _document_sort_key()
    )
    lines = col("lines")
    split_text = split(coalesce("row.text", lit("")), "\n")

    window_hashes = transform(
        _window_starts(lines, window), lambda start: _hash_window(lines, start, window)
    )
    first_seen = (
        rows.withColumn("lines", split_text)
        .select("place", inline(window_hashes))
        .groupBy("high", "low")
        .agg(F.min(struct("place", "start")).alias("earliest"))
        .select("earliest.*")
        .groupBy("place")
        .agg(collect_list("start").alias("firsts"))
    )

    dup_starts = array_except(
        _window_starts(lines, window), coalesce("firsts", array())
    )
    dup_lines = array_distinct(
        flatten(
            transform(dup_starts, lambda start: sequence(start, start + (window - 1)))
        )
    )
    annotated = (
        rows.join(first_seen, "place", "left")
        .withColumn("lines", split_text)
        .withColumn("covered", dup_lines)
    )

    retained_lines = array_except(sequence(lit(1), size(lines)), "covered")
    cleaned_text = array_join(
        transform(retained_lines, lambda line_number: element_at(lines, line_number)),
        "\n",
    )
    return annotated.select(
        col("row")
        .withField("text", when(col("row.text").isNotNull(), cleaned_text))
        .alias("row"),
        "covered",
    ).select(
        "row.*",
        size("covered").alias("removed_lines"),
        _merge_into_spans(col("covered")).alias("removed_spans"),
    )


def _document_sort_key() -> Column:
    doc_id = col("row.doc_id")
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        xxhash64("row.text").alias("version"),
    )


def _window_starts(lines: Column, window: int) -> Column:
    last_start = size(lines) - (window - 1)
    starts = when(last_start >= 1, sequence(lit(1), last_start)).otherwise(array())
    return F.filter(
        starts,
        lambda start: exists(
            F.slice(lines, start, window), lambda line: line.rlike(r"\S")
        ),
    )


def _hash_window(lines: Column, start: Column, window: int) -> Column:
    """Compute two hashes of a window, because a single 64-bit hash would have collisions in a large corpus."""
    text = array_join(F.slice(lines, start, window), "\n")
    return struct(
        xxhash64(text).alias("high"),
        xxhash64(lit(1), text).alias("low"),
        start.alias("start"),
    )


def _merge_into_spans(line_numbers: Column) -> Column:
    """Merge ascending line numbers into contiguous spans."""
    starts = array_except(line_numbers, transform(line_numbers, lambda n: n + 1))
    ends = array_except(line_numbers, transform(line_numbers, lambda n: n - 1))
    return zip_with(
        starts,
        ends,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )
