"""Per-row text statistics, computed with built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tallyframe.llm.frames import let

REPEAT_WINDOW = 8


def text_statistics(text: Column) -> Column:
    """Return a struct of bigint counts, all 0 for null text.

    - `n_words`, `n_distinct_words` and `word_chars` (code points in words);
    - `n_symbols` (characters in `#*$%&|<>`) and `n_capitals`;
    - `n_lines` (non-blank lines) and `n_dup_lines` (non-blank lines that duplicate an earlier one);
    - `n_repeat_words` (words in eight-word windows that occur more than once, including the first occurrence).
    """
    text = coalesce(text, lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    all_words = array_remove(split(text, r"\s"), "")
    all_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        all_words,
        lambda words: let(all_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - REPEAT_WINDOW + 1)

    def count_if_duplicated(windows: Column) -> Column:
        indexed = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        n_covered = let(
            let(sort_array(indexed), _repeated_starts), _count_covered_words
        )
        return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(
            0
        )

    return let(
        transform(
            starts, lambda start: concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
        ),
        count_if_duplicated,
    )


def _repeated_starts(ordered: Column) -> Column:
    """Return the start positions of duplicate windows in ascending order. The input must be sorted by window text."""

    def is_duplicate(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            get(ordered, i - 1)["window"], get(ordered, i + 1)["window"]
        )

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows, clipping each at the next start to avoid double-counting overlaps."""
    lengths = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))
    )
    return aggregate(lengths, lit(0), lambda total, n: total + n)
