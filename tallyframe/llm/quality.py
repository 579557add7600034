"""Flag documents whose text statistics are outliers for their language and source, without Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, sqrt, when

from tallyframe.llm.frames import skew_safe_join, store
from tallyframe.llm.robust_covariance import (
    chi_square_quantile,
    robust_estimates,
    squared_mahalanobis_distance,
)
from tallyframe.llm.text_statistics import text_statistics
from tallyframe.storage import keeps_only_result

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Maps each variance-stabilized statistic to the minimum scale assumed for it.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.04,
    "ln(n_distinct_words / n_words)": 0.04,
    "sqrt(n_symbols / word_chars)": 0.02,
    "sqrt(n_capitals / word_chars)": 0.04,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


@keeps_only_result
def judge_quality(
    docs: DataFrame, false_alarm_rate: float = 1e-6, min_group_size: int = 50
) -> DataFrame:
    """Return each row's `doc_id`, `text_statistics`, `base_failed`, `kept` and robust Mahalanobis `distance`.

    A text fails the base rules if it has fewer than 20 words or more than 30% of its words are in repeated windows.
    Such texts, including null and empty ones, have a null distance. Any other text is kept unless its distance within
    its `lang` and `source` is above the threshold that normally distributed data exceeds at `false_alarm_rate`.

    Estimates are fitted on all documents that pass the base rules. Feature vectors are deduplicated per group so that
    duplicates cannot dominate the fit. Null is treated as a regular language or source. Groups with fewer than
    `min_group_size` distinct documents fall back to the corpus-wide estimate.

    Long texts are not truncated, and duplicate rows each produce an output row. Other columns are ignored. Empty input
    returns no rows.
    """
    stored = store(
        docs.select(
            "doc_id", "lang", "source", text_statistics(col("text")).alias("statistics")
        )
    )
    doc_stats = stored.select("doc_id", "lang", "source", "statistics.*")
    base_failed = (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )
    featurized = doc_stats.withColumns(
        {
            "base_failed": base_failed,
            "vector": when(~base_failed, array(*map(expr, FEATURES))),
        }
    )

    # Fit the corpus-wide estimate alongside the others by treating the corpus as an extra group.
    group_key = array("lang", "source")
    corpus_key = array().cast("array<string>")
    samples = featurized.filter("NOT base_failed").select(
        explode(array(group_key, corpus_key)).alias("group"), "vector"
    )
    estimates = robust_estimates(
        store(samples.distinct()), ["group"], list(FEATURES.values())
    )
    with_group_size = skew_safe_join(
        featurized.withColumn("group", group_key),
        estimates.select("group", "n_rows"),
        ["group"],
        "left",
    )
    assigned = with_group_size.withColumn(
        "group", when(col("n_rows") >= min_group_size, group_key).otherwise(corpus_key)
    )
    scored = skew_safe_join(
        assigned, estimates.drop("n_rows"), ["group"], "left"
    ).withColumn(
        "distance", when(~col("base_failed"), sqrt(squared_mahalanobis_distance()))
    )
    is_accepted = ~col("base_failed") & (
        col("distance") ** 2 <= chi_square_quantile(1 - false_alarm_rate, len(FEATURES))
    )
    return scored.select(
        *doc_stats.drop("lang", "source").columns,
        "base_failed",
        is_accepted.alias("kept"),
        "distance"
    )
