"""Document toxicity scoring with a subword classifier trained on a size-limited labelled sample."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length

from tallyframe.functions.randomness import random_key
from tallyframe.llm.batches import WorkerSingleton, map_slices, sanitize_text
from tallyframe.llm.subword_classifier import SubwordClassifier, train
from tallyframe.operators.sampling import simple_sample

THRESHOLD = 0.5


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 4_000,
    bytes_per_class: int = 10 << 20,
    seed: int = 0,
) -> SubwordClassifier:
    """Train a classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    For each class, a random sample of untruncated texts is collected to the driver, capped by `docs_per_class` and
    `bytes_per_class`. Other labels and null texts are ignored. Texts are deduplicated within each class, and an id
    with both labels is treated as toxic. With no training data, every score is 0.5.
    """
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    non_toxic, toxic = (
        simple_sample(
            doc_labels.filter(col("label") == k), "doc_id", docs_per_class, seed
        )
        for k in (0, 1)
    )
    sample = (
        docs.select("doc_id", "text")
        .dropna()
        .join(broadcast(non_toxic.union(toxic)), "doc_id")
    )
    deduplicated = sample.select(
        "label", sanitize_text("text").alias("text")
    ).distinct()
    random_order_window = Window.partitionBy("label").orderBy(
        random_key(seed, "toxicity", "text")
    )
    within_size_limit = deduplicated.filter(octet_length("text") <= bytes_per_class)
    with_cumulative_bytes = within_size_limit.withColumn(
        "total", F.sum(octet_length("text")).over(random_order_window)
    )
    examples = with_cumulative_bytes.filter(col("total") <= bytes_per_class).toArrow()
    examples = examples.sort_by([("label", "ascending"), ("total", "ascending")])
    return train(
        examples["text"].combine_chunks(), examples["label"].to_numpy(), 2, seed
    )


def score_toxicity(docs: DataFrame, model: SubwordClassifier) -> DataFrame:
    """Add `score` (the probability that `text` is toxic) and `predicted` (1 if `score >= THRESHOLD`, else 0).

    Identical texts get identical scores. Null and empty texts get the baseline score of a text with no informative
    n-grams, and long texts are averaged over all their words. Other columns are preserved unless they share a name
    with an output column. Empty input returns no rows.
    """
    shared_model = WorkerSingleton(docs.sparkSession, lambda: model)
    score = map_slices(
        lambda texts: shared_model.get().probabilities(texts)[:, 1],
        "double",
        sanitize_text("text"),
    )
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= THRESHOLD).cast("int")
    )
