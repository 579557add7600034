"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All but the last return the
`documents` schema. Every stage drops extra columns regardless of name, processes long texts without truncation,
passes through nulls in `lang`, `source` and `n_chars`, and returns an empty result for empty input.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tallyframe.llm.language import fit_language_model, filter_by_language_score
from tallyframe.llm.near_duplicates import drop_near_duplicates
from tallyframe.llm.pseudonyms import pseudonymize
from tallyframe.llm.queries import packed_pieces, get_pseudonym_key
from tallyframe.llm.substrings import remove_repeated_passages
from tallyframe.llm.tables import DOCUMENTS
from tallyframe.session import build_session
from tallyframe.sources.versions import VersionedTables
from tallyframe.storage import new_shared_path, scratch_space


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are not confidently classified as one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Duplicate rows get the same result; the id is ignored.
    """
    return filter_by_language_score(
        docs.select(*DOCUMENTS.names), fit_language_model(DOCUMENTS.read(spark, sf_dir))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of exact and near duplicates.

    One row is kept per id. Rows with a null id or with null or empty text are never treated as duplicates.
    """
    return drop_near_duplicates(docs.select(*DOCUMENTS.names))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words found in an earlier document and update `n_chars`. No rows are dropped.

    Rows with a null id or with null or empty text are unchanged. A row with the same id does not count as earlier.
    """
    deduped_df = remove_repeated_passages(docs.select(*DOCUMENTS.names))
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("n_chars"))
    return deduped_df.withColumn("n_chars", n_chars).select(*DOCUMENTS.names)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms of the same length, using the session's pseudonym key.

    All rows are kept, including duplicates and rows with a null id. Null and empty texts are unchanged.
    """
    return pseudonymize(docs.select(*DOCUMENTS.names), get_pseudonym_key(spark)).select(
        *DOCUMENTS.names
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return them as segments of packed 4,096-token sequences.

    All rows are packed, including duplicates and rows with a null id. Null or empty text yields only the end token.
    """
    return packed_pieces(docs.select("doc_id", "text"))


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", drop_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii", replace_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments.

    Each stage's output is checkpointed as Parquet under `output_dir` (by default a new directory in shared storage)
    and read back for the next stage. A rerun skips stages that have already been committed there.
    """
    output_dir = output_dir or new_shared_path(spark, "corpus")
    docs = DOCUMENTS.read(spark, sf_dir)
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        checkpoint = VersionedTables(spark, f"{output_dir}/{stage_number}-{name}")
        if not checkpoint.next_version:
            with scratch_space(spark):
                checkpoint.commit({"rows": stage(spark, docs, sf_dir)})
        docs = checkpoint.current("rows")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="the folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data_dir, arguments.output_dir)
