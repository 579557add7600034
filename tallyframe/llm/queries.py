"""Queries that run each corpus operator on a full table in a data directory, with one verifiable row per input row."""

import hashlib
import logging

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    equal_null,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from tallyframe.llm.batches import map_slices
from tallyframe.llm.bpe import BytePairCodec
from tallyframe.llm.chunks import TOKEN_TYPE, read_tokenizer
from tallyframe.llm.language import fit_language_model, identify_languages
from tallyframe.llm.near_duplicates import near_duplicate_groups
from tallyframe.llm.packing import pack_sequences, tokenize
from tallyframe.llm.pseudonyms import pseudonymize
from tallyframe.llm.quality import judge_quality
from tallyframe.llm.ragged import unpack
from tallyframe.llm.substrings import remove_repeated_passages
from tallyframe.llm.tables import EMBEDDINGS, LABELS, PAGES, read_documents
from tallyframe.llm.toxicity import fit_toxicity, score_toxicity
from tallyframe.llm.urls import ALLOW, BLOCK, UrlRule, classify_pages
from tallyframe.llm.vector_index import build_index

log = logging.getLogger(__name__)

PACKING_TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"
PSEUDONYM_SECRET_CONFIG_KEY = "spark.tallyframe.pseudonyms.secret"
DEMO_PSEUDONYM_KEY = "public key for trial runs"
N_NEIGHBORS = 5
QUERY_ID_STEP = 50
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _in_fold(fold: int, n_folds: int) -> Column:
    return equal_null(crc32(col("doc_id").cast("string")) % n_folds, lit(fold))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans. A quarter, marked `held_out`, is excluded from training."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(2, 4))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "spans")


def document_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 75% five-word shingle similarity, and whether it is kept."""
    return near_duplicate_groups(read_documents(spark, data_dir))


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece with its `tokens` and their checksum."""
    tokenized = tokenize(
        docs, read_tokenizer(PACKING_TOKENIZER, tokenizer_dir), EOS_TOKEN_ID
    )
    pieces = pack_sequences(tokenized)
    checksum = crc32("tokens").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "tokens",
    )


def document_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 4,096-token training sequences."""
    return packed_pieces(read_documents(spark, data_dir), tokenizer_dir).drop("tokens")


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. If unset, use a demo key that lets anyone reverse the pseudonyms."""
    if key := spark.conf.get(PSEUDONYM_SECRET_CONFIG_KEY, None):
        return key
    log.warning(
        "%s is not set, so these pseudonyms protect nobody.",
        PSEUDONYM_SECRET_CONFIG_KEY,
    )
    return DEMO_PSEUDONYM_KEY


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by format-preserving pseudonyms."""
    return pseudonymize(
        read_documents(spark, data_dir).select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels for a fifth, marked `held_out`, are not used in training."""
    docs = read_documents(spark, data_dir)
    is_held_out = _in_fold(0, 5)
    model = fit_toxicity(docs, LABELS.read(spark, data_dir).filter(~is_held_out))
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document as 13-word windows seen in earlier documents, and hash the rest."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 50, find its five nearest neighbors by cosine among all the others."""
    # Read with the stored schema, since vectors may come in single or double precision.
    vectors = spark.read.parquet(EMBEDDINGS.path(data_dir))
    return build_index(vectors, N_NEIGHBORS).search(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), N_NEIGHBORS
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation."""
    return classify_pages(PAGES.read(spark, data_dir), URL_RULES)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, base rule result and outlier check within its language and source."""
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return judge_quality(read_documents(spark, data_dir)).select(
        *leading_cols, "distance"
    )


def document_token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    codec = BytePairCodec(spark, read_tokenizer(BYTE_PAIR_TOKENIZER, tokenizer_dir))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("tokens")
    )
    return encoded.select(
        "doc_id",
        (octet_length("tokens") / TOKEN_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        map_slices(_hash_token_ids, "string", "tokens").alias("ids_sha256"),
        sha2(codec.decode("tokens"), 256).alias("decoded_sha256"),
    )


def _hash_token_ids(tokens: pa.Array) -> pa.Array:
    """Compute the SHA-256 of each row's token ids, serialized as comma-separated decimals."""
    token_ids, bounds = unpack(tokens, TOKEN_TYPE)
    serialized = pc.binary_join(
        pa.ListArray.from_arrays(bounds, pa.array(token_ids).cast(pa.string())), ","
    )
    return pa.array(
        [
            hashlib.sha256(row).hexdigest()
            for row in serialized.cast(pa.binary()).to_pylist()
        ]
    )
