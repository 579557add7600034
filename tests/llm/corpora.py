"""Small test corpora. All texts, including the corrupt ones, are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lit

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "Spans",
        "kept",
        "n_words",
        "tokens",
        "kinds",
        "predicted",
        "distance",
        "component_id",
        "length",
    ),
    *(
        "fields",
        "repeats",
        "place",
        "row",
        "s",
        "key",
        "group",
        "weight",
        "version",
        "start",
        "label",
        "vector",
    ),
    *(
        "shard",
        "draw",
        "node",
        "root",
        "statistics",
        "toxic",
        "count",
        "host",
        "rule",
        "with.dot",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: object,
    n_words: int,
    syllables: str = "ba do fi gu ke lo ma ne pi ru sa te vo wi",
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_words(text: str, seed: object, n_replacements: int) -> str:
    """Replace `n_replacements` randomly chosen words with random tokens."""
    words = text.split()
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 60_000)
EDGE_CASE_DOCS = [
    (-3, None),
    (0, ""),
    (1, " \t\n\x0b\x0c\r"),
    (2, "one"),
    (3, "12 345 !?"),
    (4, f"  {generate_text(4, 40)}\r\n"),
    (5, "nul\x00byte no\xa0break \x1c \U0001f600 É İ <|endoftext|>"),
    (6, "x" * 30_000),
    (7, "again " * 300),
    (8, generate_text(8, 30)),
    (8, generate_text(8, 30)),
    (9, generate_text(9, 30)),
    (9, generate_text(4, 40)),
    (None, generate_text(4, 40)),
    (2**40, LONG_TEXT),
    (2**40 + 1, f"{LONG_TEXT[3_000:]} and again again " + "again " * 20),
]


def make_documents_df(spark, rows: list[tuple], lang: str | None = None) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) tuples."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    metadata_cols = {
        "lang": lit(lang).cast("string"),
        "source": lit(None).cast("string"),
    }
    docs_df = spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(
        3
    )
    return docs_df.withColumns(
        metadata_cols | {"n_chars": length("text").cast("bigint")}
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def make_edge_case_documents_df(spark, lang: str | None = None) -> DataFrame:
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_DOCS, lang))


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
