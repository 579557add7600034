"""Corpus table definitions. Each table is stored as `<name>.parquet` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.tables import Table
from tallyframe.storage import resolve_hadoop_path

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
PAGES = Table("pages", "page_id bigint, url string, html string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")

# A file in this size range may be a single row group, yet large enough to be worth repartitioning across cores.
REPARTITION_BYTES_RANGE = range(4 << 20, 64 << 20)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning a single mid-sized file that would otherwise run as one task."""
    docs = DOCUMENTS.read(spark, data_dir)
    fs, path = resolve_hadoop_path(spark, DOCUMENTS.path(data_dir))
    status = fs.getFileStatus(path)
    if status.isFile() and status.getLen() in REPARTITION_BYTES_RANGE:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs
