"""Analysis plans for six studies, built from the operators and models.

Each query takes a SparkSession and a data directory and returns a DataFrame. Queries that also write tables
accept an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
"""

DEFAULT_SEED = 42
