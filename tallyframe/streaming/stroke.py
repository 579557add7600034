"""Streaming frequency counts and random sampling of patient records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tallyframe.operators.describing import merge_totals, with_shares
from tallyframe.operators.sampling import simple_sample
from tallyframe.plans import DEFAULT_SEED
from tallyframe.plans.stroke.cleaning import SAMPLE_SIZE, clean_records, has_bmi
from tallyframe.streaming.folding import SUMMARY, fold_stream


def track_work_and_residence(records: DataFrame, folder: str) -> DataFrame:
    """Track the cleaned record count `n`, `n_strokes` and `share` of all records by work label and residence type.

    Cleaned records with both grouping columns non-null are appended to the `records` table.
    """
    keys = ["work_label", "residence_type"]
    counts = count("*").alias("n"), count_if(col("stroke") == 1).alias("n_strokes")

    def update_tables(
        batch_df: DataFrame, summary_df: DataFrame | None
    ) -> dict[str, DataFrame]:
        return {
            "records": batch_df,
            SUMMARY: with_shares(
                merge_totals(summary_df, batch_df.groupBy(*keys).agg(*counts), keys)
            ),
        }

    return fold_stream(
        clean_records(records).dropna(subset=keys), folder, update_tables
    )


def track_record_sample(
    records: DataFrame, folder: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Maintain a uniform reservoir sample of 1,000 of the `n_eligible` records that have a BMI value.

    The result equals a batch sample of all records regardless of arrival order, so no other state is needed.
    """

    def update_sample(
        batch_df: DataFrame, sample_df: DataFrame | None
    ) -> dict[str, DataFrame]:
        candidates_df = batch_df
        n_eligible = batch_df.agg(count("*")).scalar()
        if sample_df is not None:
            candidates_df = batch_df.unionByName(sample_df.drop("n_eligible"))
            n_eligible += sample_df.agg(coalesce(F.max("n_eligible"), lit(0))).scalar()
        new_sample_df = simple_sample(candidates_df, "record_id", SAMPLE_SIZE, seed)
        return {SUMMARY: new_sample_df.withColumn("n_eligible", n_eligible)}

    return fold_stream(
        records.filter(has_bmi()).select("record_id", "bmi", "stroke"),
        folder,
        update_sample,
    )
