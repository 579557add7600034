"""CSV ingestion and incremental merging of new surveys into a persisted summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, pmod, rint, when, xxhash64
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from tallyframe.functions.numbers import is_finite
from tallyframe.operators.describing import merge_totals
from tallyframe.operators.joins import broadcast_if_small
from tallyframe.operators.reshaping import with_columns_no_pushdown
from tallyframe.plans.nutrition.measures import has_country_code
from tallyframe.sources.csv_files import read_csv, with_inferred_types
from tallyframe.sources.importing import with_source_row_numbers
from tallyframe.sources.lines import (
    csv_error_reason,
    infer_field_types,
    is_csv_record,
    split_records,
    with_typed_fields,
)
from tallyframe.sources.reports import Report
from tallyframe.sources.tables import (
    DISTRICT_RATES,
    DISTRICT_SHEETS,
    NUTRITION_SURVEYS,
    SURVEY_CSV_LINES,
    SchemaMismatchError,
)
from tallyframe.sources.versions import VersionedTables
from tallyframe.storage import materialize, new_shared_path, scratch_space

HEADER_LINE_NO = 1
MERGE_BATCHES = 3
MAX_FILE_LIST_PARTS = 50


def read_district_sheets(
    spark: SparkSession, path: str, *, line_breaks: bool = False
) -> DataFrame:
    """Read district rate CSVs with headers, mapping columns by position and casting to the declared schema.

    Types are inferred first so that text in a numeric column raises an error instead of becoming null. The country
    column remains a string. If there is no ID column, rows are numbered in file order.
    """
    id_col, country_col, *numeric_cols = DISTRICT_RATES.names
    raw = read_csv(spark, path, None, header=True, line_breaks=line_breaks)
    if len(raw.columns) == len(numeric_cols) + 1:
        raw = with_source_row_numbers(
            raw.toDF(country_col, *numeric_cols), id_col
        ).select(DISTRICT_RATES.names)
    if len(raw.columns) != len(numeric_cols) + 2:
        raise SchemaMismatchError(
            f"{path} has {len(raw.columns)} columns, not {len(numeric_cols) + 1} after an optional id"
        )
    sheets = with_inferred_types(
        raw.toDF(*DISTRICT_RATES.names), keep_as_text=[country_col]
    )
    for name, dtype in sheets.drop(country_col).dtypes:
        if dtype == "string":
            raise SchemaMismatchError(
                f"{path}: {name} holds text where numbers are expected"
            )
    return sheets.select(
        *(col(field.name).cast(field.dataType) for field in DISTRICT_RATES.schema)
    )


def district_sheet_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest rate sheets, stored as one CSV file per row, into the typed `districts` table.

    Rows are keyed by `sheet_id` and `record_no`, which starts at 1 after the header. Values invalid for their numeric
    column type become null. Records that are malformed or do not have eight fields go to `rejected_records`.
    """
    _, country_field, *numeric_fields = DISTRICT_RATES.schema
    schema = StructType(
        [
            country_field,
            *(StructField(field.name, DoubleType()) for field in numeric_fields),
        ]
    )
    records = split_records(DISTRICT_SHEETS.read(spark, data_dir), "content").filter(
        "record_no > 0"
    )
    is_well_formed = is_csv_record(len(schema))
    code = col("income_class")
    districts = with_typed_fields(records.filter(is_well_formed), schema).select(
        "sheet_id", "record_no", *schema.names
    )
    sections = {
        "districts": lambda: districts.withColumn(
            "income_class", when(code == rint(code), code.try_cast("int"))
        ),
        "rejected_records": lambda: records.filter(~is_well_formed).withColumn(
            "verdict", csv_error_reason()
        ),
    }
    return Report(spark, "district-sheets", output_dir).write_all(sections)["districts"]


def delivery_schema() -> StructType:
    """Return the survey CSV schema: the source row index, followed by the survey columns except the ID.

    Header names are free-form, so fields are mapped by position.
    """
    return StructType(
        [StructField("row_index", LongType()), *NUTRITION_SURVEYS.schema.fields[1:]]
    )


def _filter_records(lines: DataFrame, *, well_formed: bool = True) -> DataFrame:
    is_data_line = col("line_no") != HEADER_LINE_NO
    return lines.filter(
        is_data_line & (is_csv_record(len(delivery_schema())) == well_formed)
    )


def parse_delivered_surveys(lines: DataFrame) -> DataFrame:
    """Parse well-formed CSV lines into typed survey rows, preserving `line_id`."""
    schema = delivery_schema()
    return with_typed_fields(_filter_records(lines), schema).select(
        "line_id", *schema.names
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return malformed records with their source position and the rejection reason in `verdict`."""
    return _filter_records(lines, well_formed=False).withColumn(
        "verdict", csv_error_reason()
    )


def survey_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest survey CSVs into the typed `surveys` table and return it. Malformed records go to `rejected_lines`."""
    lines = SURVEY_CSV_LINES.read(spark, data_dir)
    sections = {
        "surveys": lambda: parse_delivered_surveys(lines),
        "rejected_lines": lambda: get_rejected_lines(lines),
    }
    return Report(spark, "survey-deliveries", output_dir).write_all(sections)["surveys"]


def survey_csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each survey CSV field and count its non-numeric values."""
    return infer_field_types(
        _filter_records(SURVEY_CSV_LINES.read(spark, data_dir)), len(delivery_schema())
    )


class StuntingSummary:
    """Persisted stunting totals by country and year, with each input file merged exactly once.

    The totals and processed file names are committed atomically, so an interrupted job can safely be
    rerun on the same files.
    """

    KEYS = ("iso", "ref_year")

    def __init__(self, spark: SparkSession, folder: str):
        self._tables = VersionedTables(spark, folder)

    def start(self, surveys: DataFrame) -> None:
        """Initialise the totals from existing surveys. Do nothing if the table is already initialised."""
        if self._tables.next_version == 0:
            empty_file_list = surveys.select(lit("").alias("file_name")).limit(0)
            self._tables.commit(
                {"totals": self._totals(surveys), "files": empty_file_list},
                note={"n_files": 0},
            )

    def merge(self, lines: DataFrame) -> int:
        """Merge lines from complete files, skipping files already processed. Return the number of new files."""
        if self._tables.next_version == 0:
            raise RuntimeError("Start the summary before merging deliveries into it.")
        self._tables.compact("files", MAX_FILE_LIST_PARTS)
        n_merged = self._tables.note["n_files"]
        merged_files = broadcast_if_small(self._tables.appended("files"), n_merged)
        new_files = materialize(
            lines.select("file_name")
            .distinct()
            .join(merged_files, "file_name", "left_anti")
        )
        n_new = new_files.count()
        if n_new:
            surveys = parse_delivered_surveys(
                lines.join(
                    broadcast_if_small(new_files, n_new), "file_name", "left_semi"
                )
            )
            parsed = with_columns_no_pushdown(
                surveys, {name: col(name) for name in (*self.KEYS, "stunting")}
            )
            totals = merge_totals(
                self._tables.current("totals"), self._totals(parsed), self.KEYS
            )
            self._tables.commit(
                {"totals": totals, "files": new_files},
                note={"n_files": n_merged + n_new},
            )
        return n_new

    def means(self) -> DataFrame:
        """Return the current survey count `n` and `mean_stunting` by country and year."""
        mean = (col("sum_stunting") / col("n")).alias("mean_stunting")
        return self._tables.current("totals").select(*self.KEYS, "n", mean)

    def _totals(self, surveys: DataFrame) -> DataFrame:
        return (
            surveys.filter(
                has_country_code() & isnotnull("ref_year") & is_finite("stunting")
            )
            .groupBy(*self.KEYS)
            .agg(count("*").alias("n"), F.sum("stunting").alias("sum_stunting"))
        )


def survey_delivery_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = MERGE_BATCHES,
) -> DataFrame:
    """Merge new survey files into the persisted summary and return mean stunting by country and year.

    Files are merged in batches, so an interruption loses at most one batch of work. Rerun with the same
    `output_dir` to resume or to process new files.
    """
    summary = StuntingSummary(
        spark, output_dir or new_shared_path(spark, "stunting-summary")
    )
    summary.start(NUTRITION_SURVEYS.read(spark, data_dir))
    lines = SURVEY_CSV_LINES.read(spark, data_dir)
    file_bucket = pmod(xxhash64("file_name"), lit(n_batches))
    for batch in range(n_batches):
        with scratch_space(spark):
            summary.merge(lines.filter(file_bucket == batch))
    return summary.means()
