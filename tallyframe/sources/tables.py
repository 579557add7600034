"""Input table definitions. Each table is a `<name>.parquet` file or directory under the data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


@dataclass(frozen=True)
class Table:
    """A Parquet table and its declared schema. The first column is the row's position in its source file."""

    name: str
    columns: str

    @property
    def names(self) -> list[str]:
        return [column_ddl.split()[0] for column_ddl in self.columns.split(",")]

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table with its declared schema, avoiding a schema inference job."""
        return spark.read.schema(self.columns).parquet(self.path(data_dir))

    def read_checked(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table and fail fast on a schema mismatch. A missing column would otherwise read as all null."""
        actual_types = dict(spark.read.parquet(self.path(data_dir)).dtypes)
        df = self.read(spark, data_dir)
        mismatches = [
            f"{name} is {actual_types.get(name, 'missing')}, expected {data_type}"
            for name, data_type in df.dtypes
            if actual_types.get(name) != data_type
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")
        return df

    def read_stream(
        self, spark: SparkSession, input_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame of the Parquet files arriving in `input_dir` and its subdirectories."""
        reader = spark.readStream.schema(self.columns).option(
            "recursiveFileLookup", True
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(input_dir)


NUTRITION_SURVEYS = Table(
    "nutrition_surveys",
    """survey_id bigint, iso string, country string, survey_period string, ref_year int, income_class int,
    ldc int, lifd int, lldc_sids int, survey_sample string, severe_wasting double, wasting double,
    overweight double, stunting double, underweight double, notes string, author string,
    source_title string, short_source string, population double""",
)
SURVEY_CSV_LINES = Table(
    "survey_csv_lines", "line_id bigint, file_name string, line_no int, raw_line string"
)
DISTRICT_RATES = Table(
    "district_rates",
    """district_id bigint, country string, income_class int, severe_wasting double, wasting double,
    overweight double, stunting double, underweight double, population double""",
)
DISTRICT_SHEETS = Table(
    "district_sheets", "sheet_id bigint, file_name string, content string"
)
STROKE_RECORDS = Table(
    "stroke_records",
    """record_id bigint, gender string, age double, hypertension int, heart_disease int, ever_married string,
    work_type string, residence_type string, avg_glucose_level double, bmi string, smoking_status string,
    stroke int""",
)
ENDGAME_POSITIONS = Table(
    "endgame_positions",
    """position_id bigint, wking_file string, wking_rank int, wrook_file string, wrook_rank int,
    bking_file string, bking_rank int, outcome string""",
)
PHONE_TRAIN_LINES = Table("phone_train_lines", "line_id bigint, raw_line string")
PHONE_TEST_LINES = Table("phone_test_lines", "line_id bigint, raw_line string")
HOUSES = Table(
    "houses",
    """house_id bigint, f0 double, f1 double, f2 double, f3 double, f4 double, f5 double, f6 double,
    f7 double, f8 double, f9 double, above_median int""",
)
HEALTH_INTERVIEWS = Table(
    "health_interviews",
    """interview_id bigint, state_code string, interviewed_at timestamp_ntz, q_sex int, q_general_health int,
    q_hard_to_walk int, q_hard_to_climb int, q_walking_aid int, q_joint_pain int, q_exercise int,
    q_smoker int, q_diabetes int, q_employment int, q_income int, q_seat_belt int, m_age int, m_height int,
    m_weight int, m_sick_days int, arthritis int""",
)

TABLES = {
    table.name: table
    for table in (
        NUTRITION_SURVEYS,
        SURVEY_CSV_LINES,
        DISTRICT_RATES,
        STROKE_RECORDS,
        ENDGAME_POSITIONS,
        PHONE_TRAIN_LINES,
        PHONE_TEST_LINES,
        HOUSES,
        HEALTH_INTERVIEWS,
    )
}
