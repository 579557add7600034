"""Write a job's report to an output directory, with one table per section."""

import logging
from collections.abc import Callable, Mapping
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import run_concurrently
from tallyframe.sources.csv_files import read_csv, write_csv
from tallyframe.storage import resolve_hadoop_path, new_shared_path, write_and_read

log = logging.getLogger(__name__)


class Report:
    """Writes report sections under `output_dir`, or under a new shared directory if it is None.

    Existing sections are never overwritten; writing one again raises an error.
    """

    def __init__(self, spark: SparkSession, name: str, output_dir: str | None = None):
        self._spark = spark
        self.folder = output_dir or new_shared_path(spark, name)
        log.info("Writing %s to %s", name, self.folder)

    def write(self, section: str, df: DataFrame) -> DataFrame:
        """Write a section as Parquet and read it back to avoid recomputation."""
        return write_and_read(df, f"{self.folder}/{section}")

    def write_once(self, section: str, df: DataFrame) -> DataFrame:
        """Write a section idempotently, reusing completed output when a job is rerun on the same input.

        Partial output from an interrupted attempt is skipped. Retries write to `<section>-2`, `<section>-3` and so on.
        """
        for attempt in count(1):
            section_dir = (
                f"{self.folder}/{section}"
                if attempt == 1
                else f"{self.folder}/{section}-{attempt}"
            )
            fs, path = resolve_hadoop_path(self._spark, section_dir)
            if not fs.exists(path):
                return write_and_read(df, section_dir)
            if fs.exists(path.suffix("/_SUCCESS")):
                return self._spark.read.schema(df.schema).parquet(section_dir)

    def write_csv(self, section: str, df: DataFrame) -> DataFrame:
        """Write a section as CSV with a header and read it back."""
        path = f"{self.folder}/{section}"
        write_csv(df, path)
        return read_csv(
            self._spark, path, df.schema, header=True, line_breaks=True, crlf=False
        )

    def write_all(
        self, sections: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and write independent sections concurrently."""

        def build_and_write(section: str) -> DataFrame:
            return self.write(section, sections[section]())

        return run_concurrently(
            self._spark, {name: partial(build_and_write, name) for name in sections}
        )
