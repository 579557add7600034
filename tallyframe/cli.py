"""Import input tables, and run the studies' queries, the phone price classifiers and the streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyframe.catalog import QUERIES, STREAMS
from tallyframe.plans.phones.stored_models import score_lines, train_models
from tallyframe.plans.phones.training import evaluate_logistic, evaluate_svm
from tallyframe.session import build_session
from tallyframe.sources.importing import import_table, read_numbered_lines
from tallyframe.sources.lines import read_lines
from tallyframe.sources.tables import PHONE_TEST_LINES, TABLES
from tallyframe.storage import write_and_read

MAX_DISPLAY_ROWS = 100


def _get_doc_summary(func) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_query_options(arguments: argparse.Namespace) -> dict:
    options = {"output_dir": arguments.output_dir, "seed": arguments.seed}
    return {name: value for name, value in options.items() if value is not None}


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    result_df = QUERIES[arguments.query](
        spark, arguments.data_dir, **_get_query_options(arguments)
    )
    return write_and_read(result_df, arguments.save) if arguments.save else result_df


def _run_import(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    options = {"header": arguments.header, "line_breaks": arguments.line_breaks}
    return import_table(
        spark, TABLES[arguments.table], arguments.source, arguments.data_dir, **options
    )


def _run_classifier(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return arguments.evaluate(spark, arguments.train_path, arguments.test_path)


def _run_training(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return train_models(read_lines(spark, arguments.train_path), arguments.model_dir)


def _run_scoring(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    lines_df = read_numbered_lines(spark, PHONE_TEST_LINES, arguments.lines_path)
    return write_and_read(
        score_lines(lines_df, arguments.model_dir), arguments.output_dir
    )


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job, table = STREAMS[arguments.job]
    return job(
        table.read_stream(spark, arguments.inbox, arguments.files_per_batch),
        arguments.folder,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name every query and say what it returns")

    import_parser = subparsers.add_parser(
        "import", help="store raw CSV or text files as an input table"
    )
    import_parser.add_argument("table", choices=TABLES)
    import_parser.add_argument("source", help="a file, a folder or a pattern")
    import_parser.add_argument("data_dir", help="the folder that is to hold the table")
    import_parser.add_argument(
        "--no-header",
        dest="header",
        action="store_false",
        help="the first line is a record too",
    )
    import_parser.add_argument(
        "--line-breaks", action="store_true", help="quoted fields may span lines"
    )
    import_parser.set_defaults(action=_run_import)

    run_parser = subparsers.add_parser(
        "run", help="run one query on a data folder and show its first rows"
    )
    run_parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="a name from `tallyframe list`"
    )
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output-dir", help="where a query that writes tables puts them"
    )
    run_parser.add_argument(
        "--seed", type=int, help="the seed of a query that draws at random"
    )
    run_parser.add_argument(
        "--save", metavar="PATH", help="store the whole result as a new Parquet folder"
    )
    run_parser.set_defaults(action=_run_query)

    for name, evaluate in (
        ("phone-logistic", evaluate_logistic),
        ("phone-svm", evaluate_svm),
    ):
        classifier_parser = subparsers.add_parser(name, help=_get_doc_summary(evaluate))
        classifier_parser.add_argument(
            "train_path", help="text files of phone specifications to train on"
        )
        classifier_parser.add_argument(
            "test_path", help="text files of phone specifications to test on"
        )
        classifier_parser.set_defaults(action=_run_classifier, evaluate=evaluate)

    train_parser = subparsers.add_parser(
        "phone-train", help="train both phone price classifiers and store them"
    )
    train_parser.add_argument(
        "train_path", help="text files of phone specifications to train on"
    )
    train_parser.add_argument("model_dir", help="a new folder for the models")
    train_parser.set_defaults(action=_run_training)

    score_parser = subparsers.add_parser(
        "phone-score", help="score phone specifications with stored classifiers"
    )
    score_parser.add_argument("model_dir", help="a folder that phone-train wrote")
    score_parser.add_argument(
        "lines_path", help="text files of phone specifications to score"
    )
    score_parser.add_argument("output_dir", help="a new folder for the predictions")
    score_parser.set_defaults(action=_run_scoring)

    stream_parser = subparsers.add_parser(
        "stream", help="fold newly arrived files into a stored summary"
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("inbox", help="the folder in which Parquet files arrive")
    stream_parser.add_argument(
        "folder", help="the job's own folder, for its progress and its tables"
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="take in at most so many files at a time"
    )
    stream_parser.set_defaults(action=_run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid arguments, exit with a usage message before starting Spark."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_doc_summary(query)}")
        return
    if arguments.command == "run":
        for option in (
            _get_query_options(arguments).keys()
            - inspect.signature(QUERIES[arguments.query]).parameters
        ):
            parser.error(f"{arguments.query} takes no --{option.replace('_', '-')}")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tallyframe").setLevel(logging.INFO)
    arguments.action(build_session(), arguments).show(MAX_DISPLAY_ROWS, truncate=False)
