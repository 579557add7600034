"""Tests for the command-line interface."""

import pytest

from tallyframe.catalog import QUERIES
from tallyframe.cli import main
from tallyframe.sources.tables import PHONE_TEST_LINES
from tests.odd_rows import EDGE_CASE_ROWS, PHONE_LINES
from tests.support import assert_same_rows, write_table


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


@pytest.mark.parametrize(
    "arguments",
    [
        "phone-logistic",
        "phone-logistic train.csv",
        "phone-svm train.csv test.csv more.csv",
        "run no_such_query data",
        "run measure_mean_sd data --seed 1",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err


def test_run_saves_full_result(spark, odd_dir, tmp_path):
    main(
        [
            "run",
            "house_holdout_split",
            odd_dir,
            "--seed",
            "7",
            "--save",
            f"{tmp_path}/split",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/split"),
        QUERIES["house_holdout_split"](spark, odd_dir, seed=7),
    )


@pytest.mark.parametrize("model", ["logistic", "svm"])
def test_classifier_reads_text_files(spark, tmp_path, capsys, model):
    (tmp_path / "phones.csv").write_text("\n".join(PHONE_LINES))
    main([f"phone-{model}", f"{tmp_path}/phones.csv", f"{tmp_path}/phones.csv"])
    header, values = (
        line.split("|")
        for line in capsys.readouterr().out.replace(" ", "").split()
        if "|" in line
    )
    metrics = dict(zip(header, values))
    assert (
        metrics["n_train"] == metrics["n_test"] == "34"
        and 0 < float(metrics["f1_score"]) <= 1
    )


def test_phone_score_loads_models_saved_by_phone_train(spark, tmp_path):
    (tmp_path / "phones.csv").write_text("\n".join(PHONE_LINES))
    (tmp_path / "new.csv").write_text(
        "\n".join([PHONE_LINES[0], "1,2,3", PHONE_LINES[1]])
    )
    main(["phone-train", f"{tmp_path}/phones.csv", f"{tmp_path}/models"])
    main(
        [
            "phone-score",
            f"{tmp_path}/models",
            f"{tmp_path}/new.csv",
            f"{tmp_path}/scored",
        ]
    )
    scored_df = spark.read.parquet(f"{tmp_path}/scored").select("model", "line_id")
    assert sorted(scored_df.collect()) == [
        ("logistic", 1),
        ("logistic", 3),
        ("svm", 1),
        ("svm", 3),
    ]


def test_stream_processes_input_directory(spark, tmp_path_factory, capsys):
    input_dir, job_dir = (
        tmp_path_factory.mktemp(dir_name) for dir_name in ("inbox", "job")
    )
    write_table(
        PHONE_TEST_LINES, EDGE_CASE_ROWS[PHONE_TEST_LINES], input_dir / "lines.parquet"
    )
    main(["stream", "phone_scoring", str(input_dir), str(job_dir)])
    assert "n_invalid" in capsys.readouterr().out and (job_dir / "quarantine").is_dir()
