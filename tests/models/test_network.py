"""Tests for neural network training: gradients, convergence, and resuming from a checkpoint."""

from dataclasses import replace

import numpy as np
import pytest

from tallyframe.models import network
from tallyframe.models.layers import initialize_parameters
from tallyframe.models.network import NetworkSettings, train_network
from tallyframe.sources.versions import VersionedTables
from tests.support import to_pandas, create_spark_df

SETTINGS = NetworkSettings(
    hidden=(12, 12), epochs=45, learning_rate=0.09, rows_per_copy=600
)


@pytest.fixture
def quadrants(spark):
    a, b = np.random.default_rng(6).uniform(-1, 1, (2, 2_000))
    return create_spark_df(spark, key=range(2_000), a=a, b=b, y=(a * b > 0).astype(int))


def train(df, **kwargs):
    return train_network(
        df,
        ["a", "b"],
        "y",
        SETTINGS,
        key="key",
        seed=1,
        is_validation=df.key >= 1600,
        **kwargs,
    )


@pytest.mark.parametrize("batch", [20, 10], ids=["one copy", "two copies"])
def test_single_step_matches_numerical_gradient(batch):
    sizes = (3, 5, 4, 1)
    rng = np.random.default_rng(7)
    initial_params = initialize_parameters(sizes, seed=1) + 0.1
    replica_ids = np.arange(20) // batch
    rows = np.column_stack(
        [replica_ids, rng.normal(size=(20, 3)), rng.integers(0, 2, 20), np.ones(20)]
    )
    settings = NetworkSettings(
        sizes[1:-1], epochs=1, batch_size=batch, learning_rate=1.0
    )
    (updated_params,) = (
        network._train_shard(rows, initial_params, sizes, range(1), settings, seed=1)
        / 20
    )
    np.testing.assert_allclose(
        initial_params - updated_params,
        numerical_gradient(rows, initial_params, sizes),
        atol=1e-7,
    )


def numerical_gradient(rows, params, sizes):
    perturbations = 1e-6 * np.eye(len(params))
    loss_plus, loss_minus = (
        network._sum_shard_metrics(rows, params + sign * perturbations, sizes)[:, 0]
        for sign in (1, -1)
    )
    return (loss_plus - loss_minus) / 2e-6 / len(rows)


@pytest.mark.parametrize("n_rows", [50, 70_000])
def test_uses_configured_learning_rate_regardless_of_dataset_size(spark, n_rows):
    # With identical rows and a batch size of 1, every replica takes the same small step for each of its rows.
    settings = NetworkSettings(
        hidden=(4,), epochs=1, batch_size=1, learning_rate=1e-4, rows_per_copy=50
    )
    df = spark.range(n_rows).selectExpr("id", "0.5D AS a", "1 AS y")
    model = train_network(df, ["a"], "y", settings, key="id", seed=1)
    initial_params = initialize_parameters((1, 4, 1), seed=1)
    gradient = numerical_gradient(
        np.array([[0, 0.5, 1, 1]]), initial_params, model.sizes
    )
    np.testing.assert_allclose(
        initial_params - model.parameters, 50 * 1e-4 * gradient, rtol=0.04, atol=1e-6
    )


def test_large_dataset_training_is_consistent_across_shard_counts(spark, monkeypatch):
    a, b = np.random.default_rng(8).uniform(-1, 1, (2, 70_000))
    df = create_spark_df(spark, key=range(70_000), a=a, b=b, y=(a * b > 0).astype(int))
    settings = replace(SETTINGS, epochs=8, epochs_per_average=4, rows_per_copy=4_000)
    few_shards_model = train_network(
        df, ["a", "b"], "y", settings, key="key", seed=1, is_validation=df.key < 2_000
    )
    monkeypatch.setattr(network, "MAX_SHARD_ROWS", 3_000)
    many_shards_model = train_network(
        df, ["a", "b"], "y", settings, key="key", seed=1, is_validation=df.key < 2_000
    )
    assert few_shards_model.history[-1].val_accuracy > 0.95
    np.testing.assert_allclose(
        many_shards_model.history, few_shards_model.history, atol=1e-3
    )


def test_sharded_training_learns_nonlinear_decision_boundary(quadrants):
    held_out = to_pandas(train(quadrants).transform(quadrants.where("key >= 1600")))
    assert ((held_out.probability > 0.5) == held_out.y).mean() > 0.95


def test_resuming_from_checkpoint_matches_uninterrupted_run(
    spark, quadrants, tmp_path, monkeypatch
):
    original_commit = VersionedTables.commit

    def commit_and_interrupt(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTables, "commit", commit_and_interrupt)
        train(quadrants, progress_dir=str(tmp_path))
    assert (
        len(VersionedTables(spark, str(tmp_path)).note["history"])
        == SETTINGS.epochs_per_average
    )

    resumed = train(quadrants.repartition(5), progress_dir=str(tmp_path))
    uninterrupted = train(quadrants)
    assert VersionedTables(spark, str(tmp_path)).next_version == -(
        -SETTINGS.epochs // SETTINGS.epochs_per_average
    )
    assert resumed.history == uninterrupted.history and np.array_equal(
        resumed.parameters, uninterrupted.parameters
    )
    with pytest.raises(ValueError, match="holds another run"):
        train(quadrants.where("key <> 3"), progress_dir=str(tmp_path))
