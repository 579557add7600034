"""A dense network with ReLU hidden layers and one sigmoid output, trained by data-parallel SGD.

One Spark job per mini-batch would be dominated by overhead. Instead, rows are randomly assigned to replicas of
the network. Each replica runs mini-batch SGD on its rows for several epochs, and then all are averaged (Zinkevich
et al. 2010; Stich 2019). The same algorithm is used at every data size. Replica and batch assignments depend only
on the seed and the row keys, so the result is deterministic across retries and restarts.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count_if,
    lit,
    pandas_udf,
    pmod,
    struct,
    when,
    xxhash64,
)

from tallyframe.functions.metrics import PROBABILITY_CLIP
from tallyframe.functions.randomness import random_key
from tallyframe.models.blocks import (
    BLOCK_SCHEMA,
    MatrixBlocks,
    serialize_array,
    rowwise_product,
    to_matrix,
)
from tallyframe.models.layers import (
    apply_gradient_step,
    forward,
    initialize_parameters,
    unpack_layers,
    probabilities,
)
from tallyframe.sources.versions import VersionedTables
from tallyframe.storage import cached

# These control how replicas are grouped into tasks and do not affect the result.
SHARD_MULTIPLE = 8
MAX_SHARD_ROWS = 65_536
EVAL_BATCH_ROWS = 4_096


@dataclass(frozen=True)
class NetworkSettings:
    """Hidden layer sizes and training hyperparameters, all used as given.

    Each step updates a replica by `learning_rate` times the mean gradient of `batch_size` rows. A replica holds at
    most about `rows_per_copy` training rows. Replicas diverge, so they are averaged every `epochs_per_average` epochs.
    """

    hidden: tuple[int, ...]
    epochs: int
    batch_size: int = 32
    learning_rate: float = 0.08
    epochs_per_average: int = 20
    rows_per_copy: int = 4_608


class EpochMetrics(NamedTuple):
    """Mean cross-entropy and accuracy of the averaged network after an epoch; None for an empty split."""

    loss: float | None
    val_loss: float | None
    accuracy: float | None
    val_accuracy: float | None


@dataclass(frozen=True)
class Network:
    """A trained network and its training `history`, if metrics were recorded."""

    features: tuple[str, ...]
    sizes: tuple[int, ...]
    parameters: np.ndarray
    history: Sequence[EpochMetrics]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `probability` of label 1."""
        layers = unpack_layers(self.parameters, self.sizes)

        @pandas_udf("double")
        def predict_probability(inputs: pd.DataFrame) -> pd.Series:
            log_odds = forward(inputs.to_numpy(np.float64), layers, rowwise_product)[-1]
            return pd.Series(probabilities(log_odds[:, 0]))

        return df.withColumn("probability", predict_probability(struct(*self.features)))


def _train_shard(
    shard: np.ndarray,
    start: np.ndarray,
    sizes: Sequence[int],
    epochs: range,
    settings: NetworkSettings,
    seed: int,
) -> np.ndarray:
    """Train the shard's replicas and return the per-epoch sum of their parameters, weighted by training row count.

    Rows are (replica, inputs, label, is training), sorted by replica. Updates are vectorised across replicas to
    amortise NumPy's per-call overhead. Final batches are zero-padded.
    """
    training = shard[shard[:, -1] == 1]
    _, offsets, counts = np.unique(
        training[:, 0], return_index=True, return_counts=True
    )
    rows = training[:, 1:].astype(np.float32)
    batch_size = settings.batch_size
    totals = np.zeros((len(epochs), len(start)))
    if not len(rows):
        return totals
    replicas = np.tile(start.astype(np.float32), (len(counts), 1))
    layers = unpack_layers(replicas, sizes)
    n_steps = math.ceil(counts.max() / batch_size)
    padded_rows = np.zeros(
        (len(counts), n_steps * batch_size, rows.shape[1]), np.float32
    )
    for total, epoch in zip(totals, epochs):
        for replica_rows, offset, count in zip(padded_rows, offsets, counts):
            replica_rows[:count] = rows[
                offset + np.random.default_rng([seed, epoch]).permutation(count)
            ]
        for batch in padded_rows.reshape(len(counts), n_steps, batch_size, -1).swapaxes(
            0, 1
        ):
            apply_gradient_step(
                batch[..., :-2],
                batch[..., -2:-1],
                layers,
                batch[..., -1:] * (settings.learning_rate / batch_size),
            )
        total += counts @ replicas
    return totals


def _sum_shard_metrics(
    shard: np.ndarray, models: np.ndarray, sizes: Sequence[int]
) -> np.ndarray:
    """Sum each model's losses and correct predictions over the shard, in `EpochMetrics` field order."""
    totals = np.zeros((len(models), len(EpochMetrics._fields)))
    layers = unpack_layers(models, sizes)
    for batch in np.array_split(
        shard, math.ceil(len(shard) * len(models) / EVAL_BATCH_ROWS)
    ):
        labels = batch[:, -2]
        split_masks = np.column_stack([batch[:, -1], 1 - batch[:, -1]])
        probs = probabilities(forward(batch[:, 1:-2], layers)[-1][..., 0])
        true_class_probs = np.where(labels == 1, probs, 1 - probs).clip(
            PROBABILITY_CLIP, 1 - PROBABILITY_CLIP
        )
        totals += np.hstack(
            [
                -np.log(true_class_probs) @ split_masks,
                ((probs > 0.5) == labels) @ split_masks,
            ]
        )
    return totals


def _pack_shards(rows: DataFrame, n_replicas: int, n_shards: int) -> DataFrame:
    """Pack each shard into one matrix in its own partition. `rows` has a random key `_lot`, then numeric columns."""

    def pack_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by([("_copy", "ascending"), ("_lot", "ascending")])
        return pa.table(
            {
                "block": [
                    serialize_array(to_matrix(ordered.drop_columns(["_lot", "_shard"])))
                ]
            }
        )

    replica_id = pmod("_lot", lit(n_replicas))
    shard_id = pmod(
        when(col("_is_training") == 1, replica_id).otherwise(col("_lot")), lit(n_shards)
    )
    assigned = rows.select(
        replica_id.alias("_copy"), shard_id.cast("int").alias("_shard"), "*"
    )
    return (
        assigned.repartitionById(n_shards, "_shard")
        .groupBy("_shard")
        .applyInArrow(pack_shard, BLOCK_SCHEMA)
    )


def train_network(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    settings: NetworkSettings,
    *,
    key: str,
    seed: int,
    is_validation: Column | None = None,
    progress_dir: str | None = None,
) -> Network:
    """Train a network on finite, similarly scaled features and a 0/1 label.

    If `is_validation` is given, matching rows are held out and each epoch is evaluated on both splits. If
    `progress_dir` is given, the weights and history are checkpointed there after each averaging round, and a
    later call with the same rows and settings resumes from the latest checkpoint.
    """
    is_training = (
        lit(1) if is_validation is None else when(is_validation, 0).otherwise(1)
    )
    shuffle_key = random_key(seed, "network shards", key)
    rows = df.select(
        shuffle_key.alias("_lot"), *features, label, is_training.alias("_is_training")
    )
    n_rows, n_train, checksum = rows.agg(
        F.count("*"), count_if(col("_is_training") == 1), bit_xor(xxhash64("*"))
    ).first()

    sizes = (len(features), *settings.hidden, 1)
    parameters, history = initialize_parameters(sizes, seed), []
    run_id = f"{settings}, seed {seed}, {n_rows} rows with checksum {checksum}"
    checkpoint = (
        VersionedTables(df.sparkSession, progress_dir) if progress_dir else None
    )
    if checkpoint and checkpoint.note:
        if checkpoint.note["run"] != run_id:
            raise ValueError(
                f"{progress_dir} holds another run ({checkpoint.note['run']}), not this one ({run_id})."
            )
        parameters, history = (
            np.array(checkpoint.note["parameters"]),
            checkpoint.note["history"],
        )

    n_replicas = max(1, math.ceil(n_train / settings.rows_per_copy))
    n_shards = min(n_replicas, SHARD_MULTIPLE)
    n_shards *= max(1, math.ceil(n_rows / (n_shards * MAX_SHARD_ROWS)))
    train_shard = partial(_train_shard, sizes=sizes, settings=settings, seed=seed)
    start_epochs = range(
        0, settings.epochs if n_train else 0, settings.epochs_per_average
    )
    split_sizes = (n_train, n_rows - n_train) * 2
    with cached(_pack_shards(rows, n_replicas, n_shards)) as packed:
        shards = MatrixBlocks(packed, n_shards)
        for start_epoch in start_epochs[checkpoint.next_version if checkpoint else 0 :]:
            epochs = range(
                start_epoch,
                min(start_epoch + settings.epochs_per_average, settings.epochs),
            )
            averaged = (
                shards.reduce(partial(train_shard, start=parameters, epochs=epochs))
                / n_train
            )
            parameters = averaged[-1]
            if is_validation is not None:
                for totals in shards.reduce(
                    partial(_sum_shard_metrics, models=averaged, sizes=sizes)
                ).tolist():
                    history.append(
                        [
                            total / n if n else None
                            for total, n in zip(totals, split_sizes)
                        ]
                    )
            if checkpoint:
                checkpoint.commit(
                    {},
                    note={
                        "run": run_id,
                        "parameters": parameters.tolist(),
                        "history": history,
                    },
                )
    return Network(
        tuple(features),
        sizes,
        parameters,
        [EpochMetrics(*metrics) for metrics in history],
    )
