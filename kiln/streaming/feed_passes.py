"""Train a network in several passes over a feed that ends, testing it after each pass."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.hashing import split_bucket
from kiln.operators import network
from kiln.plans.report import note
from kiln.session import file_stamp, path_exists
from kiln.streaming.feed import feed_output_dir, feed_source, land_feed

PREDICTIONS = "epoch int, record_id bigint, label int, prediction int"


def _last_pass(spark: SparkSession, folder: str, epochs: int) -> int:
    """The last pass whose state was stored whole, or 0."""
    return next((k for k in range(epochs, 0, -1) if path_exists(spark, f"{folder}/state/{k}/_SUCCESS")), 0)


def train_in_passes(spark: SparkSession, source: str, out_dir: str, epochs: int = 10, shards: int = 4, lr: float = 0.001,
                    dropout: float = 0.2, seed: int = 12345, stop_after: int | None = None) -> DataFrame:
    """Land the feed at ``source``, then train a 784-128-10 network in ``epochs`` passes, one record per Adam step.

    A fifth of the records, fixed by a hash of ``record_id``, is held out.  Each pass
    takes every other record once, dealt over ``shards`` tasks whose weights are
    averaged at its end.  A pass stores its predictions, then its weights and
    moments; a job that stopped (as after pass ``stop_after``) goes on from the last
    pass stored whole.  A feed that has changed since is trained on anew.

    Returns epoch, record_id, label and prediction of every held-out record after
    each pass, and writes the final weights.
    """
    landed = land_feed(spark, source, f"{out_dir}/feed")
    folder = f"{out_dir}/passes-{file_stamp(spark, source)}"
    records = landed.select("record_id", "image", "label", (split_bucket(12345, "record_id") >= 8000).alias("held"))
    records = records.persist(StorageLevel.MEMORY_AND_DISK)
    train = network.TrainingData(records.where(~F.col("held")), "image", "label", width=784)
    held = records.where("held")
    done = _last_pass(spark, folder, epochs)
    net, moments = network.init_network([784, 128, 10], seed), None
    if done:
        net, moments, _ = network.read_state(spark, f"{folder}/state/{done}")
    for epoch in range(done + 1, min(epochs, stop_after or epochs) + 1):
        cfg = network.AveragedConfig(epochs=epoch, shards=shards, shard_rows=network.SHARD_ROWS, batch_size=1, lr=lr, dropout=dropout, seed=seed)
        net, moments, _ = network.train_averaged_state(train, "record_id", net, cfg, moments=moments, first_epoch=epoch)
        scored = network.score(held, net, "image", ["record_id", "label"], outputs=("prediction",))
        scored.write.mode("overwrite").parquet(f"{folder}/predictions/epoch={epoch}")
        network.write_state(spark, f"{folder}/state/{epoch}", net, moments, epoch)
    records.unpersist()
    if _last_pass(spark, folder, epochs) == epochs:
        network.write_weights(network.weights_frame(spark, net, "digit_feed_passes"), f"{out_dir}/weights")
        note(f"feed passes: weights written to {out_dir}/weights")
    return spark.read.schema(PREDICTIONS).parquet(f"{folder}/predictions").select("epoch", "record_id", "label", "prediction")


def digit_feed_epochs_train(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten passes over the stored feed records, with every held-out record's prediction after each pass."""
    return train_in_passes(spark, feed_source(tables_dir), out_dir or feed_output_dir(spark, "digit_feed_epochs_train", tables_dir))
