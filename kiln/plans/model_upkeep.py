"""Looking after trained networks: retraining, resuming a stopped training, and comparing epochs."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from kiln.operators import network, sampling
from kiln.plans.digit_training import AVERAGED, DIGIT_SIZES, GROWING, line_mlp_regressor
from kiln.plans.photo_jobs import photo_head_train
from kiln.plans.report import note
from kiln.plans.training_records import read_history
from kiln.session import job_path, ship_package
from kiln.sources.digits import clean_digits
from kiln.sources.tables import read_table


def digit_model_refresh(spark: SparkSession, tables_dir: str, weights_path: str | None = None) -> DataFrame:
    """Retrain the digit network on all clean train scans and keep it if it reads more test scans right.

    The weights in use (the saved network's on a tie) are written as a weights table.
    Returns model ('saved', 'candidate'), n, n_correct, accuracy, in_use.
    """
    saved = network.read_network(read_table(spark, tables_dir, "net_weights"), "digit_mlp")
    train = network.TrainingData(clean_digits(spark, tables_dir, split="train"), "pixels", "label", divisor=255.0)
    candidate, _ = network.train_averaged(train, "image_id", network.init_network(DIGIT_SIZES, GROWING.seed), GROWING)
    scored = clean_digits(spark, tables_dir, split="test")
    for name, net, keep in (("saved", saved, ["label", "pixels"]), ("candidate", candidate, ["label", "saved"])):
        scored = network.score(scored, net, "pixels", keep, divisor=255.0, outputs=("prediction",)).withColumnRenamed(
            "prediction", name)
    n, *right = scored.agg(F.count("*"), F.count_if(F.col("saved") == F.col("label")),
                           F.count_if(F.col("candidate") == F.col("label"))).first()
    better = right[1] > right[0]
    target = weights_path or job_path(spark, "weights", "digit_mlp_in_use", source=tables_dir)
    network.write_weights(network.weights_frame(spark, candidate if better else saved, "digit_mlp"), target)
    note(f"digit_model_refresh: {'candidate' if better else 'saved'} network in use, weights written to {target}")
    rows = [(name, n, k, k / n if n else None, used)
            for name, k, used in (("saved", right[0], not better), ("candidate", right[1], better))]
    return spark.createDataFrame(rows, "model string, n bigint, n_correct bigint, accuracy double, in_use boolean")


def resume_averaged(data: network.TrainingData, key: str, state_path: str, cfg: network.AveragedConfig) -> network.DenseNet:
    """Go on from the state stored at ``state_path`` up to epoch ``cfg.epochs``."""
    net, moments, done = network.read_state(data.df.sparkSession, state_path)
    if done >= cfg.epochs:
        return net
    return network.train_averaged_state(data, key, net, cfg, moments=moments, first_epoch=done + 1)[0]


def mlp_checkpoint_resume(spark: SparkSession, tables_dir: str, state_path: str | None = None, stop_after: int = 2) -> DataFrame:
    """Train the averaged digit network once straight through, and once stopped and resumed from its stored state.

    Returns image_id, label and both runs' class probabilities of the held-out scans,
    which agree up to rounding.
    """
    parted = sampling.hash_split(clean_digits(spark, tables_dir, split="train"), "image_id").persist(StorageLevel.MEMORY_AND_DISK)
    data = network.TrainingData(parted.where(F.col("part") == "train"), "pixels", "label", divisor=255.0)
    init = network.init_network(DIGIT_SIZES, AVERAGED.seed)
    target = state_path or job_path(spark, "states", "mlp_checkpoint_resume", source=tables_dir)

    @inheritable_thread_target(spark)
    def train_straight() -> network.DenseNet:
        return network.train_averaged(data, "image_id", init, AVERAGED)[0]

    ship_package(spark)  # once, before there are two threads
    # Four shards keep four cores busy, so both runs train side by side.
    with ThreadPoolExecutor(1) as other:
        run = other.submit(train_straight)
        net, moments, _ = network.train_averaged_state(data, "image_id", init, replace(AVERAGED, epochs=stop_after))
        network.write_state(spark, target, net, moments, stop_after)
        resumed = resume_averaged(data, "image_id", target, AVERAGED)
        straight = run.result()
    parted.unpersist()
    scored = parted.where(F.col("part") == "test")
    for name, net, keep in (("straight", straight, ["image_id", "label", "pixels"]), ("resumed", resumed, ["image_id", "label", "straight"])):
        scored = network.score(scored, net, "pixels", keep, divisor=255.0, outputs=("probabilities",)).withColumnRenamed(
            "probabilities", name)
    return scored


def training_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the photo head and the line network, and return the stored metrics of their epochs."""
    photo_head_train(spark, tables_dir)
    line_mlp_regressor(spark, tables_dir)
    return read_history(spark, ["photo_head", "line_mlp"], tables_dir)
