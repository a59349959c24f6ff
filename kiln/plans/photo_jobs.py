"""Plant photo jobs: decoding, tensors, resizing, splits, backbone features, heads.

Photos are decoded in Arrow-batched tasks (see ``kiln.sources.photos``).
Channel reordering and normalising of decoded pixels are built-in array
functions; resizing, pooling and the backbone layer run in NumPy inside the
decoding task so the 49,152-value tensors are built once per photo.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.pixels import channels_first as chw_expr
from kiln.functions.pixels import normalize
from kiln.functions.resize import block_mean, resize
from kiln.operators import metrics, network, sampling
from kiln.plans.report import note, store_rejects
from kiln.plans.training_records import store_history
from kiln.session import job_path, spread_small
from kiln.sources.photos import check_photos, decode_photos, path_label, photo_images, read_photos, read_species
from kiln.sources.tables import read_table

TARGET = 128
# Bytes of tensors after which a new row group begins.
TENSOR_GROUP_BYTES = 16 << 20
BACKBONE = "photo_backbone"
POOL_BLOCKS = 8
SEED = 12345
# Photos that one task trains on at most, on average.
SHARD_PHOTOS = 100_000


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread_small(read_photos(spark, tables_dir), "path")


def _report_undecodable(decoded: DataFrame, job: str, tables_dir: str) -> None:
    bad = decoded.where(F.col("error").isNotNull()).select("path", "error")
    store_rejects(bad, job, "files cannot be decoded", tables_dir, "path")


def decoded_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All photo files decoded: path, label, height, width, pixels, error."""
    decoded = decode_photos(_files(spark, tables_dir), keep=["path"])
    return decoded.withColumn("label", path_label())


def checked_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every photo file with its label and decoding error, without pixels."""
    return check_photos(_files(spark, tables_dir)).withColumn("label", path_label())


def photo_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable photos as RGB pixel arrays with the folder's species label; others reported."""
    decoded = decoded_photos(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    _report_undecodable(decoded, "photo_decode", tables_dir)
    return decoded.where(F.col("error").isNull()).select("path", "label", "height", "width", "pixels")


def channels_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded photos as channel-first doubles in [0, 1]: shape [3, H, W]."""
    ok = decoded_photos(spark, tables_dir).where(F.col("error").isNull())
    return ok.select("path", F.array(F.lit(3), "height", "width").alias("shape"),
                     chw_expr(F.col("pixels"), F.col("height"), F.col("width")).alias("values"))


def normalize_tensor(spark: SparkSession, tables_dir: str, mean: float = 0.5, std: float = 0.5) -> DataFrame:
    """Channel-first photo tensors normalised by ``(v - mean) / std``: [0, 1] to [-1, 1]."""
    chw = channels_first(spark, tables_dir)
    return chw.select("path", "shape", normalize(F.col("values"), mean, std).alias("values"))


def _resized_hwc(img: np.ndarray, _ctx) -> tuple:
    return (resize(img, TARGET, TARGET).reshape(-1),)


def resize_photos(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable photo resized to 128x128 RGB (HWC doubles 0-255, not rounded)."""
    fields = [T.StructField("values", T.ArrayType(T.DoubleType()))]
    out = photo_images(_files(spark, tables_dir), fields, _resized_hwc)
    return out.where(F.col("error").isNull()).select("path", "values")


def normalized_tensor(img: np.ndarray, size: int = TARGET) -> np.ndarray:
    """Resize, channel-first, divide by 255, then ``(v - 0.5) / 0.5``: shape (3, size, size)."""
    chw = resize(img, size, size).transpose(2, 0, 1) / 255.0
    return (chw - 0.5) / 0.5


def _tensor_values(img: np.ndarray, _ctx) -> tuple:
    return (normalized_tensor(img).reshape(-1),)


def photo_tensor_prep(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Decode, resize to 128x128, channel-first, normalise to [-1, 1]; write and return the tensors.

    A tensor takes 400 KB, far more than its file, so files are decoded a second time
    for the list of damaged ones rather than keeping tensors in memory.
    """
    _report_undecodable(checked_photos(spark, tables_dir), "photo_tensor_prep", tables_dir)
    fields = [T.StructField("values", T.ArrayType(T.DoubleType()))]
    out = photo_images(_files(spark, tables_dir), fields, _tensor_values)
    tensors = out.where(F.col("error").isNull()).select(
        "path", path_label().alias("label"), F.array(F.lit(3), F.lit(TARGET), F.lit(TARGET)).alias("shape"), "values")
    target = out_path or job_path(spark, "tables", "photo_tensors", source=tables_dir)
    # Readers hold up to a row group at once, which Parquet's usual 128 MB make several times as large in memory.
    tensors.write.mode("overwrite").option("parquet.block.size", TENSOR_GROUP_BYTES).parquet(target)
    return spark.read.parquet(target)


def class_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct classes among labelled decodable photos, with a gap check for sizing a head."""
    ok = checked_photos(spark, tables_dir).where(F.col("error").isNull() & F.col("label").isNotNull())
    agg = ok.agg(F.count("*").alias("n_examples"), F.count_distinct("label").alias("n_classes"),
                 F.min("label").alias("min_label"), F.max("label").alias("max_label"))
    gapless = (F.col("min_label") == 0) & (F.col("n_classes") == F.col("max_label") + 1)
    return agg.withColumn("gapless", F.coalesce(gapless, F.lit(False)))


def photo_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per species folder (NULL: unsorted): species name, files and decodable photos."""
    decoded = checked_photos(spark, tables_dir)
    counts = decoded.groupBy("label").agg(F.count("*").alias("n_files"),
                                          F.count(F.when(F.col("error").isNull(), True)).alias("n_decodable"))
    species = read_species(spark, tables_dir).select(F.col("species_id").alias("label"), "name")
    return counts.join(species, "label", "left").select("label", "name", "n_files", "n_decodable")


def exact_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled decodable photos: the first floor(0.8 n) by seeded md5 order are train, the rest val."""
    ok = checked_photos(spark, tables_dir).where(F.col("error").isNull() & F.col("label").isNotNull())
    return sampling.exact_split(ok.select("path"), "path", sampling.DEFAULT_SEED, 0.8, "train", "val").select(
        "path", "part")


def _backbone_features(img: np.ndarray, net) -> tuple:
    pooled = block_mean(normalized_tensor(img), POOL_BLOCKS)
    return (np.maximum(pooled @ net.kernels[0] + net.biases[0], 0.0),)


def photo_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every photo through the frozen backbone: path, label, features (32), error."""
    net = network.read_network(read_table(spark, tables_dir, "net_weights"), BACKBONE)
    shared = spark.sparkContext.broadcast(net)
    fields = [T.StructField("features", T.ArrayType(T.DoubleType()))]
    out = photo_images(_files(spark, tables_dir), fields, _backbone_features, broadcast=shared)
    return out.withColumn("label", path_label())


def backbone_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """32 frozen-backbone features per decodable photo (8x8 block means of the normalised tensor)."""
    return photo_features(spark, tables_dir).where(F.col("error").isNull()).select("path", "label", "features")


def _train_photos(spark: SparkSession, examples: DataFrame, init: network.DenseNet, run: str, epochs: int,
                  weights_path: str | None, tables_dir: str) -> tuple[network.DenseNet, DataFrame, list[tuple]]:
    """Train on four fifths, validate on the rest in batches of 32, and store weights and history.

    Batches of 32 features train in one task, which takes little memory; above 100,000
    photos, more tasks do so side by side, and their weights are averaged after each epoch.
    """
    examples = examples.persist(StorageLevel.MEMORY_AND_DISK)  # the split reads them several times, and photos are costly to decode
    parted = sampling.exact_split(examples, "path", sampling.DEFAULT_SEED, 0.8, "train", "val")
    parted = parted.persist(StorageLevel.MEMORY_AND_DISK)
    train = network.TrainingData(parted.where(F.col("part") == "train"), "features", "label", width=init.sizes[0])
    val = sampling.mini_batches(parted.where(F.col("part") == "val"), "path", 32).persist(StorageLevel.MEMORY_AND_DISK)
    cfg = network.AveragedConfig(epochs=epochs, shards=1, shard_rows=SHARD_PHOTOS, batch_size=32, lr=0.001, seed=SEED)
    history = []

    def validate(epoch: int, net: network.DenseNet, train_loss: float) -> None:
        scored = network.score(val, net, "features", ["batch_id", "label"], outputs=("logits", "prediction"))
        loss = metrics.row_cross_entropy_logits(F.col("logits"), F.col("label"))
        batches = scored.groupBy("batch_id").agg(F.avg(loss).alias("loss"), F.sum(metrics.correct()).alias("right"), F.count("*").alias("n"))
        val_loss, val_acc = batches.agg(F.avg("loss"), F.sum("right") / F.sum("n")).first()
        history.append((epoch, train_loss, val_loss, val_acc))

    net, _ = network.train_averaged(train, "path", init, cfg, on_epoch=validate)
    val.unpersist()
    examples.unpersist()
    target = weights_path or job_path(spark, "weights", run, source=tables_dir)
    network.write_weights(network.weights_frame(spark, net, f"{run}_head" if len(init.kernels) == 1 else run), target)
    store_history(spark, run, history, tables_dir)
    note(f"{run}: weights written to {target}")
    return net, parted, history


def _species_head(spark: SparkSession, tables_dir: str, feats: DataFrame, run: str, epochs: int, weights_path: str | None):
    """Head trained on photos whose label is a species id, and those photos with their part."""
    species = read_species(spark, tables_dir)
    n_classes = int(species.agg(F.max("species_id")).first()[0]) + 1
    examples = feats.where(F.col("error").isNull()).join(species.select(F.col("species_id").alias("label")), "label", "left_semi")
    return _train_photos(spark, examples.select("path", "label", "features"), network.init_network([32, n_classes], SEED), run, epochs, weights_path, tables_dir)[:2]


def photo_head_train(spark: SparkSession, tables_dir: str, epochs: int = 10,
                     weights_path: str | None = None) -> DataFrame:
    """A new linear head over frozen backbone features of photos whose label is a species id.

    Split as in ``exact_split``; softmax cross-entropy, Adam 0.001, batch 32,
    reshuffled each epoch; predicts the validation fifth.  The metrics of all epochs are stored.
    """
    head, parted = _species_head(spark, tables_dir, photo_features(spark, tables_dir), "photo_head", epochs, weights_path)
    val = parted.where(F.col("part") == "val")
    return network.score(val, head, "features", ["path", "label"], outputs=("prediction",))


def photo_species_assign(spark: SparkSession, tables_dir: str, epochs: int = 10, weights_path: str | None = None) -> DataFrame:
    """Name the species of every decodable photo that did not train the head, unsorted ones included.

    Only ids in ``plant_species`` are given, the most probable first and the lowest on
    ties.  Returns path, label (NULL: unsorted), species_id, name, confidence.
    """
    feats = photo_features(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    _report_undecodable(feats, "photo_species_assign", tables_dir)
    head, parted = _species_head(spark, tables_dir, feats, "photo_species_assign", epochs, weights_path)
    unseen = feats.where(F.col("error").isNull()).join(parted.where(F.col("part") == "train").select("path"), "path", "left_anti")
    scored = network.score(unseen, head, "features", ["path", "label"], outputs=("probabilities",))
    species = read_species(spark, tables_dir).select("species_id", "name")
    # One id for each output of the head at most.
    ids = F.array(*[F.lit(row["species_id"]) for row in species.select("species_id").distinct().collect()])
    choices = F.transform(ids, lambda k: F.struct(F.element_at("probabilities", k + 1).alias("confidence"), (-k).alias("at")))
    best = scored.select("path", "label", F.array_max(choices).alias("best")).select(
        "path", "label", (-F.col("best.at")).alias("species_id"), "best.confidence")
    return best.join(species, "species_id").select("path", "label", "species_id", "name", "confidence")


def plant_transfer_train(spark: SparkSession, tables_dir: str, epochs: int = 10,
                         weights_path: str | None = None) -> DataFrame:
    """Transfer learning on plant photos: frozen backbone, new linear head, per-epoch metrics.

    Uses every labelled decodable photo; the head has max label + 1 outputs
    (the distinct count would be too small when labels have gaps).  Returns
    epoch, train_loss, val_loss, val_accuracy and saves the head.
    """
    feats = photo_features(spark, tables_dir).where(F.col("error").isNull() & F.col("label").isNotNull())
    feats = feats.select("path", "label", "features").persist(StorageLevel.MEMORY_AND_DISK)
    n_classes = int(feats.agg(F.max("label")).first()[0]) + 1
    init = network.init_network([32, n_classes], SEED)
    _, _, history = _train_photos(spark, feats, init, "plant_transfer_train", epochs, weights_path, tables_dir)
    return spark.createDataFrame(history, "epoch int, train_loss double, val_loss double, val_accuracy double")


def _pooled_values(img: np.ndarray, _ctx) -> tuple:
    return (block_mean(normalized_tensor(img), POOL_BLOCKS),)


def photo_finetune_train(spark: SparkSession, tables_dir: str, epochs: int = 10, weights_path: str | None = None) -> DataFrame:
    """Train the feature layer too, not only a new head: 192 pooled values, 32 ReLU units, one output per species.

    The first layer starts from the stored backbone and the last one is new; photos,
    split and training are those of ``photo_head_train``.  Predicts the validation
    fifth, the lowest species id on ties; stores both layers and the metrics of all epochs.
    """
    ids = sorted(row[0] for row in read_species(spark, tables_dir).select("species_id").distinct().collect())
    outputs = spark.createDataFrame(list(enumerate(ids)), "output int, species_id int")
    pooled = photo_images(_files(spark, tables_dir), [T.StructField("features", T.ArrayType(T.DoubleType()))], _pooled_values)
    examples = pooled.where(F.col("error").isNull()).withColumn("species_id", path_label()).join(outputs, "species_id")

    backbone = network.read_network(read_table(spark, tables_dir, "net_weights"), BACKBONE)
    head = network.init_network([backbone.sizes[-1], len(ids)], SEED)
    init = network.DenseNet([*backbone.kernels, *head.kernels], [*backbone.biases, *head.biases])
    net, parted, _ = _train_photos(spark, examples.select("path", F.col("output").alias("label"), "features"), init, "photo_finetune", epochs, weights_path, tables_dir)

    scored = network.score(parted.where(F.col("part") == "val"), net, "features", ["path", "label"], outputs=("prediction",))
    named = F.array(*map(F.lit, ids))
    return scored.select("path", *(F.element_at(named, F.col(name) + 1).alias(name) for name in ("label", "prediction")))
