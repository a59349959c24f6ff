"""Logistic digit classifiers: train, hold out, evaluate, save and reload.

All jobs start from the clean digit examples (784 bytes, 28x28, label 0-9,
one row per image_id), scale the bytes by 1/255 on executors, and hold out
the rows whose seeded md5 bucket is 8000 or more.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.functions.dates import utc_month
from kiln.functions.hashing import md5_prefix_int, seeded_text
from kiln.operators import logistic, metrics
from kiln.operators.stages import LabelCaster, PixelScaler
from kiln.operators.sampling import DEFAULT_SEED, hash_split, head_percent
from kiln.plans.report import note, preview
from kiln.session import job_path, path_exists, require_shared_path
from kiln.sources.digits import clean_digits, in_small_parts, read_digits, with_vectors
from kiln.sources.synthetic import random_labeled


def _training_digits(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Clean examples in parts small enough to train on."""
    return in_small_parts(clean_digits(spark, tables_dir, **options), read_digits(spark, tables_dir).count())


def _split_examples(spark: SparkSession, tables_dir: str, split: str | None,
                    head_pct: float | None = None) -> DataFrame:
    """Clean examples with their hash-split part; pixels stay compact bytes."""
    if head_pct is None:
        examples = _training_digits(spark, tables_dir, split=split)
    else:
        examples = head_percent(clean_digits(spark, tables_dir, split=split), "image_id", head_pct)
    return hash_split(examples, "image_id", DEFAULT_SEED)


def _fit_and_hold_out(parted: DataFrame, preset: str, featurize: bool = True):
    """Fit on the train part and return the model and the featured test part.

    Features (bytes / 255) are computed on the fly; MLlib caches its own
    training instances, so no 6 KB-per-row feature array is cached here.
    """
    train = parted.where(F.col("part") == "train")
    test = parted.where(F.col("part") == "test")
    if featurize:
        train, test = with_vectors(train), with_vectors(test)
    model = logistic.fit_logistic(train, preset)
    return model, test, parted


def _report(preds: DataFrame, n_preview: int = 10, key: str = "image_id") -> None:
    preview(preds, [key], n_preview, "predictions")
    note(f"hold-out accuracy: {metrics.accuracy(preds):.4f}")


def digit_accuracy_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How accurate is the quick logistic digit classifier on held-out scans, per digit?

    Trains ``lr_quick`` on the hash-split train part of all clean scans (any
    stored split) and returns label, n, n_correct, accuracy per held-out label.
    """
    model, test, _ = _fit_and_hold_out(_split_examples(spark, tables_dir, None), "lr_quick")
    preds = logistic.predict(model, test, keep=["image_id", "label"])
    return metrics.accuracy_by(preds, ["label"]).select(
        F.col("label").cast("int"), "n", "n_correct", "accuracy")


def digit_logistic_full(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Train ``lr_full`` on the whole clean train split and predict its held-out fifth.

    The fitted model is also saved (to ``model_path``, or a job folder under the
    shared folder) so that a separate scoring job can reload it.
    """
    model, test, _ = _fit_and_hold_out(_split_examples(spark, tables_dir, "train"), "lr_full")
    path = require_shared_path(spark, model_path or default_full_model_path(spark, tables_dir))
    logistic.save_model(model, path)
    preds = logistic.predict(model, test, keep=["image_id", "label"])
    _report(preds)
    return preds


def default_full_model_path(spark: SparkSession, tables_dir: str) -> str:
    return job_path(spark, "models", "digit_logistic_full", source=tables_dir)


def digit_logistic_reduced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented job: ``lr_quick`` on the first tenth (by image_id) of the train split."""
    model, test, _ = _fit_and_hold_out(_split_examples(spark, tables_dir, "train", 10.0), "lr_quick")
    preds = logistic.predict(model, test, keep=["image_id", "label"])
    _report(preds)
    return preds


def digit_logistic_save_reload(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """As the reduced job, but the fitted pipeline is saved, reloaded, and the reload scores.

    The pipeline holds the pixel scaling stage and the logistic model, so the
    reloaded unit scores raw pixel bytes exactly as the fitted one did.
    """
    parted = _split_examples(spark, tables_dir, "train", 10.0)
    pipeline = Pipeline(stages=[
        PixelScaler(inputCol="pixels", outputCol="features"),
        LabelCaster(inputCol="label", outputCol="label_value"),
        logistic.estimator("lr_quick", features="features", label="label_value"),
    ])
    fitted = pipeline.fit(parted.where(F.col("part") == "train"))
    path = require_shared_path(spark, model_path or job_path(spark, "models", "digit_logistic_reduced", source=tables_dir))
    fitted.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    scored = reloaded.transform(parted.where(F.col("part") == "test"))
    preds = scored.select("image_id", "label", F.col("prediction").cast("int").alias("prediction"))
    _report(preds)
    return preds


def model_reload_score(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Separate scoring job: load a saved ``lr_full`` model and score the clean test split.

    Without ``model_path`` the default path of :func:`digit_logistic_full` is
    used, and the model is trained there first if nothing is saved yet.
    """
    path = model_path
    if path is None:
        path = default_full_model_path(spark, tables_dir)
        if not path_exists(spark, path):
            digit_logistic_full(spark, tables_dir, path)
    model = logistic.load_model(require_shared_path(spark, path))
    test = with_vectors(clean_digits(spark, tables_dir, split="test"))
    return logistic.predict(model, test, keep=["image_id", "label"])


def writer_holdout_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train ``lr_quick`` with whole writers held out and predict their scans.

    A writer's seeded md5 bucket decides for all their scans, so the accuracy tells how
    well the classifier reads people it has never seen.  Returns image_id, writer_id, label, prediction.
    """
    examples = _training_digits(spark, tables_dir, columns=("image_id", "writer_id", "label", "pixels"))
    model, test, _ = _fit_and_hold_out(hash_split(examples, "writer_id", DEFAULT_SEED), "lr_quick")
    preds = logistic.predict(model, test, keep=["image_id", "writer_id", "label"])
    _report(preds)
    return preds


def logistic_presets_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the three logistic presets on one clean train-split division."""
    parted = _split_examples(spark, tables_dir, "train").persist(StorageLevel.MEMORY_AND_DISK)
    train = with_vectors(parted.where(F.col("part") == "train"))
    test = with_vectors(parted.where(F.col("part") == "test"))
    rows = []
    for name in ("lr_strong", "lr_full", "lr_quick"):
        model = logistic.fit_logistic(train, name)
        preds = logistic.predict(model, test, keep=["image_id", "label"])
        agg = preds.agg(F.count("*").alias("n"), F.avg(metrics.correct().cast("double")).alias("a")).first()
        rows.append((name, int(agg["n"]), float(agg["a"]) if agg["a"] is not None else None))
    parted.unpersist()
    return spark.createDataFrame(rows, "preset string, n_test bigint, accuracy double")


def kfold_logistic_cv(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Five-fold cross-validation of ``lr_quick`` on clean train rows, folds by seeded md5."""
    examples = _training_digits(spark, tables_dir, split="train")
    fold = F.pmod(md5_prefix_int(seeded_text(DEFAULT_SEED, "image_id")), F.lit(folds)).cast("int")
    data = examples.withColumn("fold", fold).persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for f in range(folds):
        model = logistic.fit_logistic(with_vectors(data.where(F.col("fold") != f)), "lr_quick")
        preds = logistic.predict(model, with_vectors(data.where(F.col("fold") == f)), keep=["image_id", "label"])
        agg = preds.agg(F.count("*").alias("n"), F.avg(metrics.correct().cast("double")).alias("a")).first()
        rows.append((f, int(agg["n"]), float(agg["a"]) if agg["a"] is not None else None))
    data.unpersist()
    return spark.createDataFrame(rows, "fold int, n_test bigint, accuracy double")


def digit_monthly_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well would ``lr_quick`` have read each month's scans, trained on what was known when the month began?

    One row per UTC month in which a clean scan was captured.  It is tested on these
    scans and trained on all that were both captured and loaded in earlier months, so
    a scan that came late is not known before it came.  Without any such scan,
    ``n_correct`` and ``accuracy`` are NULL.
    """
    scans = _training_digits(spark, tables_dir, columns=("image_id", "label", "pixels", "captured_at", "loaded_at"))
    captured, loaded = (utc_month(F.col(name)) for name in ("captured_at", "loaded_at"))
    data = scans.select("image_id", "label", "pixels", captured.alias("month"), F.greatest(captured, loaded).alias("known"))
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    counts = data.groupBy("month", "known").count().collect()  # months, not scans
    rows = []
    for month in sorted({row["month"] for row in counts}):
        n_test = sum(row["count"] for row in counts if row["month"] == month)
        n_train = sum(row["count"] for row in counts if row["known"] < month)
        right = None
        if n_train:
            model = logistic.fit_logistic(with_vectors(data.where(F.col("known") < F.lit(month))), "lr_quick")
            preds = logistic.predict(model, with_vectors(data.where(F.col("month") == F.lit(month))), keep=["label"])
            right = preds.agg(F.sum(metrics.correct())).first()[0]
        rows.append((month, n_train, n_test, right, None if right is None else right / n_test))
    data.unpersist()
    return spark.createDataFrame(rows, "month date, n_train bigint, n_test bigint, n_correct bigint, accuracy double")


def noise_logistic_control(spark: SparkSession, tables_dir: str, seed: int = 7) -> DataFrame:
    """Negative control: ``lr_strong`` on seeded random features with independent labels.

    One stand-in row per distinct image_id; hold-out accuracy should stay near chance.
    """
    noise = random_labeled(read_digits(spark, tables_dir), "image_id", seed=seed)
    parted = hash_split(noise, "id", DEFAULT_SEED)
    model, test, _ = _fit_and_hold_out(parted, "lr_strong", featurize=False)
    preds = logistic.predict(model, test, keep=["id", "label"])
    _report(preds, 5, key="id")
    return preds

