"""Jobs that score and evaluate digits with the saved 784-128-10 network.

The ``digit_mlp`` weights are read from the weights table once, checked for
size and broadcast; each Arrow batch of pixel bytes is scored on executors
with two matrix products.  Evaluations aggregate the scored rows with
partial aggregation, so a writer or class holding a large share of the rows
is combined map-side.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.operators import metrics, network, sampling
from kiln.plans.report import note
from kiln.session import job_path
from kiln.sources.digits import clean_digits, digit_examples, one_row_per_copy, read_digits
from kiln.sources.tables import read_table

DIGIT_MODEL = "digit_mlp"


def digit_network(spark: SparkSession, tables_dir: str, model: str = DIGIT_MODEL) -> network.DenseNet:
    return network.read_network(read_table(spark, tables_dir, "net_weights"), model)


def scored_digits(spark: SparkSession, tables_dir: str, labels: str | None = "digit",
                  splits: tuple[str, ...] | None = None, columns: tuple[str, ...] = ("image_id", "label"),
                  outputs: tuple[str, ...] = ("prediction",)) -> DataFrame:
    """Clean 28x28 scans scored by ``digit_mlp``: ``columns`` plus ``outputs``, one row per image_id.

    Rows are scored where they are read and repeats are dropped afterwards on
    the narrow scored rows (ids, labels, at most ten probabilities), so no
    pixel payload crosses a shuffle.  Copies of a scan score identically up
    to the last bits of the floating-point sums; either copy may be kept.
    """
    ex = digit_examples(read_digits(spark, tables_dir), labels=labels, splits=splits,
                        columns=tuple(dict.fromkeys(columns + ("pixels",))), dedupe=False)
    net = digit_network(spark, tables_dir)
    scored = network.score(ex, net, "pixels", list(columns), divisor=255.0, outputs=outputs)
    return scored.dropDuplicates(["image_id"])


def mlp_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities and predicted digit for every clean 28x28 scan (any label, split)."""
    return scored_digits(spark, tables_dir, labels=None, columns=("image_id",),
                         outputs=("probabilities", "prediction"))


def accuracy_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of ``digit_mlp`` on the clean test split per label, plus an overall row (NULL label)."""
    preds = scored_digits(spark, tables_dir, splits=("test",))
    return metrics.accuracy_with_total(preds)


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion matrix cells (label, prediction, n) of ``digit_mlp`` on the clean test split."""
    preds = scored_digits(spark, tables_dir, splits=("test",))
    return metrics.confusion_counts(preds)


def writer_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of ``digit_mlp`` per writer over all clean labelled scans."""
    preds = scored_digits(spark, tables_dir, columns=("image_id", "writer_id", "label"))
    return metrics.accuracy_by(preds, ["writer_id"])


def prediction_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` clean test scans by image_id with their ``digit_mlp`` prediction.

    The ``n`` smallest ids are found on a narrow projection (ids only), then
    only their pixels are fetched, through a broadcast of at most ``n`` ids,
    and scored.
    """
    raw = read_digits(spark, tables_dir)
    checked = digit_examples(raw, splits=("test",), dedupe=False)
    first = checked.select("image_id").distinct().orderBy("image_id").limit(n)
    # ``first`` holds at most n ids (a limit), so it is broadcast.
    rows = one_row_per_copy(checked.join(F.broadcast(first), "image_id"))
    net = digit_network(spark, tables_dir)
    return network.score(rows, net, "pixels", ["image_id", "label"], divisor=255.0, outputs=("prediction",))


def epoch_metrics(spark: SparkSession, tables_dir: str, batch_size: int = 32) -> DataFrame:
    """Per hash-split part: rows, batches, loss as mean of batch means and per row, accuracy.

    Batches are consecutive runs of ``batch_size`` rows by image_id within a
    part; the last may be short, which is why both loss forms are reported.
    """
    scored = scored_digits(spark, tables_dir, outputs=("probabilities", "prediction"))
    parted = sampling.hash_split(scored, "image_id")
    rows = parted.select(
        "image_id", "part", metrics.correct().alias("ok"),
        metrics.row_cross_entropy_probs(F.col("probabilities"), F.col("label")).alias("loss"))
    ids = sampling.hash_split(clean_digits(spark, tables_dir, columns=("image_id",)), "image_id")
    ranked = sampling.rank_by_number(rows, "image_id", ["image_id"], "_rank", ["part"], counted=ids).withColumn(
        "batch_id", F.floor(F.col("_rank") / batch_size))
    batches = ranked.groupBy("part", "batch_id").agg(
        F.avg("loss").alias("batch_loss"), F.count("*").alias("n"), F.sum("loss").alias("loss_sum"),
        F.sum("ok").alias("n_ok"))
    return batches.groupBy("part").agg(
        F.sum("n").alias("n_rows"), F.count("*").alias("n_batches"),
        F.avg("batch_loss").alias("loss_batch_mean"),
        (F.sum("loss_sum") / F.sum("n")).alias("loss_row_mean"),
        (F.sum("n_ok") / F.sum("n")).alias("accuracy"),
    ).select(F.lit(1).alias("epoch"), "part", "n_rows", "n_batches", "loss_batch_mean", "loss_row_mean", "accuracy")


def label_review_candidates(spark: SparkSession, tables_dir: str, min_ratio: float = 10.0) -> DataFrame:
    """Clean labelled scans whose ``digit_mlp`` prediction strongly contradicts the label.

    A scan is listed when the network finds another digit at least
    ``min_ratio`` times as likely as the stored label; such scans are the
    first to send for relabelling.  Scoring happens where rows are read; only
    the narrow scored rows shuffle.
    """
    scored = scored_digits(spark, tables_dir, outputs=("probabilities", "prediction"))
    label_p = F.element_at("probabilities", F.col("label") + 1)
    confidence = F.element_at("probabilities", F.col("prediction") + 1)
    rows = scored.select("image_id", "label", "prediction", confidence.alias("confidence"),
                         label_p.alias("label_probability"))
    return rows.where((F.col("prediction") != F.col("label"))
                      & (F.col("confidence") >= F.lit(float(min_ratio)) * F.col("label_probability")))


def mlp_sync_steps(spark: SparkSession, tables_dir: str, steps: int = 3, lr: float = 0.001,
                   weights_path: str | None = None) -> DataFrame:
    """Three synchronous full-batch Adam steps on ``digit_mlp`` over the clean train split.

    Each step is one distributed pass: partitions sum exact gradients, the sums
    are reduced by index, and the Spark driver applies one Adam update to the
    model-sized vector.  Loss and accuracy are reported after 0..steps steps;
    the final weights are written as a weights table.
    """
    ex = digit_examples(read_digits(spark, tables_dir), splits=("train",)).persist(StorageLevel.MEMORY_AND_DISK)
    net = digit_network(spark, tables_dir)
    data = network.TrainingData(ex, "pixels", "label", divisor=255.0, width=784)
    adam = network.AdamState.zeros(net.n_weights, lr=lr, eps=1e-7)
    final, history = network.sync_steps(data, net, steps, adam)
    path = weights_path or job_path(spark, "weights", "mlp_sync_steps", source=tables_dir)
    network.write_weights(network.weights_frame(spark, final, DIGIT_MODEL), path)
    note(f"mlp_sync_steps: weights after step {steps} written to {path}")
    ex.unpersist()
    return spark.createDataFrame(history, "step int, loss double, accuracy double")


def weights_save_reload(spark: SparkSession, tables_dir: str, path: str | None = None,
                        model: str = DIGIT_MODEL) -> DataFrame:
    """Write one model's weights once (overwriting) and return them as read back."""
    rows = read_table(spark, tables_dir, "net_weights").where(F.col("model_name") == model)
    target = path or job_path(spark, "weights", f"{model}_copy", source=tables_dir)
    network.write_weights(rows.select("model_name", "layer", "kind", "row", "col", "value"), target)
    return network.read_weights(spark, target)


# DuckDB statement of digit_mlp scoring over clean 28x28 scans; {where} adds filters.
_SCORED_SQL = """
WITH ex AS (
  SELECT DISTINCT image_id, writer_id, label, lower(trim(split)) AS split, pixels FROM digit_images
  WHERE pixels IS NOT NULL AND octet_length(pixels) = 784 AND height = 28 AND width = 28 {where}),
px AS (
  SELECT image_id, unnest(range(784)) AS i,
         unnest(list_transform(range(784), lambda i: ('0x' || substr(hex(pixels), 2 * i + 1, 2))::INTEGER)) AS b
  FROM ex),
w AS (SELECT * FROM net_weights WHERE model_name = 'digit_mlp'),
hp AS (
  SELECT px.image_id, w.col AS j, sum((px.b / 255.0) * w.value) AS s
  FROM px JOIN w ON w.layer = 0 AND w.kind = 'kernel' AND w.row = px.i WHERE px.b > 0
  GROUP BY px.image_id, w.col),
hall AS (
  SELECT ex.image_id, b.col AS j, greatest(coalesce(hp.s, 0) + b.value, 0) AS h
  FROM ex CROSS JOIN (SELECT col, value FROM w WHERE layer = 0 AND kind = 'bias') b
  LEFT JOIN hp ON hp.image_id = ex.image_id AND hp.j = b.col),
zp AS (
  SELECT hall.image_id, w.col AS k, sum(hall.h * w.value) AS s
  FROM hall JOIN w ON w.layer = 1 AND w.kind = 'kernel' AND w.row = hall.j GROUP BY hall.image_id, w.col),
z AS (
  SELECT zp.image_id, zp.k, zp.s + b.value AS z
  FROM zp JOIN w b ON b.layer = 1 AND b.kind = 'bias' AND b.col = zp.k),
p AS (
  SELECT image_id, k, z, exp(z - max(z) OVER (PARTITION BY image_id)) AS e FROM z),
scored AS (
  SELECT ex.image_id, ex.writer_id, ex.label, ex.split,
         list(p.e / t.total ORDER BY p.k) AS probabilities,
         min(p.k) FILTER (WHERE p.z >= t.zmax - 1e-9 * greatest(1, abs(t.zmax)))::INTEGER AS prediction
  FROM ex JOIN p ON p.image_id = ex.image_id
  JOIN (SELECT image_id, sum(e) AS total, max(z) AS zmax FROM p GROUP BY image_id) t ON t.image_id = ex.image_id
  GROUP BY ex.image_id, ex.writer_id, ex.label, ex.split)
"""

_CLEAN_LABEL = "AND label BETWEEN 0 AND 9"
_TEST = "AND label BETWEEN 0 AND 9 AND lower(trim(split)) = 'test'"

MLP_SCORE_SQL = _SCORED_SQL.format(where="") + "SELECT image_id, probabilities, prediction FROM scored"

ACCURACY_BY_LABEL_SQL = _SCORED_SQL.format(where=_TEST) + """
SELECT label, count(*) AS n, sum((label = prediction)::INTEGER)::BIGINT AS n_correct,
       sum((label = prediction)::INTEGER) / count(*) AS accuracy
FROM scored GROUP BY ROLLUP (label)
"""

CONFUSION_COUNTS_SQL = _SCORED_SQL.format(where=_TEST) + """
SELECT label, prediction, count(*) AS n FROM scored GROUP BY label, prediction
"""

WRITER_ACCURACY_SQL = _SCORED_SQL.format(where=_CLEAN_LABEL) + """
SELECT writer_id, count(*) AS n, sum((label = prediction)::INTEGER)::BIGINT AS n_correct,
       sum((label = prediction)::INTEGER) / count(*) AS accuracy
FROM scored GROUP BY writer_id
"""

PREDICTION_PREVIEW_SQL = _SCORED_SQL.format(where=_TEST) + """
SELECT image_id, label, prediction FROM scored ORDER BY image_id LIMIT 10
"""

EPOCH_METRICS_SQL = _SCORED_SQL.format(where=_CLEAN_LABEL) + """,
parted AS (
  SELECT image_id, label, prediction,
    -ln(greatest(probabilities[label + 1], 1e-7)) AS loss,
    CASE WHEN (('0x' || substr(md5('12345:' || image_id::VARCHAR), 1, 8))::BIGINT % 10000) < 8000
         THEN 'train' ELSE 'test' END AS part
  FROM scored),
batched AS (
  SELECT *, (row_number() OVER (PARTITION BY part ORDER BY image_id) - 1) // 32 AS batch_id FROM parted),
b AS (
  SELECT part, batch_id, avg(loss) AS batch_loss, count(*) AS n, sum(loss) AS loss_sum,
         sum((label = prediction)::INTEGER) AS n_ok
  FROM batched GROUP BY part, batch_id)
SELECT 1 AS epoch, part, sum(n)::BIGINT AS n_rows, count(*) AS n_batches, avg(batch_loss) AS loss_batch_mean,
       sum(loss_sum) / sum(n) AS loss_row_mean, sum(n_ok) / sum(n) AS accuracy
FROM b GROUP BY part
"""

LABEL_REVIEW_CANDIDATES_SQL = _SCORED_SQL.format(where=_CLEAN_LABEL) + """
SELECT image_id, label, prediction, probabilities[prediction + 1] AS confidence,
       probabilities[label + 1] AS label_probability
FROM scored WHERE prediction <> label AND probabilities[prediction + 1] >= 10.0 * probabilities[label + 1]
"""

WEIGHTS_SAVE_RELOAD_SQL = """
SELECT model_name, layer, kind, row, col, value FROM net_weights WHERE model_name = 'digit_mlp'
"""
