"""Dense ReLU networks: weights tables, scoring, and data-parallel training.

A network is a list of dense layers ``(W [in, out], b [out])`` with ReLU
between layers and a linear output.  Its weights live in a table
``(layer, kind, row, col, value)``; ``kind`` is ``kernel`` or ``bias`` (``row``
0 for a bias).  Weights are model-sized, never data-sized: they are read once
on the Spark driver after a size check and broadcast to executors, where each
Arrow batch of examples is scored with one matrix product per layer.

Training keeps examples on executors.  ``sync_steps`` sums exact gradients
over all partitions for each Adam step; ``train_averaged`` runs shard-local
mini-batch Adam epochs and averages weights and moments across shards by row
count.  Dropout masks and initial weights derive from the seed, epoch, shard
and step, so a retried task recomputes the same numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kiln.functions.arrow import bytes_array, fixed_width_bytes, fixed_width_lists, in_slices, list_array, map_batches, spread
from kiln.session import ship_package

# Rows whose inputs and activations a task holds at once.
ROWS_AT_ONCE = 1024
# Largest network accepted for broadcast: 50 million weights (400 MB as doubles).
MAX_WEIGHTS = 50_000_000

WEIGHTS_SCHEMA = "model_name string, layer int, kind string, row int, col int, value double"
STATE_SCHEMA = "epoch int, t bigint, sizes array<int>, weights binary, m binary, v binary"


@dataclass
class DenseNet:
    """Dense layers with ReLU hidden activations and a linear output."""

    kernels: list[np.ndarray]
    biases: list[np.ndarray]

    @property
    def sizes(self) -> list[int]:
        return [self.kernels[0].shape[0]] + [k.shape[1] for k in self.kernels]

    def logits(self, x: np.ndarray) -> np.ndarray:
        h = x
        last = len(self.kernels) - 1
        for i, (k, b) in enumerate(zip(self.kernels, self.biases)):
            h = h @ k + b
            if i < last:
                h = np.maximum(h, 0.0)
        return h

    def copy(self) -> "DenseNet":
        return DenseNet([k.copy() for k in self.kernels], [b.copy() for b in self.biases])

    def flat(self) -> np.ndarray:
        return np.concatenate([a.reshape(-1) for pair in zip(self.kernels, self.biases) for a in pair])

    def with_flat(self, vec: np.ndarray) -> "DenseNet":
        kernels, biases, pos = [], [], 0
        for k, b in zip(self.kernels, self.biases):
            kernels.append(vec[pos: pos + k.size].reshape(k.shape))
            pos += k.size
            biases.append(vec[pos: pos + b.size].reshape(b.shape))
            pos += b.size
        return DenseNet(kernels, biases)

    @property
    def n_weights(self) -> int:
        return sum(k.size + b.size for k, b in zip(self.kernels, self.biases))


def init_network(sizes: list[int], seed: int) -> DenseNet:
    """He-normal kernels and zero biases, drawn from ``seed``."""
    rng = np.random.default_rng(seed)
    kernels = [rng.normal(0.0, np.sqrt(2.0 / n_in), size=(n_in, n_out)) for n_in, n_out in zip(sizes, sizes[1:])]
    biases = [np.zeros(n_out) for n_out in sizes[1:]]
    return DenseNet(kernels, biases)


# Scores closer than this (relative to the largest) count as tied.
TIE_TOLERANCE = 1e-9


def argmax_rows(z: np.ndarray) -> np.ndarray:
    """Per row, the lowest index whose score ties the largest.

    Scores within :data:`TIE_TOLERANCE` of the maximum are ties: in exact
    arithmetic they are equal, and only the summation order of the matrix
    product separates them.
    """
    top = z.max(axis=1, keepdims=True)
    tol = TIE_TOLERANCE * np.maximum(1.0, np.abs(top))
    return np.argmax(z >= top - tol, axis=1)


def log_sum_exp_rows(z: np.ndarray) -> np.ndarray:
    m = z.max(axis=1)
    return m + np.log(np.exp(z - m[:, None]).sum(axis=1))


def softmax_rows(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


# ---------------------------------------------------------------- weights table

def read_network(weights: DataFrame, model_name: str) -> DenseNet:
    """Load one model of a weights table, after checking its size."""
    rows = weights.where(F.col("model_name") == model_name).select("layer", "kind", "row", "col", "value")
    n = rows.count()
    if n == 0:
        raise ValueError(f"no weights for model {model_name!r}")
    if n > MAX_WEIGHTS:
        raise ValueError(f"model {model_name!r} has {n} weights, more than {MAX_WEIGHTS} may be broadcast")
    pdf = rows.toArrow().to_pandas()
    kernels, biases = [], []
    for layer in sorted(pdf["layer"].unique()):
        part = pdf[pdf["layer"] == layer]
        ker = part[part["kind"] == "kernel"]
        bias = part[part["kind"] == "bias"]
        k = np.zeros((int(ker["row"].max()) + 1, int(ker["col"].max()) + 1))
        k[ker["row"].to_numpy(), ker["col"].to_numpy()] = ker["value"].to_numpy()
        b = np.zeros(k.shape[1])
        b[bias["col"].to_numpy()] = bias["value"].to_numpy()
        kernels.append(k)
        biases.append(b)
    return DenseNet(kernels, biases)


def weights_frame(spark: SparkSession, net: DenseNet, model_name: str) -> DataFrame:
    """The weights of ``net`` as a weights table (model-sized)."""
    import pandas as pd

    parts = []
    for layer, (k, b) in enumerate(zip(net.kernels, net.biases)):
        r, c = np.meshgrid(np.arange(k.shape[0]), np.arange(k.shape[1]), indexing="ij")
        parts.append(pd.DataFrame({"model_name": model_name, "layer": layer, "kind": "kernel",
                                   "row": r.reshape(-1), "col": c.reshape(-1), "value": k.reshape(-1)}))
        parts.append(pd.DataFrame({"model_name": model_name, "layer": layer, "kind": "bias",
                                   "row": 0, "col": np.arange(b.size), "value": b}))
    pdf = pd.concat(parts, ignore_index=True)
    pdf["layer"] = pdf["layer"].astype("int32")
    pdf["row"] = pdf["row"].astype("int32")
    pdf["col"] = pdf["col"].astype("int32")
    return spark.createDataFrame(pdf, WEIGHTS_SCHEMA)


def write_weights(weights: DataFrame, path: str) -> str:
    """Write a weights table once, replacing what is at ``path``, as a single file."""
    weights.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WEIGHTS_SCHEMA).parquet(path)


def write_state(spark: SparkSession, path: str, net: DenseNet, moments: tuple[np.ndarray, np.ndarray, int], epoch: int) -> None:
    """Store what training needs to go on after ``epoch``: layer sizes, weights, Adam moments and counts."""
    m, v, t = moments
    row = (epoch, t, net.sizes, *(bytearray(np.ascontiguousarray(x, np.float64).tobytes()) for x in (net.flat(), m, v)))
    spark.createDataFrame([row], STATE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)


def read_state(spark: SparkSession, path: str) -> tuple[DenseNet, tuple[np.ndarray, np.ndarray, int], int]:
    """Network, moments and epoch stored by :func:`write_state`."""
    row = spark.read.schema(STATE_SCHEMA).parquet(path).first()
    if row is None:
        raise ValueError(f"{path} holds no training state")
    w, m, v = (np.frombuffer(row[name], np.float64) for name in ("weights", "m", "v"))
    return init_network(row["sizes"], 0).with_flat(w), (m, v, row["t"]), row["epoch"]


# ---------------------------------------------------------------- scoring

def batch_matrix(batch: pa.RecordBatch, col: str, width: int, divisor: float | None):
    """Rows of ``col`` with exactly ``width`` values as a float64 matrix, and the row mask."""
    arr = batch.column(batch.schema.get_field_index(col))
    if pa.types.is_binary(arr.type) or pa.types.is_large_binary(arr.type):
        x, ok = fixed_width_bytes(arr, width)
        x = x.astype(np.float64)
    else:
        x, ok = fixed_width_lists(arr, width)
    if divisor is not None:
        x = x / divisor
    return x, ok


def score(df: DataFrame, net: DenseNet, input_col: str, keep: list[str], divisor: float | None = None,
          outputs: tuple[str, ...] = ("probabilities", "prediction")) -> DataFrame:
    """Append network outputs to each row of ``df`` (other columns: ``keep``).

    ``input_col`` holds the inputs as bytes or a numeric array of the network's
    input width; ``divisor`` scales them first.  Rows of another width give
    NULL outputs.  ``outputs`` may name ``logits``, ``probabilities``,
    ``prediction`` (argmax, lowest on ties), ``confidence`` (the largest
    probability) and ``output`` (the single value of a one-output network).
    """
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(net)
    width = net.sizes[0]
    fields = {
        "logits": T.StructField("logits", T.ArrayType(T.DoubleType())),
        "probabilities": T.StructField("probabilities", T.ArrayType(T.DoubleType())),
        "prediction": T.StructField("prediction", T.IntegerType()),
        "confidence": T.StructField("confidence", T.DoubleType()),
        "output": T.StructField("output", T.DoubleType()),
    }
    new_fields = [fields[o] for o in outputs]
    schema = T.StructType([df.schema[c] for c in keep] + new_fields)
    names = keep + list(outputs)
    cols = keep + [input_col] if input_col not in keep else keep

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: DenseNet = shared.value
        for batch in in_slices(batches, ROWS_AT_ONCE):
            x, ok = batch_matrix(batch, input_col, width, divisor)
            z = model.logits(x)
            out = [batch.column(batch.schema.get_field_index(c)) for c in keep]
            probs = softmax_rows(z) if z.shape[1] > 1 else None
            for name in outputs:
                if name == "logits":
                    out.append(list_array(z, ok, pa.float64()))
                elif name == "probabilities":
                    out.append(list_array(probs, ok, pa.float64()))
                elif name == "prediction":
                    out.append(pa.array(spread(argmax_rows(z).astype(np.int32), ok), pa.int32()))
                elif name == "confidence":
                    best = argmax_rows(z)
                    out.append(pa.array(spread(probs[np.arange(len(best)), best], ok), pa.float64()))
                elif name == "output":
                    out.append(pa.array(spread(z[:, 0], ok), pa.float64()))
            yield pa.RecordBatch.from_arrays(out, names=names)

    return df.select(*cols).mapInArrow(run, schema)


# ---------------------------------------------------------------- gradients

# Weights that one part of an Adam step covers: with their gradient and moments they fit a core's cache.
ADAM_PART = 32_768


@dataclass
class AdamState:
    """Adam moments and step count for a flat weight vector."""

    m: np.ndarray
    v: np.ndarray
    t: int = 0
    lr: float = 0.001
    beta1: float = 0.9
    beta2: float = 0.999
    eps: float = 1e-7

    @classmethod
    def zeros(cls, n: int, lr: float = 0.001, eps: float = 1e-7) -> "AdamState":
        return cls(np.zeros(n), np.zeros(n), 0, lr, eps=eps)

    def step(self, w: np.ndarray, g: np.ndarray) -> np.ndarray:
        """The weights after a step along the gradient ``g``."""
        w = w.copy()
        self.begin()
        for at in range(0, len(w), ADAM_PART):
            self.apply(*(x[at : at + ADAM_PART] for x in (w, g, self.m, self.v)))
        return w

    def begin(self) -> None:
        """Count a step, which :meth:`apply` then takes part by part."""
        self.t += 1
        if self.t % 100 == 0 and self.m.dtype == np.float32:
            # Moments of weights that get no gradient any more would fade to subnormal numbers, which are slow.
            for x in (self.m, self.v):
                x[np.abs(x) < 1e-30] = 0.0

    def apply(self, weights: np.ndarray, grad: np.ndarray, m: np.ndarray, v: np.ndarray) -> None:
        """Take the step in place for some weights, given their gradient and their part of the moments."""
        scale = np.sqrt(1 - self.beta2 ** self.t)
        m *= self.beta1
        part = grad * (1 - self.beta1)
        m += part
        v *= self.beta2
        np.multiply(grad, 1 - self.beta2, out=part)
        part *= grad
        v += part
        np.sqrt(v, out=part)
        part += float(self.eps * scale)
        np.divide(m, part, out=part)
        part *= float(self.lr * scale / (1 - self.beta1 ** self.t))
        weights -= part


def layer_errors(net: DenseNet, x: np.ndarray, y: np.ndarray, loss: str = "softmax",
                 dropout: float = 0.0, rng: np.random.Generator | None = None):
    """Summed loss, outputs, and for each layer its inputs and the summed loss's slope at its sums.

    ``loss`` is ``softmax`` (cross-entropy on index labels ``y``) or ``mse``
    (``y`` a column of targets).  Dropout applies to hidden activations with
    inverted scaling.  A layer's gradient is the product of its inputs and slopes.
    """
    acts = [x]
    masks = []
    h = x
    last = len(net.kernels) - 1
    for i, (k, b) in enumerate(zip(net.kernels, net.biases)):
        h = h @ k + b
        if i < last:
            h = np.maximum(h, 0.0)
            if dropout > 0.0 and rng is not None:
                mask = ((rng.random(h.shape) >= dropout) / (1.0 - dropout)).astype(h.dtype, copy=False)
                h = h * mask
                masks.append(mask)
            else:
                masks.append(None)
            acts.append(h)
    z = h
    if loss == "softmax":
        slope = softmax_rows(z)
        idx = np.arange(len(y))
        total = float((log_sum_exp_rows(z) - z[idx, y]).sum())
        slope[idx, y] -= 1.0
        if slope.dtype == np.float32:
            slope[np.abs(slope) < 1e-12] = 0.0  # the square would be a subnormal number, which is slow
    else:
        diff = z[:, 0] - y
        total = float((diff ** 2).sum())
        slope = (2.0 * diff)[:, None]
    slopes = [slope]
    for i in range(last, 0, -1):
        slope = slope @ net.kernels[i].T
        if masks[i - 1] is not None:
            slope = slope * masks[i - 1]
        slope = slope * (acts[i] > 0)
        slopes.append(slope)
    return total, z, list(zip(acts, reversed(slopes)))


def loss_and_grad(net: DenseNet, x: np.ndarray, y: np.ndarray, loss: str = "softmax",
                  dropout: float = 0.0, rng: np.random.Generator | None = None):
    """Summed loss, summed gradient (flat), and number correct over the rows; see :func:`layer_errors`."""
    total, z, layers = layer_errors(net, x, y, loss, dropout, rng)
    flat = np.empty(net.n_weights, x.dtype)
    grads = net.with_flat(flat)
    for kernel, bias, (inputs, slopes) in zip(grads.kernels, grads.biases, layers):
        np.matmul(inputs.T, slopes, out=kernel)
        slopes.sum(axis=0, out=bias)
    return total, flat, int((argmax_rows(z) == y).sum()) if loss == "softmax" else 0


@dataclass
class TrainingData:
    """Where training rows live: a DataFrame with an id, an input column and a target."""

    df: DataFrame
    input_col: str
    target_col: str
    divisor: float | None = None
    width: int = 784
    loss: str = "softmax"
    extra: dict = field(default_factory=dict)

    def spec(self) -> "InputSpec":
        """The column settings tasks need, without the DataFrame."""
        return InputSpec(self.input_col, self.target_col, self.width, self.divisor, self.loss)


@dataclass(frozen=True)
class InputSpec:
    input_col: str
    target_col: str
    width: int
    divisor: float | None
    loss: str
    # Whether inputs are stored as 32-bit floats (else each is one byte).
    floats: bool = False


def _batch_xy(batch: pa.RecordBatch, data_input: str, target: str, width: int, divisor, loss):
    x, ok = batch_matrix(batch, data_input, width, divisor)
    t = batch.column(batch.schema.get_field_index(target)).to_numpy(zero_copy_only=False)
    t = t[ok]
    y = t.astype(np.int64) if loss == "softmax" else t.astype(np.float64)
    return x, y


def _batch_loss(model: DenseNet, x: np.ndarray, y: np.ndarray, loss: str) -> tuple[float, int]:
    z = model.logits(x)
    if loss == "softmax":
        total = float((log_sum_exp_rows(z) - z[np.arange(len(y)), y]).sum())
        return total, int((argmax_rows(z) == y).sum())
    return float(((z[:, 0] - y) ** 2).sum()), 0


# Values of a summed vector that travel in one row.
PIECE = 1024


def full_batch_pass(data: TrainingData, net: DenseNet, with_grad: bool = True, dropout: float = 0.0, seed: int = 0):
    """Mean loss, accuracy, row count and (optionally) mean gradient over all rows.

    Each task sums its rows into one vector (loss, correct rows, rows, gradient) and
    emits it in pieces of :data:`PIECE` values.  Equal pieces are added up on
    executors, so the Spark driver receives one model-sized vector however many tasks
    there are.  Dropout masks derive from ``seed`` and the task's partition.
    """
    df = data.df
    spark = df.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(net)
    spec = data.spec()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: DenseNet = shared.value
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        sums = np.zeros(3 + (model.n_weights if with_grad else 0))
        for batch in in_slices(batches, ROWS_AT_ONCE):
            x, y = _batch_xy(batch, spec.input_col, spec.target_col, spec.width, spec.divisor, spec.loss)
            if len(y) == 0:
                continue
            if with_grad:
                total, grad, n_correct = loss_and_grad(model, x, y, spec.loss, dropout, rng)
                sums[3:] += grad
            else:
                total, n_correct = _batch_loss(model, x, y, spec.loss)
            sums[:3] += total, n_correct, len(y)
        if sums[2]:
            yield _pieces(TaskContext.get().partitionId(), sums)

    vec = _added_up(df.select(data.input_col, data.target_col).mapInArrow(run, PIECES_SCHEMA))
    if vec is None:
        raise ValueError("no training rows")
    loss_sum, n_correct, n_rows = vec[:3]
    return float(loss_sum / n_rows), float(n_correct / n_rows), int(n_rows), vec[3:] / n_rows if with_grad else None


# A vector of one task or shard, ``source``, in pieces of PIECE values.
PIECES_SCHEMA = "source int, piece int, values binary"


def _pieces(source: int, vector: np.ndarray) -> pa.RecordBatch:
    parts = [vector[at : at + PIECE].tobytes() for at in range(0, len(vector), PIECE)]
    return pa.RecordBatch.from_arrays(
        [pa.array([source] * len(parts), pa.int32()), pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
        names=["source", "piece", "values"])


def _summed(batches) -> dict[int, np.ndarray]:
    """Sum of all vectors of each piece."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for piece, values in zip(batch.column(1).to_pylist(), batch.column(2)):
            sums[piece] = sums.get(piece, 0.0) + np.frombuffer(values.as_buffer())
    return sums


def _added_up(parts: DataFrame) -> np.ndarray | None:
    """Sum of the vectors of all sources; None if there is none.

    Every piece is added up by one task, in the order of the sources, so the result
    does not depend on which task ends first, and the Spark driver receives one
    vector however many sources there are.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, values in sorted(_summed(batches).items()):
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), pa.array([piece], pa.int32()), pa.array([values.tobytes()], pa.binary())],
                                             names=["source", "piece", "values"])

    ordered = parts.repartition("piece").sortWithinPartitions("piece", "source")
    sums = _summed(ordered.mapInArrow(add_up, PIECES_SCHEMA).toArrow().to_batches())
    return np.concatenate([sums[i] for i in sorted(sums)]) if sums else None


def sync_steps(data: TrainingData, net: DenseNet, steps: int, adam: AdamState):
    """Full-batch synchronous Adam: one distributed gradient pass per step.

    Returns the final network and one ``(step, loss, accuracy)`` per step 0..steps,
    each measured with the weights after that many steps.
    """
    history = []
    w = net.flat()
    current = net
    for step in range(steps + 1):
        loss, acc, _, grad = full_batch_pass(data, current, with_grad=step < steps)
        history.append((step, loss, acc))
        if step < steps:
            w = adam.step(w, grad)
            current = net.with_flat(w)
    return current, history


def stepped_epochs(data: TrainingData, key: str, net: DenseNet, epochs: int, steps: int, adam: AdamState,
                   dropout: float = 0.0, seed: int = 0, on_epoch=None):
    """``epochs`` passes of exactly ``steps`` Adam steps each, using every row once per pass.

    A hash of epoch and ``key`` deals the rows to the steps; each step's gradient
    is summed over all tasks.  Returns the network and ``(epoch, loss)`` rows, the
    loss being the mean over the epoch's steps.  ``on_epoch(epoch, net, loss)`` runs
    after each epoch.
    """
    history, w = [], net.flat()
    for epoch in range(1, epochs + 1):
        turn = F.pmod(F.xxhash64(F.lit(epoch), F.col(key)), F.lit(steps)).alias("_step")
        # Every task keeps its rows in the order of the steps, so that a step passes over the cached batches of others.
        rows = data.df.select(data.input_col, data.target_col, turn).sortWithinPartitions("_step").persist(StorageLevel.MEMORY_AND_DISK)
        losses = []
        # A few rows may leave steps without any.
        for step in sorted(row[0] for row in rows.select("_step").distinct().collect()):
            part = replace(data, df=rows.where(F.col("_step") == step))
            loss, _, _, grad = full_batch_pass(part, net, dropout=dropout, seed=seed + epoch * steps + step)
            w = adam.step(w, grad)
            net = net.with_flat(w)
            losses.append(loss)
        rows.unpersist()
        history.append((epoch, float(np.mean(losses)) if losses else float("nan")))
        if on_epoch is not None:
            on_epoch(epoch, net, history[-1][1])
    return net, history


# ---------------------------------------------------------------- shard-averaged training

# Rows that one shard of a growing training takes at most, on average.
SHARD_ROWS = 20_000


@dataclass
class AveragedConfig:
    """Settings of shard-local mini-batch Adam with averaging after each epoch."""

    epochs: int = 5
    shards: int = 4
    # With a number here, there is a shard for every so many rows, and ``shards`` at least.
    shard_rows: int | None = None
    batch_size: int = 32
    lr: float = 0.001
    dropout: float = 0.0
    seed: int = 12345
    shuffle: bool = True
    # Epochs that each shard runs before weights are averaged.
    local_epochs: int = 1


def _precision(cfg: AveragedConfig) -> type:
    """Single precision for mini-batches; double for larger ones, as sums over many rows would lose digits."""
    return np.float32 if cfg.batch_size <= ROWS_AT_ONCE else np.float64


class _ShardRun:
    """Weights, moments and sums of one shard while its rows stream by.

    Steps are computed in place, in the precision of :func:`_precision`.
    """

    def __init__(self, shard: int, state: dict, data: InputSpec, cfg: AveragedConfig):
        self.shard, self.data, self.cfg = shard, data, cfg
        kind = _precision(cfg)
        self.w = state["net"].flat().astype(kind)
        self.adam = AdamState(state["m"].astype(kind), state["v"].astype(kind), state["t"], cfg.lr)
        # Weights and moments by layer, which share the memory of the flat ones.
        self.net, self.m, self.v = (state["net"].with_flat(x) for x in (self.w, self.adam.m, self.adam.v))

    def begin(self, epoch: int) -> None:
        self.rng = np.random.default_rng([self.cfg.seed, epoch, self.shard])
        self.held = None
        self.rows, self.loss_sum, self.steps = 0, 0.0, 0

    def add(self, x: np.ndarray, y: np.ndarray) -> None:
        """Take a step for every whole mini-batch and hold the rest."""
        if self.held is not None:
            x, y = np.concatenate([self.held[0], x]), np.concatenate([self.held[1], y])
        size = self.cfg.batch_size
        whole = len(y) // size * size
        for at in range(0, whole, size):
            self.step(x[at : at + size], y[at : at + size])
        self.held = (x[whole:], y[whole:])

    def end(self) -> None:
        if len(self.held[1]):
            self.step(*self.held)

    def step(self, x: np.ndarray, y: np.ndarray) -> None:
        """One Adam step; each part of a gradient is used while it is in the processor's cache."""
        total, _, layers = layer_errors(self.net, x, y, self.data.loss, self.cfg.dropout, self.rng)
        # For a single row the product is an outer one, which needs no matrix library.
        product = np.multiply if len(y) == 1 else np.matmul
        self.adam.begin()
        for i, (inputs, slopes) in enumerate(layers):
            slopes /= len(y)
            kernel, m, v = (net.kernels[i] for net in (self.net, self.m, self.v))
            rows = max(1, ADAM_PART // kernel.shape[1])
            for at in range(0, len(kernel), rows):
                part = slice(at, at + rows)
                self.adam.apply(kernel[part], product(inputs.T[part], slopes), m[part], v[part])
            self.adam.apply(self.net.biases[i], slopes.sum(axis=0), self.m.biases[i], self.v.biases[i])
        self.rows, self.loss_sum, self.steps = self.rows + len(y), self.loss_sum + total / len(y), self.steps + 1

    def result(self) -> pa.RecordBatch:
        """Rows, loss, steps, and the row-weighted count of steps, weights and moments, as one vector."""
        averaged = np.concatenate([[self.adam.t], self.w, self.adam.m, self.adam.v], dtype=np.float64)
        return _pieces(self.shard, np.concatenate([[self.rows, self.loss_sum, self.steps], self.rows * averaged]))


def _packed(data: TrainingData) -> tuple[DataFrame, InputSpec]:
    """Training rows with compact inputs: bytes as they are, arrays of numbers as 32-bit floats (NULL for another width)."""
    if isinstance(data.df.schema[data.input_col].dataType, T.BinaryType):
        return data.df, data.spec()
    width, name = data.width, data.input_col

    def pack(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        x, ok = fixed_width_lists(batch.column(batch.schema.get_field_index(name)), width)
        return {name: bytes_array(x.astype(np.float32).view(np.uint8), ok)}

    rows = map_batches(data.df, pack, [T.StructField(name, T.BinaryType())], keep=[c for c in data.df.columns if c != name])
    return rows, replace(data.spec(), floats=True)


def _input_matrix(batch: pa.RecordBatch, data: InputSpec, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """Inputs packed by :func:`_packed` as a matrix of floats of that kind, and the row mask."""
    x, ok = fixed_width_bytes(batch.column(data.input_col), data.width * (4 if data.floats else 1))
    x = (x.view(np.float32) if data.floats else x).astype(kind, copy=False)
    return x if data.divisor is None else x / kind(data.divisor), ok


def _shard_epochs(batches: Iterator[pa.RecordBatch], state: dict, data: InputSpec, cfg: AveragedConfig) -> Iterator[pa.RecordBatch]:
    """Mini-batch Adam over rows sorted by shard, epoch and order; sums are those of a shard's last epoch."""
    run, turn = None, None
    for batch in in_slices(batches, ROWS_AT_ONCE):
        x, ok = _input_matrix(batch, data, _precision(cfg))
        y = batch.column(data.target_col).to_numpy(zero_copy_only=False)[ok].astype(np.int64 if data.loss == "softmax" else np.float64)
        if not len(y):
            continue
        turns = np.stack([batch.column(name).to_numpy(zero_copy_only=False)[ok] for name in ("_shard", "_epoch")], 1)
        edges = (np.flatnonzero((turns[1:] != turns[:-1]).any(1)) + 1).tolist()
        for a, b in zip([0, *edges], [*edges, len(y)]):
            shard, epoch = turns[a].tolist()
            if (shard, epoch) != turn:
                if run is not None:
                    run.end()
                if run is None or shard != run.shard:
                    if run is not None:
                        yield run.result()
                    run = _ShardRun(shard, state, data, cfg)
                turn = (shard, epoch)
                run.begin(epoch)
            run.add(x[a:b], y[a:b])
    if run is not None:
        run.end()
        yield run.result()


def train_averaged(data: TrainingData, key: str, init: DenseNet, cfg: AveragedConfig,
                   on_epoch=None) -> tuple[DenseNet, list[tuple[int, float]]]:
    """Shard-averaged training from fresh Adam moments; see :func:`train_averaged_state`."""
    net, _, history = train_averaged_state(data, key, init, cfg, on_epoch=on_epoch)
    return net, history


def train_averaged_state(data: TrainingData, key: str, init: DenseNet, cfg: AveragedConfig,
                         on_epoch=None, moments: tuple[np.ndarray, np.ndarray, int] | None = None,
                         order: list[str] | None = None, first_epoch: int = 1):
    """Shard-local mini-batch Adam epochs, averaged across shards by row count.

    Rows go to shards by a seeded md5 of ``key``; each epoch
    orders every shard by the md5 of ``'<seed>:<epoch>:<key>'`` and streams it
    through one task in Arrow batches, so memory stays bounded by the batch
    size.  After each epoch, weights and Adam moments are averaged by shard row
    count on executors, so the Spark driver receives one model however many shards
    there are.  Results depend on the shard count and seed, not on the cluster size.  ``on_epoch(epoch,
    net, train_loss)`` runs after each epoch, e.g. for validation.  A run that
    starts from the ``moments`` and network of epoch ``first_epoch - 1`` goes on as
    if it had never stopped.
    """
    from kiln.functions.hashing import md5_prefix_int, seeded_text

    df, spec = _packed(data)
    spark = df.sparkSession
    ship_package(spark)
    shards = cfg.shards if cfg.shard_rows is None else max(cfg.shards, -(-data.df.count() // cfg.shard_rows))
    shard = F.pmod(md5_prefix_int(seeded_text(cfg.seed, F.lit("shard"), key)), F.lit(shards)).cast("int")
    extra = [c for c in (order or []) if c not in (key, data.input_col, data.target_col)]
    base = df.select(key, *extra, data.input_col, data.target_col).withColumn("_shard", shard)
    # Each shard has a task of its own.
    base = base.repartitionById(shards, "_shard").persist(StorageLevel.MEMORY_AND_DISK)
    net = init
    if moments is None:
        m, v, t = np.zeros(init.n_weights), np.zeros(init.n_weights), 0
    else:
        m, v, t = moments
    history = []
    epoch = first_epoch
    while epoch <= cfg.epochs:
        last = min(epoch + max(cfg.local_epochs, 1), cfg.epochs + 1) - 1
        shared = spark.sparkContext.broadcast({"net": net, "m": m, "v": v, "t": t})
        # Each row comes once for every epoch until the next average; sorting spills to disk if need be.
        epoch_rows = base.withColumn("_epoch", F.explode(F.sequence(F.lit(epoch), F.lit(last))))
        places = order or []
        if cfg.shuffle:
            # A column of its own, as an expression in a sort is computed again for every comparison.
            epoch_rows, places = epoch_rows.withColumn("_place", F.md5(seeded_text(cfg.seed, "_epoch", key))), ["_place"]
        epoch_rows = epoch_rows.sortWithinPartitions("_shard", "_epoch", *places, key).drop(key, "_place", *extra)

        def run(batches, shared=shared):
            yield from _shard_epochs(batches, shared.value, spec, cfg)

        vec = _added_up(epoch_rows.mapInArrow(run, PIECES_SCHEMA))
        shared.unpersist()
        if vec is None:
            raise ValueError("no training rows")
        n_rows, loss_sum, steps = vec[:3]
        mean_t, *vectors = np.split(vec[3:] / n_rows, 1 + np.arange(3) * init.n_weights)
        weights, m, v = vectors
        net, t = init.with_flat(weights), int(round(float(mean_t[0])))
        train_loss = float(loss_sum / max(steps, 1.0))
        history.append((last, train_loss))
        if on_epoch is not None:
            on_epoch(last, net, train_loss)
        epoch = last + 1
    base.unpersist()
    return net, (m, v, t), history
