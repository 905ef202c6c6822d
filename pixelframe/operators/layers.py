"""Stored networks and scoring jobs.

A network is stored one row per layer (``model_layers``): kind, units, kernel, activation,
rate, flat weights and bias, and the input shape on layer 0. Scoring ships the network to
the executors once (it is a closure of a few arrays, bounded by the network, not the data)
and runs the layers over whole Arrow batches with NumPy in ``mapInArrow``: one pass, no
shuffle, and only the feature column plus the kept key columns cross into Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from . import network as nw

LAYER_SCHEMA = (
    "model_id bigint, layer int, kind string, units int, kernel array<int>, activation string, "
    "rate double, weights array<float>, bias array<float>, input_shape array<int>"
)
MINI_BATCH = 256


class Network:
    """A layer list with its input shape; weights may be absent (a layer spec only)."""

    def __init__(self, layers: list[nw.Layer], input_shape: Sequence[int], model_id: int | None = None,
                 name: str | None = None):
        self.layers = nw.infer_shapes(layers, tuple(input_shape))
        self.input_shape = tuple(int(v) for v in input_shape)
        self.model_id = model_id
        self.name = name

    @property
    def num_classes(self) -> int:
        return int(self.layers[-1].out_shape[0])

    @property
    def parameters(self) -> int:
        return nw.count_parameters(self.layers)

    def copy_spec(self, input_shape: Sequence[int] | None = None) -> "Network":
        """Same kinds, sizes, activations and rates, without weights."""
        fresh = [nw.Layer(kind=l.kind, units=l.units, kernel=l.kernel, activation=l.activation,
                          rate=l.rate) for l in self.layers]
        return Network(fresh, input_shape or self.input_shape)

    def to_rows(self, model_id: int, spark) -> DataFrame:
        """The network in the stored layout, one row per layer."""
        rows = []
        for i, l in enumerate(self.layers):
            rows.append((
                int(model_id), i, l.kind, None if l.units is None else int(l.units),
                None if l.kernel is None else [int(v) for v in l.kernel], l.activation,
                None if l.rate is None else float(l.rate),
                None if l.weights is None else [float(v) for v in l.weights],
                None if l.bias is None else [float(v) for v in l.bias],
                [int(v) for v in self.input_shape] if i == 0 else None))
        return spark.createDataFrame(rows, LAYER_SCHEMA)


def load_network(model_layers: DataFrame, model_id: int) -> Network:
    """Read one stored network; copies of a layer row count once."""
    rows = (model_layers.where(F.col("model_id") == model_id)
            .dropDuplicates(["model_id", "layer"]).orderBy("layer").collect())
    if not rows:
        raise ValueError(f"model {model_id} not found")
    layers = []
    for r in rows:
        layers.append(nw.Layer(
            kind=r["kind"], units=r["units"],
            kernel=tuple(r["kernel"]) if r["kernel"] is not None else None,
            activation=r["activation"], rate=r["rate"],
            weights=np.asarray(r["weights"], np.float32) if r["weights"] is not None else None,
            bias=np.asarray(r["bias"], np.float32) if r["bias"] is not None else None))
    shape = rows[0]["input_shape"]
    return Network(layers, shape, model_id=model_id, name=rows[0]["model_name"])


def preset_network(input_shape: Sequence[int] = (64, 64, 3), num_classes: int = 9,
                   rate: float = 0.3) -> Network:
    """The six-block convolutional network: conv-relu, pool and dropout with 32..1024
    filters, flatten, dense-relu 1000, 500 and 100 with dropout after each, softmax."""
    layers = []
    for filters in (32, 64, 128, 256, 512, 1024):
        layers += [nw.Layer("conv2d", units=filters, kernel=(2, 2), activation="relu"),
                   nw.Layer("max_pool2d", kernel=(2, 2)),
                   nw.Layer("gaussian_dropout", rate=rate)]
    layers.append(nw.Layer("flatten"))
    for units in (1000, 500, 100):
        layers += [nw.Layer("dense", units=units, activation="relu"),
                   nw.Layer("gaussian_dropout", rate=rate)]
    layers.append(nw.Layer("dense", units=num_classes, activation="softmax"))
    return Network(layers, input_shape)


def _list_array(values: np.ndarray) -> pa.ListArray:
    n, width = values.shape
    offsets = pa.array(np.arange(n + 1, dtype=np.int32) * width)
    return pa.ListArray.from_arrays(offsets, pa.array(values.reshape(-1), pa.float32()))


def features_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list<float|double> Arrow column as an (n, width) float32 matrix, checking sizes."""
    flat = column.flatten()
    offsets = np.asarray(column.offsets)
    if len(column) and not np.all(np.diff(offsets) == width):
        raise ValueError(f"every feature vector must have {width} values")
    return np.asarray(flat.to_numpy(zero_copy_only=False), dtype=np.float32).reshape(len(column), width)


def score_step(net: Network, features_col: str, output_col: str, upto: int | None,
               pre_activation: bool, scale: float, training: bool, seed: int, keep: list[str],
               argmax_col: str | None):
    """A step over Arrow batches that appends what the layers give for ``features_col``."""
    width = int(np.prod(net.input_shape))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        for b_index, batch in enumerate(batches):
            x_all = features_matrix(batch.column(features_col), width)
            outs = []
            rng = np.random.default_rng([seed, part, b_index]) if training else None
            for start in range(0, max(len(x_all), 1), MINI_BATCH):
                x = x_all[start:start + MINI_BATCH]
                if not len(x):
                    break
                if scale != 1.0:
                    x = (x.astype(np.float64) / scale).astype(np.float32)
                x = x.reshape((len(x),) + net.input_shape)
                if pre_activation:
                    y = nw.pre_activation(net.layers, x, upto)
                else:
                    y = nw.forward(net.layers, x, training=training, rng=rng, upto=upto)
                outs.append(y.reshape(len(x), -1).astype(np.float32))
            out_width = int(np.prod(net.layers[-1 if upto is None else upto].out_shape))
            y_all = np.concatenate(outs) if outs else np.zeros((0, out_width), np.float32)
            if argmax_col and np.isnan(y_all).any():
                raise ValueError("NaN in class scores")
            arrays = [batch.column(k) for k in keep] + [_list_array(y_all)]
            names = keep + [output_col]
            if argmax_col:
                arrays.append(pa.array(y_all.argmax(axis=1).astype(np.int32), pa.int32()))
                names.append(argmax_col)
            yield pa.RecordBatch.from_arrays(arrays, names=names)
    return run


def apply_layers(df: DataFrame, net: Network, features_col: str = "features",
                 output_col: str = "scores", keep: Sequence[str] | None = None,
                 upto: int | None = None, pre_activation: bool = False, scale: float = 1.0,
                 training: bool = False, seed: int = 0,
                 argmax_col: str | None = None) -> DataFrame:
    """Run the network's layers ``0..upto`` over a flat feature column, batch by batch.

    ``scale`` divides the features first (e.g. 250 or 255). ``pre_activation`` returns layer
    ``upto``'s output before its activation. ``argmax_col`` adds the first-maximum index.
    In ``training`` mode gaussian dropout draws noise seeded by (seed, partition, batch).
    """
    ship_package(df.sparkSession)
    keep = [c for c in (keep if keep is not None else df.columns) if c != features_col]
    fields = [df.schema[c] for c in keep] + [T.StructField(output_col, T.ArrayType(T.FloatType()))]
    if argmax_col:
        fields.append(T.StructField(argmax_col, T.IntegerType()))
    fn = score_step(net, features_col, output_col, upto, pre_activation, float(scale), training,
                   seed, list(keep), argmax_col)
    return df.select(*keep, features_col).mapInArrow(fn, T.StructType(fields))


def predict(df: DataFrame, net: Network, features_col: str = "features", scale: float = 1.0,
            keep: Sequence[str] | None = None) -> DataFrame:
    """Append class ``scores`` and the first-maximum ``prediction_index``."""
    return apply_layers(df, net, features_col, "scores", keep=keep, scale=scale,
                        argmax_col="prediction_index")
