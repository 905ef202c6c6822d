"""Layer arithmetic of the convolutional classifier, for one Arrow batch of examples.

These NumPy kernels run inside Spark tasks (``mapInArrow`` for scoring, grouped Arrow
functions for training); Spark decides where each batch of rows goes. Tensors are
channels-last ``(n, h, w, c)`` float32.

Layer meanings:

* ``conv2d``: stride-1 cross-correlation plus bias, zero-padded to keep the size, the extra
  row and column going below and to the right (a 2x2 kernel pads one of each). Weight index
  ``((i*kw + j)*in + c)*units + f``.
* ``max_pool2d``: maximum of non-overlapping windows; an odd edge is dropped.
* ``gaussian_dropout``: in training, multiplies by noise of mean 1 and variance
  ``rate / (1 - rate)``; otherwise the identity.
* ``flatten``: row-major over (h, w, c).
* ``dense``: ``xW + b`` with weight index ``i*units + o``.
* activations ``relu`` (max(x, 0)) and ``softmax`` (exp(x - max), normalised).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np

KINDS = ("conv2d", "max_pool2d", "gaussian_dropout", "flatten", "dense")


@dataclass
class Layer:
    kind: str
    units: int | None = None
    kernel: tuple[int, int] | None = None
    activation: str | None = None
    rate: float | None = None
    weights: np.ndarray | None = None
    bias: np.ndarray | None = None
    input_shape: tuple[int, ...] | None = None
    in_shape: tuple[int, ...] = field(default=(), repr=False)
    out_shape: tuple[int, ...] = field(default=(), repr=False)

    @property
    def trainable(self) -> bool:
        return self.kind in ("conv2d", "dense")


def _pads(k: int) -> tuple[int, int]:
    before = (k - 1) // 2
    return before, k - 1 - before


def infer_shapes(layers: list[Layer], input_shape: tuple[int, ...]) -> list[Layer]:
    """Fill in each layer's input and output shape, checking that every layer fits."""
    shape = tuple(int(v) for v in input_shape)
    for layer in layers:
        layer.in_shape = shape
        if layer.kind == "conv2d":
            if len(shape) != 3:
                raise ValueError("conv2d needs an (h, w, c) input")
            shape = (shape[0], shape[1], int(layer.units))
        elif layer.kind == "max_pool2d":
            ph, pw = layer.kernel
            if len(shape) != 3 or shape[0] < ph or shape[1] < pw:
                raise ValueError(f"input {shape} is too small for a {ph}x{pw} pooling")
            shape = (shape[0] // ph, shape[1] // pw, shape[2])
        elif layer.kind == "flatten":
            shape = (int(np.prod(shape)),)
        elif layer.kind == "dense":
            if len(shape) != 1:
                raise ValueError("dense needs a flat input; add a flatten layer")
            shape = (int(layer.units),)
        elif layer.kind != "gaussian_dropout":
            raise ValueError(f"unknown layer kind {layer.kind!r}")
        layer.out_shape = shape
    return layers


def parameter_shapes(layer: Layer) -> tuple[tuple[int, ...], tuple[int, ...]] | None:
    if layer.kind == "conv2d":
        kh, kw = layer.kernel
        return (kh * kw * layer.in_shape[2], int(layer.units)), (int(layer.units),)
    if layer.kind == "dense":
        return (layer.in_shape[0], int(layer.units)), (int(layer.units),)
    return None


def count_parameters(layers: list[Layer]) -> int:
    total = 0
    for layer in layers:
        shapes = parameter_shapes(layer)
        if shapes:
            total += int(np.prod(shapes[0])) + int(np.prod(shapes[1]))
    return total


def glorot_init(layers: list[Layer], seed: int) -> list[Layer]:
    """Seeded Glorot-uniform weights and zero biases for every trainable layer."""
    rng = np.random.default_rng(seed)
    for layer in layers:
        shapes = parameter_shapes(layer)
        if not shapes:
            continue
        if layer.kind == "conv2d":
            kh, kw = layer.kernel
            fan_in, fan_out = kh * kw * layer.in_shape[2], kh * kw * int(layer.units)
        else:
            fan_in, fan_out = shapes[0]
        limit = math.sqrt(6.0 / (fan_in + fan_out))
        layer.weights = rng.uniform(-limit, limit, size=int(np.prod(shapes[0]))).astype(np.float32)
        layer.bias = np.zeros(int(np.prod(shapes[1])), dtype=np.float32)
    return layers


def get_params(layers: list[Layer]) -> np.ndarray:
    """All weights and biases, layer by layer, as one float32 vector."""
    parts = []
    for layer in layers:
        if layer.trainable:
            parts += [np.asarray(layer.weights, np.float32).ravel(),
                      np.asarray(layer.bias, np.float32).ravel()]
    return np.concatenate(parts) if parts else np.zeros(0, np.float32)


def set_params(layers: list[Layer], vector: np.ndarray) -> list[Layer]:
    """Load a parameter vector; float64 vectors stay float64, others become float32."""
    dtype = np.float64 if vector.dtype == np.float64 else np.float32
    pos = 0
    for layer in layers:
        if layer.trainable:
            w_shape, b_shape = parameter_shapes(layer)
            nw, nb = math.prod(w_shape), math.prod(b_shape)
            layer.weights = np.asarray(vector[pos:pos + nw], dtype)
            layer.bias = np.asarray(vector[pos + nw:pos + nw + nb], dtype)
            pos += nw + nb
    return layers


# Forward and backward kernels ------------------------------------------------------------------

def _patches(x: np.ndarray, kh: int, kw: int) -> np.ndarray:
    """(n, h, w, kh*kw*c) patch matrix of a 'same'-padded input, index (i*kw + j)*c + ch."""
    n, h, w, c = x.shape
    (t, b), (left, r) = _pads(kh), _pads(kw)
    xp = np.pad(x, ((0, 0), (t, b), (left, r), (0, 0)))
    cols = [xp[:, i:i + h, j:j + w, :] for i in range(kh) for j in range(kw)]
    return np.concatenate(cols, axis=3)


def _window_places(x: np.ndarray, ph: int, pw: int) -> list[np.ndarray]:
    """Views of ``x``, one for each place in a pooling window, row by row; an odd edge is left out."""
    h, w = x.shape[1] // ph * ph, x.shape[2] // pw * pw
    return [x[:, i:h:ph, j:w:pw, :] for i in range(ph) for j in range(pw)]


def softmax_rows(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def dropout_noise(rng: np.random.Generator, shape, rate: float) -> np.ndarray:
    std = math.sqrt(rate / (1.0 - rate))
    return rng.normal(1.0, std, size=shape).astype(np.float32)


def forward(layers: list[Layer], x: np.ndarray, training: bool = False,
            rng: np.random.Generator | None = None, upto: int | None = None,
            keep_cache: bool = False):
    """Run layers ``0..upto`` (all by default) over a batch; return output (and caches).

    When ``upto`` names a layer with an activation, the activation is included unless the
    caller asks for the pre-activation through ``pre_activation``.
    """
    caches = []
    last = len(layers) - 1 if upto is None else upto
    dtype = np.float64 if x.dtype == np.float64 else np.float32
    out = x.astype(dtype, copy=False)
    for idx in range(last + 1):
        layer = layers[idx]
        cache = {"in": out}
        if layer.kind == "conv2d":
            kh, kw = layer.kernel
            p = _patches(out, kh, kw)
            wm = layer.weights.reshape(kh * kw * out.shape[3], int(layer.units))
            out = p @ wm + layer.bias
            cache["patches"] = p if keep_cache else None
        elif layer.kind == "max_pool2d":
            first, *others = _window_places(out, *layer.kernel)
            out = first.copy()
            for place in others:
                np.maximum(out, place, out=out)
        elif layer.kind == "gaussian_dropout":
            if training and layer.rate:
                noise = dropout_noise(rng, out.shape, float(layer.rate)).astype(dtype)
                out = out * noise
                cache["noise"] = noise
        elif layer.kind == "flatten":
            out = out.reshape(out.shape[0], -1)
        elif layer.kind == "dense":
            out = out @ layer.weights.reshape(-1, int(layer.units)) + layer.bias
        cache["pre"] = out
        if layer.activation == "relu":
            out = np.maximum(out, 0)
        elif layer.activation == "softmax":
            out = softmax_rows(out)
        caches.append(cache)
    out = out.astype(dtype, copy=False)
    return (out, caches) if keep_cache else out


def pre_activation(layers: list[Layer], x: np.ndarray, upto: int) -> np.ndarray:
    """Output of layer ``upto`` before its activation."""
    _, caches = forward(layers, x, upto=upto, keep_cache=True)
    return caches[upto]["pre"]


# Training passes --------------------------------------------------------------------------------
#
# Inside a training step the examples come last, (c, h, w, n): layers have few channels, and so every
# operation runs along the examples of the mini-batch. A step's arrays are kept for the next one, and
# inputs end with a row of ones, so that one product holds weights and bias.

def examples_last(x: np.ndarray) -> np.ndarray:
    """A view of (n, h, w, c) as (c, h, w, n), of (n, k) as (k, n), and the other way round."""
    return x.transpose(3, 1, 2, 0) if x.ndim == 4 else x.T


def _with_ones(rows: int, shape: tuple[int, ...], dtype) -> np.ndarray:
    """Room for ``rows`` rows of a shape and one row of ones below them."""
    room = np.empty((rows + 1, *shape), dtype)
    room[-1] = 1
    return room


def _take_where_negative(values: np.ndarray, signs: np.ndarray, out: np.ndarray) -> np.ndarray:
    """``values`` where ``signs`` are negative, else 0; ``signs`` are used up.

    By their bits, since a product with truth values would turn these into numbers first.
    """
    whole = f"i{signs.itemsize}"
    mask = signs.view(whole)
    np.right_shift(mask, 8 * signs.itemsize - 1, out=mask)
    np.bitwise_and(values.view(whole), mask, out=out.view(whole))
    return out


class _Pool:
    """Maximum over the places (j, i) in front of (j, i, ...) values; of equal ones, the first row's first."""

    def __init__(self, shape: tuple[int, ...], dtype):
        self.axes = [([np.empty(shape[at + 1:], dtype) for _ in range(shape[at] - 1)],
                      np.empty(shape[at + 1:], dtype), np.empty(shape[at:], dtype)) for at in range(2)]

    def forward(self, x):
        for leads, best, _ in self.axes:
            first = x[0]
            for place, lead in zip(x[1:], leads):
                # Negative where the place is greater.
                np.subtract(first, place, out=lead)
                first = np.maximum(first, place, out=best)
            x = first
        return x

    def backward(self, g):
        for leads, _, spread in reversed(self.axes):
            for place, lead in zip(spread[:0:-1], reversed(leads)):
                g = np.subtract(g, _take_where_negative(g, lead, place), out=spread[0])
            g = spread if leads else g[None]
        return g


class _ConvStep:
    """A convolution and the pooling that may follow it.

    What a pooled value depends on lies in one window. One product gives every filter at every place
    of the pooling, from a matrix that holds the kernel once for each place.
    """

    def __init__(self, layer: Layer, pool: tuple[int, int], count: int, dtype):
        (h, w, c), (kh, kw), (ph, pw) = layer.in_shape, layer.kernel, pool
        (top, below), (left, right) = _pads(kh), _pads(kw)
        self.inner = np.s_[:, top:top + h, left:left + w]
        self.padded = np.zeros((c, h + top + below, w + left + right, count), dtype)
        self.window = (kh + ph - 1, kw + pw - 1, c, h // ph, w // pw, count)
        self.strides = (ph, pw)
        self.patches = _with_ones(math.prod(self.window[:3]), self.window[3:], dtype)
        self.flat = self.patches.reshape(len(self.patches), -1)
        self.room, self.seen = self.patches[:-1].reshape(self.window), self._windows(self.padded)
        units = int(layer.units)
        self.out_shape = (pw, ph, units, *self.window[3:])
        self.spread = np.zeros((pw * ph * units, len(self.patches)), dtype)
        # Where each weight and bias stands in the matrix, for each place.
        rows = np.arange(len(self.spread)).reshape(pw, ph, 1, units)
        inputs = np.arange(len(self.patches) - 1).reshape(self.window[:3])
        columns = np.array([[[*inputs[i:i + kh, j:j + kw].ravel(), len(self.patches) - 1]
                             for i in range(ph)] for j in range(pw)])
        self.where = (rows * len(self.patches) + columns[..., None]).reshape(pw * ph, -1, units)
        self.pool = _Pool(self.out_shape, dtype)
        self.product = np.empty((len(self.spread), self.flat.shape[1]), dtype)
        self.dpatches = self.dpadded = None

    def _windows(self, padded):
        """A view (row, column, c, y, x, n) of a padded image."""
        of_c, of_y, of_x, of_n = padded.strides
        return np.lib.stride_tricks.as_strided(padded, self.window, (
            of_y, of_x, of_c, self.strides[0] * of_y, self.strides[1] * of_x, of_n))

    def forward(self, x, noise):
        self.padded[self.inner] = x
        self.room[...] = self.seen
        self.spread.reshape(-1)[self.where] = self.weights
        np.matmul(self.spread, self.flat, out=self.product)
        return self.pool.forward(self.product.reshape(self.out_shape))

    def backward(self, g, lowest):
        g = self.pool.backward(g).reshape(len(self.spread), -1)
        np.add.reduce((g @ self.flat.T).reshape(-1)[self.where], out=self.gradient)
        if lowest:
            return None
        if self.dpatches is None:
            self.dpatches, self.dpadded = np.empty_like(self.flat[:-1]), np.empty_like(self.padded)
        np.matmul(self.spread[:, :-1].T, g, out=self.dpatches)
        self.dpadded.fill(0)
        windows, dpatches = self._windows(self.dpadded), self.dpatches.reshape(self.window)
        for at in np.ndindex(self.window[:2]):
            windows[at] += dpatches[at]
        return self.dpadded[self.inner]


class _PoolStep:
    """Pooling that follows no convolution."""

    def __init__(self, layer: Layer, count: int, dtype):
        (h, w, c), (ph, pw) = layer.in_shape, layer.kernel
        self.shape, self.cut = (c, h, w, count), np.s_[:, :h // ph * ph, :w // pw * pw]
        self.split = (c, h // ph, ph, w // pw, pw, count)
        self.pool = _Pool((pw, ph, c, h // ph, w // pw, count), dtype)

    def forward(self, x, noise):
        return self.pool.forward(x[self.cut].reshape(self.split).transpose(4, 2, 0, 1, 3, 5))

    def backward(self, g, lowest):
        dx = np.zeros(self.shape, g.dtype)
        dx[self.cut] = self.pool.backward(g).transpose(2, 3, 1, 4, 0, 5).reshape(dx[self.cut].shape)
        return dx


class _DenseStep:
    def __init__(self, layer: Layer, count: int, dtype):
        self.seen = _with_ones(layer.in_shape[0], (count,), dtype)

    def forward(self, x, noise):
        self.shape = x.shape
        self.seen[:-1].reshape(x.shape)[...] = x
        return self.weights.T @ self.seen

    def backward(self, g, lowest):
        np.matmul(self.seen, g.T, out=self.gradient)
        return None if lowest else (self.weights[:-1] @ g).reshape(self.shape)


class _FlattenStep:
    """Row-major over (h, w, c), as a view that the next layer copies."""

    def forward(self, x, noise):
        self.turned = x.ndim == 4
        return x.transpose(1, 2, 0, 3) if self.turned else x

    def backward(self, g, lowest):
        return g.transpose(2, 0, 1, 3) if self.turned else g


class _ReluStep:
    out = None

    def forward(self, x, noise):
        if self.out is None:
            # An array of zeros is quicker than the number.
            self.out, self.zeros = np.empty_like(x), np.zeros_like(x)
        return np.maximum(x, self.zeros, out=self.out)

    def backward(self, g, lowest):
        return _take_where_negative(g, np.subtract(self.zeros, self.out, out=self.out), g)


class _NoiseStep:
    out = None

    def forward(self, x, noise):
        self.noise = next(noise, None)
        if self.noise is None:
            return x
        if self.out is None:
            self.out = np.empty_like(x)
        return np.multiply(x, self.noise, out=self.out)

    def backward(self, g, lowest):
        # Into an array of its own, since a flattened layer's gradient has its values in another order.
        return g if self.noise is None else np.multiply(g, self.noise, out=self.out)


class TrainingPass:
    """Forward and backward pass over mini-batches of ``count`` examples.

    ``params`` holds all weights and biases, as ``get_params`` orders them, and ``gradient`` theirs
    after ``backward``. The last layer must end in softmax with cross-entropy, whose gradient at the
    pre-activation is ``p - y``.
    """

    def __init__(self, layers: list[Layer], count: int, dtype=np.float32):
        size = count_parameters(layers)
        self.params, self.gradient = np.empty(size, dtype), np.empty(size, dtype)
        self.count, self.steps, self.examples = count, [], np.arange(count)
        pos, pooled, last = 0, False, len(layers) - 1
        for idx, layer in enumerate(layers):
            if layer.activation == "softmax" and idx != last:
                raise ValueError("softmax is supported only on the last layer")
            rectified = layer.activation == "relu"
            if layer.kind == "conv2d":
                after = layers[idx + 1] if idx < last else None
                pooled = after is not None and after.kind == "max_pool2d"
                step = _ConvStep(layer, tuple(after.kernel) if pooled else (1, 1), count, dtype)
                # The order of pooling and rectifying makes no difference.
            elif layer.kind == "max_pool2d":
                step, pooled = None if pooled else _PoolStep(layer, count, dtype), False
            elif layer.kind == "gaussian_dropout":
                step = _NoiseStep() if layer.rate else None
            else:
                step = _FlattenStep() if layer.kind == "flatten" else _DenseStep(layer, count, dtype)
            if layer.trainable:
                rows, units = parameter_shapes(layer)[0]
                own = slice(pos, pos + (rows + 1) * units)
                step.weights, step.gradient = (x[own].reshape(rows + 1, units) for x in (
                    self.params, self.gradient))
                pos = own.stop
            self.steps += [x for x in (step, _ReluStep() if rectified else None) if x]
        self.softmax = layers[last].activation == "softmax"
        self.lowest = next(i for i, x in enumerate(self.steps) if isinstance(x, (_ConvStep, _DenseStep)))

    def forward(self, x: np.ndarray, noise: list[np.ndarray] | None) -> np.ndarray:
        """Class scores (classes, n) of a mini-batch (n, ...)."""
        out, noise = examples_last(x), iter(noise or ())
        for step in self.steps:
            out = step.forward(out, noise)
        if self.softmax:
            out -= np.maximum.reduce(out)
            np.exp(out, out=out)
            out /= np.add.reduce(out)
        return out

    def backward(self, scores: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The gradient of the mean loss by all parameters; the next step overwrites it."""
        g = scores.copy()
        g[labels, self.examples] -= 1
        g /= self.count
        for idx in range(len(self.steps) - 1, self.lowest - 1, -1):
            g = self.steps[idx].backward(g, idx == self.lowest)
        return self.gradient


def training_noise(layers: list[Layer], count: int, rng: np.random.Generator,
                   batches: int = 1) -> list[list[np.ndarray]]:
    """The dropout noise of mini-batches of ``count`` examples: for each, an array for each layer that has any."""
    noisy = [layer for layer in layers if layer.kind == "gaussian_dropout" and layer.rate]
    ends = np.cumsum([count * math.prod(layer.in_shape) for layer in noisy], dtype=int).tolist()
    if not noisy:
        return [[] for _ in range(batches)]
    # Drawn at once, since many small draws beside the training would keep interrupting it.
    drawn, found = rng.standard_normal((batches, ends[-1])), []
    for layer, start, end in zip(noisy, [0, *ends], ends):
        own = drawn[:, start:end]
        own *= math.sqrt(layer.rate / (1.0 - layer.rate))
        own += 1.0
        own = own.astype(np.float32).reshape(batches, count, *layer.in_shape)
        found.append(np.ascontiguousarray(own.transpose(0, *((4, 2, 3, 1) if own.ndim == 5 else (2, 1)))))
    return [list(one) for one in zip(*found)]


def loss_and_correct(scores: np.ndarray, labels: np.ndarray, floor: float = 1e-7) -> tuple[float, int]:
    """Summed cross-entropy and number of right classes of scores (classes, n)."""
    own = scores[labels, np.arange(len(labels))]
    return float(-np.log(np.maximum(own, floor)).sum()), int((scores.argmax(axis=0) == labels).sum())


def loss_and_gradients(layers: list[Layer], x: np.ndarray, labels: np.ndarray, num_classes: int,
                       rng: np.random.Generator | None, floor: float = 1e-7):
    """Summed cross-entropy, correct count and parameter gradient vector for one mini-batch.

    ``rng`` draws the dropout noise; without it there is none.
    """
    params = np.concatenate([part for layer in layers if layer.trainable
                             for part in (np.ravel(layer.weights), np.ravel(layer.bias))])
    step = TrainingPass(layers, len(x), np.result_type(params, x))
    step.params[:] = params
    scores = step.forward(x, training_noise(layers, len(x), rng)[0] if rng else None)
    return *loss_and_correct(scores, labels, floor), step.backward(scores, labels)
