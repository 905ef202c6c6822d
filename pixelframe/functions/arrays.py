"""Column functions over feature arrays: rescaling, one-hot, argmax, reshape and densify.

All are built-in Spark expressions (higher-order array functions), so they run in the JVM
next to the scan, with no Python and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rescale(col: Column | str, o_min: float, o_max: float,
            n_min: float = 0.0, n_max: float = 1.0) -> Column:
    """Map a declared range [o_min, o_max] linearly onto [n_min, n_max]; no fit, no clipping."""
    if o_max == o_min:
        raise ValueError("rescale needs o_min != o_max")
    span_new = float(n_max) - float(n_min)
    span_old = float(o_max) - float(o_min)
    return F.transform(
        _col(col),
        lambda x: (x.cast("double") - F.lit(float(o_min))) * F.lit(span_new) / F.lit(span_old)
        + F.lit(float(n_min)))


def divide_values(col: Column | str, divisor: float) -> Column:
    """Each element divided by ``divisor``, as doubles (e.g. bytes / 255, pixels / 250)."""
    return F.transform(_col(col), lambda x: x.cast("double") / F.lit(float(divisor)))


def one_hot(label: Column | str, num_classes: int) -> Column:
    """Fixed-width one-hot vector of doubles; a label outside 0..num_classes-1 is an error."""
    lab = _col(label)
    checked = F.when(lab.isNull() | (lab < 0) | (lab >= num_classes),
                     F.raise_error(F.concat(F.lit("label outside 0.."),
                                            F.lit(str(num_classes - 1)))).cast("int")
                     ).otherwise(lab)
    return F.transform(F.sequence(F.lit(0), F.lit(num_classes - 1)),
                       lambda i: (i == checked).cast("double"))


def argmax(scores: Column | str) -> Column:
    """0-based index of the largest score, the first on ties; NaN scores are an error."""
    s = _col(scores)
    has_nan = F.exists(s, lambda x: F.isnan(x))
    idx = (F.array_position(s, F.array_max(s)) - 1).cast("int")
    return F.when(has_nan, F.raise_error(F.lit("NaN in scores")).cast("int")).otherwise(idx)


def reshape(col: Column | str, shape: Sequence[int]) -> Column:
    """Read a flat row-major vector as a nested (h, w, c) tensor; a size mismatch is an error."""
    h, w, c = (int(v) for v in shape)
    v = _col(col)
    checked = F.when(F.size(v) != h * w * c,
                     F.raise_error(F.lit(f"vector size does not match shape {tuple(shape)}"))
                     ).otherwise(v)
    return F.transform(
        F.sequence(F.lit(0), F.lit(h - 1)),
        lambda r: F.transform(
            F.sequence(F.lit(0), F.lit(w - 1)),
            lambda cc: F.slice(checked, (r * w + cc) * c + 1, c)))


def flatten_tensor(col: Column | str) -> Column:
    """Row-major flatten of a nested (h, w, c) tensor."""
    return F.flatten(F.flatten(_col(col)))


def densify(col: Column | str, vector: bool = False) -> Column:
    """Dense double array of a feature column; MLlib vectors (sparse or dense) are expanded."""
    if vector:
        from pyspark.ml.functions import vector_to_array
        return vector_to_array(_col(col), "float64")
    return _col(col).cast("array<double>")


def to_vector(col: Column | str) -> Column:
    """A dense MLlib vector from a numeric array, for MLlib stages that need ``VectorUDT``."""
    from pyspark.ml.functions import array_to_vector
    return array_to_vector(_col(col).cast("array<double>"))


def count_nonzero(col: Column | str) -> Column:
    return F.size(F.filter(_col(col), lambda x: x != 0)).cast("int")


def softmax(col: Column | str) -> Column:
    """exp(x - max) normalised to sum 1, as doubles."""
    v = _col(col)
    m = F.array_max(v)
    e = F.transform(v, lambda x: F.exp(x.cast("double") - m))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)
