"""Rows as the workers of a training stage keep them."""

import numpy as np
import pyarrow as pa

from pixelframe.operators.worker_stage import ShardRows


def test_mini_batches_are_kept_as_steps_take_them():
    """Whole, though Arrow batches cut them, and with the examples of each value side by side."""
    rng = np.random.default_rng(1)
    x = rng.integers(0, 250, size=(23, 12)).astype(np.float32)
    batch = np.repeat([0, 1, 2], [10, 10, 3])
    table = pa.table({"round": batch // 2, "shard": np.zeros(23, np.int32), "batch": batch,
                      "label": np.arange(23, dtype=np.int32), "features": pa.array(list(x), pa.list_(pa.float32()))})
    rows = ShardRows(iter(table.to_batches(max_chunksize=4)), (2, 3, 2), 250.0)
    assert rows.rounds == 2
    found = [block for rnd in range(2) for _, blocks in rows.of(rnd) for block in blocks]
    assert [len(labels) for _, labels in found] == [10, 10, 3]
    assert np.concatenate([labels for _, labels in found]).tolist() == list(range(23))
    expected = (x.astype(np.float64) / 250).astype(np.float32).reshape(23, 2, 3, 2)
    assert np.array_equal(np.concatenate([images for images, _ in found]), expected)
    assert all(images.strides[0] == images.itemsize for images, _ in found)
