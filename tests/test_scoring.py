"""Stored-network scoring: layer-by-layer agreement and an independent loop implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelframe.plans import scoring


def _direct_scores(net, x):
    """Plain nested-loop forward pass of model 11's layer list, in float64."""
    conv, pool, drop, flat, dense = net.layers
    kh, kw = conv.kernel
    f = conv.units
    w = conv.weights.astype(np.float64)
    xp = np.zeros((9, 9))
    xp[:8, :8] = x.reshape(8, 8)
    out = np.zeros((8, 8, f))
    for r in range(8):
        for c in range(8):
            for k in range(f):
                s = conv.bias[k]
                for i in range(kh):
                    for j in range(kw):
                        s += xp[r + i, c + j] * w[(i * kw + j) * f + k]
                out[r, c, k] = max(s, 0.0)
    pooled = out.reshape(4, 2, 4, 2, f).max(axis=(1, 3))
    v = pooled.reshape(-1)
    logits = dense.bias + v @ dense.weights.astype(np.float64).reshape(64, dense.units)
    e = np.exp(logits - logits.max())
    return e / e.sum()


def test_apply_layers_matches_direct_loop(spark, data_dir):
    net = scoring.stored_network(spark, data_dir, scoring.PIXEL_MODEL)
    from pixelframe.plans import ingest
    ex = ingest.grid_examples(spark, data_dir).limit(20).collect()
    scored = scoring.apply_layers(spark, data_dir)
    # Same rows in the same order: compare by features through a join on the example.
    for row in ex[:5]:
        x = np.array(row["features"], np.float64) / 250.0
        expect = _direct_scores(net, x)
        got = scored.where(F.col("source") == row["source"]).collect()
        assert any(np.allclose(g["scores"], expect, atol=1e-5) for g in got)


def test_layer_by_layer_equals_whole_stack(spark, data_dir):
    whole = scoring.apply_layers(spark, data_dir).collect()
    stepped = scoring.apply_layers_softmax(spark, data_dir).collect()
    assert len(whole) == len(stepped)
    for a, b in zip(whole, stepped):
        assert np.allclose(a["scores"], b["scores"], atol=1e-6)
        assert abs(sum(a["scores"]) - 1) < 1e-5


def test_relu_pool_flatten_shapes(spark, data_dir):
    r = scoring.apply_layers_relu(spark, data_dir).first()
    assert len(r["activated"]) == 256 and min(r["activated"]) >= 0
    p = scoring.apply_layers_maxpool(spark, data_dir).first()
    assert len(p["pooled"]) == 4 and len(p["pooled"][0]) == 4 and len(p["pooled"][0][0]) == 4
    f = scoring.apply_layers_flatten(spark, data_dir).first()
    assert f["flat"] == [v for row in p["pooled"] for cell in row for v in cell]


def test_gaussian_dropout_noise_law(spark, data_dir):
    rows = scoring.apply_layers_gaussian_dropout(spark, data_dir).collect()
    ratios = []
    for r in rows:
        for a, b in zip(r["pooled"], r["dropped"]):
            if a > 0:
                ratios.append(b / a)
            else:
                assert b == 0
    ratios = np.array(ratios)
    assert len(ratios) >= 5000
    assert abs(ratios.mean() - 1) < 0.03
    assert abs(ratios.std() - 0.654654) < 0.03


def test_metrics_are_consistent(spark, data_dir):
    per_class = scoring.precision_by_class(spark, data_dir).collect()
    assert len(per_class) == 9
    total = sum(r["support"] for r in per_class)
    correct = sum(r["correct"] for r in per_class)
    conf = scoring.confusion_counts(spark, data_dir).collect()
    assert sum(r["rows"] for r in conf) == total
    acc = scoring.accuracy_by_source(spark, data_dir).agg(F.sum("examples"), F.sum("correct")).first()
    assert tuple(acc) == (total, correct)
    for r in per_class:
        if r["predicted"] == 0:
            assert r["precision"] is None


def test_cross_entropy_matches_scores(spark, data_dir):
    loss = scoring.cross_entropy_loss(spark, data_dir).first()
    scored = scoring._grid_test_scored(spark, data_dir).collect()
    manual = np.mean([-np.log(max(r["scores"][r["label"]], 1e-7)) for r in scored])
    assert loss["examples"] == len(scored)
    assert loss["loss"] == pytest.approx(manual, rel=1e-6)


def test_predict_and_evaluate_agree(spark, data_dir):
    scored = scoring.predict_scores(spark, data_dir).where("split = 'test'")
    ev = scoring.evaluate_model(spark, data_dir).first()
    assert ev["examples"] == scored.count()
    assert ev["correct"] == scored.where("prediction_index = label").count()


def test_preview_rows(spark, data_dir):
    rows = scoring.preview_predictions(spark, data_dir).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(100))
    keys = [r["example_key"] for r in rows]
    assert keys == sorted(keys)


def test_photo_scores_and_batch_accuracy(spark, data_dir):
    from pixelframe.plans import ingest
    scores = scoring.score_photos(spark, data_dir)
    assert scores.count() == ingest.photo_ingest(spark, data_dir).count()
    r = scores.first()
    assert len(r["scores"]) == 9 and abs(sum(r["scores"]) - 1) < 1e-5
    assert r["prediction_index"] == int(np.argmax(r["scores"]))
    ev = scoring.evaluate_photo_model(spark, data_dir).collect()
    assert all(0 <= e["accuracy"] <= 1 for e in ev)
