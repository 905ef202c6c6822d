"""Layer arithmetic: golden values, shapes, and gradients against finite differences."""

import numpy as np
import pytest

from pixelframe.operators import network as nw
from pixelframe.operators import training
from pixelframe.operators.layers import Network, preset_network


def small_net(seed=0, dtype=np.float64):
    layers = [nw.Layer("conv2d", units=3, kernel=(2, 2), activation="relu"),
              nw.Layer("max_pool2d", kernel=(2, 2)),
              nw.Layer("gaussian_dropout", rate=0.3),
              nw.Layer("conv2d", units=2, kernel=(2, 2), activation="relu"),
              nw.Layer("flatten"),
              nw.Layer("dense", units=5, activation="relu"),
              nw.Layer("dense", units=4, activation="softmax")]
    net = Network(layers, (5, 6, 2))
    nw.glorot_init(net.layers, seed)
    rng = np.random.default_rng(seed)
    for layer in net.layers:
        if layer.trainable:
            layer.bias = rng.normal(0, 0.1, size=layer.bias.shape)
    nw.set_params(net.layers, nw.get_params(net.layers).astype(dtype))
    return net


def test_conv_and_pool_golden_values():
    net = Network([nw.Layer("conv2d", units=1, kernel=(2, 2),
                            weights=np.array([1, 2, 3, 4], np.float32),
                            bias=np.zeros(1, np.float32)),
                   nw.Layer("max_pool2d", kernel=(2, 2))], (2, 2, 1))
    x = np.array([[1, 2], [3, 4]], np.float32).reshape(1, 2, 2, 1)
    conv = nw.forward(net.layers, x, upto=0)
    assert conv.reshape(2, 2).tolist() == [[30, 14], [11, 4]]
    assert nw.forward(net.layers, x).reshape(-1).tolist() == [30]


def test_pool_drops_odd_edge():
    net = Network([nw.Layer("max_pool2d", kernel=(2, 2))], (3, 5, 1))
    x = np.arange(15, dtype=np.float32).reshape(1, 3, 5, 1)
    out = nw.forward(net.layers, x)
    assert out.shape == (1, 1, 2, 1)
    assert out.reshape(-1).tolist() == [6, 8]


def test_softmax_of_equal_logits_and_loss():
    p = nw.softmax_rows(np.zeros((1, 9)))
    assert np.allclose(p, 1 / 9)
    assert abs(-np.log(p[0, 3]) - 2.197225) < 1e-6


def test_dropout_noise_moments():
    rng = np.random.default_rng(1)
    noise = nw.dropout_noise(rng, (400_000,), 0.3)
    assert abs(noise.mean() - 1) < 0.01
    assert abs(noise.std() - 0.654654) < 0.01


def test_dropout_is_identity_outside_training():
    net = Network([nw.Layer("gaussian_dropout", rate=0.3)], (2, 2, 1))
    x = np.arange(4, dtype=np.float32).reshape(1, 2, 2, 1)
    assert np.array_equal(nw.forward(net.layers, x), x)


def test_preset_network_size():
    net = preset_network((64, 64, 3), 9)
    assert net.parameters == 4_372_381
    flat = [l for l in net.layers if l.kind == "flatten"][0]
    assert flat.out_shape == (1024,)


def test_preset_rejects_too_small_input():
    with pytest.raises(ValueError):
        preset_network((32, 32, 3), 9)


def test_gradients_match_finite_differences():
    net = small_net()
    rng = np.random.default_rng(3)
    x = rng.normal(size=(4, 5, 6, 2))
    labels = np.array([0, 3, 1, 2])
    params = nw.get_params(net.layers).astype(np.float64)

    def loss_at(vec, seed=11):
        nw.set_params(net.layers, vec)
        loss, _, _ = nw.loss_and_gradients(net.layers, x, labels, 4, np.random.default_rng(seed))
        return loss / len(labels)

    nw.set_params(net.layers, params)
    _, _, grad = nw.loss_and_gradients(net.layers, x, labels, 4, np.random.default_rng(11))
    eps = 1e-6
    picks = np.random.default_rng(5).choice(len(params), size=40, replace=False)
    for i in picks:
        up, down = params.copy(), params.copy()
        up[i] += eps
        down[i] -= eps
        numeric = (loss_at(up) - loss_at(down)) / (2 * eps)
        assert abs(numeric - grad[i]) < 1e-5 + 1e-4 * abs(numeric), (i, numeric, grad[i])


def test_param_vector_round_trip():
    net = small_net(dtype=np.float32)
    vec = nw.get_params(net.layers)
    assert len(vec) == net.parameters
    nw.set_params(net.layers, vec * 2)
    assert np.allclose(nw.get_params(net.layers), vec * 2)


def test_noise_drawn_beside_the_training_changes_nothing(monkeypatch):
    net = small_net(dtype=np.float32)
    rng = np.random.default_rng(2)
    batches = [(rng.normal(size=(n, 5, 6, 2)).astype(np.float32), rng.integers(0, 4, n)) for n in (7, 7, 3)]
    start = nw.get_params(net.layers)
    found = []
    for least in (0, 1 << 40):
        monkeypatch.setattr(training, "NOISE_AHEAD", least)
        found.append(training.local_steps(net, start, 0 * start, 0 * start, 0, batches,
                                          training.TrainConfig(), np.random.default_rng(9)))
    drawn = np.random.default_rng(9)
    p, m, v = start.astype(np.float64), 0.0, 0.0
    for step, (x, labels) in enumerate(batches, start=1):
        nw.set_params(net.layers, p.astype(np.float32))
        grad = nw.loss_and_gradients(net.layers, x, labels, 4, drawn)[2]
        p, m, v = training.adam_step(p, m, v, step, grad.astype(np.float64), training.TrainConfig())
    for change, *_ in found:
        assert np.array_equal(change, p - start)


def test_noise_drawn_at_once_is_what_each_mini_batch_would_draw():
    net = small_net(dtype=np.float32)
    rng = np.random.default_rng(3)
    noisy = [layer for layer in net.layers if layer.kind == "gaussian_dropout"]
    for found in nw.training_noise(net.layers, 7, np.random.default_rng(3), batches=3):
        assert len(found) == len(noisy) > 0
        for layer, noise in zip(noisy, found):
            expected = nw.dropout_noise(rng, (7, *layer.in_shape), layer.rate)
            assert np.array_equal(nw.examples_last(expected), noise)


def test_a_pass_used_again_gives_what_a_new_one_does():
    net = small_net(dtype=np.float32)
    rng = np.random.default_rng(8)
    kept = nw.TrainingPass(net.layers, 6)
    kept.params[:] = nw.get_params(net.layers)
    for _ in range(3):
        x, labels = rng.normal(size=(6, 5, 6, 2)).astype(np.float32), rng.integers(0, 4, 6)
        gradient = kept.backward(kept.forward(x, None), labels)
        assert np.array_equal(gradient, nw.loss_and_gradients(net.layers, x, labels, 4, None)[2])


def test_first_of_equal_maxima_takes_the_gradient():
    net = Network([nw.Layer("conv2d", units=1, kernel=(1, 1), weights=np.ones(1, np.float32),
                            bias=np.zeros(1, np.float32)),
                   nw.Layer("max_pool2d", kernel=(2, 2)), nw.Layer("flatten"),
                   nw.Layer("dense", units=2, activation="softmax", bias=np.zeros(2, np.float32),
                            weights=np.array([1, -1], np.float32))], (2, 2, 1))
    x = np.full((1, 2, 2, 1), 0.5, np.float32)
    _, _, gradient = nw.loss_and_gradients(net.layers, x, np.array([1]), 2, None)
    p = 1 / (1 + np.exp(-1.0))
    assert np.allclose(gradient[:2], [2 * p * 0.5, 2 * p])
