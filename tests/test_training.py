"""Data-parallel training: equivalence with sequential Adam, resume, update counts, laws."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from pixelframe.operators import network as nw
from pixelframe.operators import sampling, training
from pixelframe.operators.layers import Network


def spec():
    return Network([nw.Layer("conv2d", units=4, kernel=(2, 2), activation="relu"),
                    nw.Layer("max_pool2d", kernel=(2, 2)),
                    nw.Layer("gaussian_dropout", rate=0.3),
                    nw.Layer("flatten"),
                    nw.Layer("dense", units=9, activation="softmax")], (8, 8, 1))


def examples(spark, n=260, seed=0):
    """Made-up 8x8 images whose class shows as a bright row."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        label = int(rng.integers(0, 9))
        img = rng.integers(0, 120, size=(8, 8)).astype(float)
        img[label % 8] += 120
        rows.append((f"ex{i:05d}", label, [float(v) for v in img.reshape(-1)]))
    return spark.createDataFrame(rows, "id string, label int, features array<float>")


@pytest.mark.parametrize("rounds_per_job", [20, 2])
def test_one_worker_window_one_is_sequential_adam(spark, rounds_per_job):
    df = examples(spark)
    cfg = training.TrainConfig(num_workers=1, window=1, batch_size=50, epochs=2, scale=250.0,
                               rounds_per_job=rounds_per_job)
    result = training.train(df, spec(), cfg, id_col="id")

    assigned = sampling.assign_batches(df, "id", 1, 50, 1, cfg.shard_seed, number_col="n") \
        .orderBy("n").collect()
    batches = {}
    for r in assigned:
        batches.setdefault(r["batch"], []).append(r)
    net = spec().copy_spec()
    nw.glorot_init(net.layers, cfg.init_seed)
    p32 = nw.get_params(net.layers).astype(np.float32)
    m = np.zeros(len(p32))
    v = np.zeros(len(p32))
    t = 0
    for epoch in (1, 2):
        for b in sorted(batches):
            rows = batches[b]
            x = (np.array([r["features"] for r in rows], np.float64) / 250.0).astype(np.float32)
            y = np.array([r["label"] for r in rows])
            nw.set_params(net.layers, p32)
            rng = np.random.default_rng([cfg.init_seed, epoch, b, 0])
            _, _, g = nw.loss_and_gradients(net.layers, x.reshape(-1, 8, 8, 1), y, 9, rng)
            t += 1
            p, m, v = training.adam_step(p32.astype(np.float64), m, v, t, g.astype(np.float64), cfg)
            p32 = p.astype(np.float32)
    got = nw.get_params(result.network.layers)
    assert np.allclose(got, p32, atol=1e-6)
    assert result.updates == 2 * len(batches)


def test_update_count_matches_assignment(spark):
    df = examples(spark, n=1234)
    cfg = training.TrainConfig(num_workers=3, window=2, batch_size=50, epochs=2, scale=250.0)
    result = training.train(df, spec(), cfg, id_col="id")
    pairs = sampling.assign_batches(df, "id", 3, 50, 2, cfg.shard_seed) \
        .select("shard", "round").distinct().count()
    assert result.updates == 2 * pairs
    assert result.train_rows == 1234
    rounds = {(r["epoch"], r["round"]) for r in result.round_log}
    assert len(rounds) == len(result.round_log)


@pytest.mark.parametrize("combine", ["normalized", "mean"])
def test_other_merge_rules_run(spark, combine):
    df = examples(spark, n=300)
    cfg = training.TrainConfig(num_workers=2, window=2, batch_size=50, epochs=1, combine=combine,
                               scale=250.0)
    result = training.train(df, spec(), cfg, id_col="id")
    assert np.all(np.isfinite(nw.get_params(result.network.layers)))


def test_merging_in_chunks_equals_merging_whole(spark):
    df = examples(spark, n=400)
    base = dict(num_workers=3, window=2, batch_size=50, epochs=1, scale=250.0)
    a = training.train(df, spec(), training.TrainConfig(**base), id_col="id")
    b = training.train(df, spec(), training.TrainConfig(chunk_size=100, **base), id_col="id")
    assert np.allclose(nw.get_params(a.network.layers), nw.get_params(b.network.layers), atol=1e-7)


@pytest.mark.parametrize("combine", ["sum", "mean"])
def test_merging_on_the_executors_equals_merging_on_the_driver(spark, combine):
    df = examples(spark, n=330)
    base = dict(num_workers=3, window=1, batch_size=50, epochs=2, chunk_size=100, combine=combine)
    a = training.train(df, spec(), training.TrainConfig(**base), id_col="id")
    b = training.train(df, spec(), training.TrainConfig(merge_on="executors", **base), id_col="id")
    assert np.array_equal(nw.get_params(a.network.layers), nw.get_params(b.network.layers))
    assert [{**r, "seconds": 0} for r in a.round_log] == [{**r, "seconds": 0} for r in b.round_log]
    assert a.history == b.history


def test_rounds_start_no_jobs_of_their_own(spark):
    df = examples(spark, n=600)
    jobs = []
    for epochs in (1, 6):
        group = f"rounds-{epochs}"
        spark.sparkContext.setJobGroup(group, "training")
        cfg = training.TrainConfig(num_workers=3, window=1, batch_size=20, epochs=epochs)
        result = training.train(df, spec(), cfg, id_col="id", validation=df)
        assert len(result.round_log) >= 10 * epochs and len(result.history) == epochs
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < jobs[0] == jobs[1]


@pytest.mark.parametrize("workers", [1, 3, 11])
def test_workers_that_stay_train_as_rounds_of_their_own_do(spark, workers):
    """Eleven workers share fewer tasks; nothing is left in the shared folder."""
    df = examples(spark, n=700)
    base = dict(num_workers=workers, window=2, batch_size=20, epochs=2, rounds_per_job=1)
    a, b = (training.train(df, spec(), training.TrainConfig(merge_on=on, **base), id_col="id",
                           validation=df) for on in ("workers", "driver"))
    assert np.array_equal(nw.get_params(a.network.layers), nw.get_params(b.network.layers))
    assert [{**r, "seconds": 0} for r in a.round_log] == [{**r, "seconds": 0} for r in b.round_log]
    for ours, theirs in zip(a.history, b.history, strict=True):
        assert ours == pytest.approx(theirs, rel=1e-6)
    shared = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:"))
    assert not list(shared.glob("rounds-*"))


def test_resume_after_stop_loses_and_repeats_nothing(spark, tmp_path):
    df = examples(spark, n=900)
    cfg = training.TrainConfig(num_workers=3, window=1, batch_size=100, epochs=2, scale=250.0,
                               checkpoint_every=1)
    full = training.train(df, spec(), cfg, id_col="id")
    state = str(tmp_path / "state")
    with pytest.raises(training.StopTraining):
        training.train(df, spec(), cfg, id_col="id", state_dir=state, stop_after_rounds=4)
    resumed = training.train(df, spec(), cfg, id_col="id", state_dir=state)
    key = [(r["epoch"], r["round"]) for r in resumed.round_log]
    assert key == [(r["epoch"], r["round"]) for r in full.round_log]
    assert len(set(key)) == len(key)
    assert np.allclose(nw.get_params(resumed.network.layers), nw.get_params(full.network.layers),
                       atol=1e-6)
    assert [sorted(h) for h in resumed.history] == [sorted(h) for h in full.history]
    for ours, theirs in zip(resumed.history, full.history):
        assert np.allclose([ours[k] for k in sorted(ours)], [theirs[k] for k in sorted(theirs)],
                           atol=1e-6)


def test_states_are_saved_by_a_task_without_examples(spark, tmp_path, monkeypatch):
    """So that no worker stops training for it."""
    rows_of = []
    run = training.worker_stage.run

    def watched(rows, tasks, *rest):
        found = {r[0]: r[1] for r in rows.groupBy(F.col("shard") % tasks).count().collect()}
        rows_of.append([found.get(task, 0) for task in range(tasks)])
        return run(rows, tasks, *rest)

    monkeypatch.setattr(training.worker_stage, "run", watched)
    cfg = training.TrainConfig(num_workers=1, epochs=1, checkpoint_every=1)
    training.train(examples(spark), spec(), cfg, id_col="id", state_dir=str(tmp_path / "state"))
    assert rows_of == [[260, 0]]


def test_unreadable_state_is_an_error(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_bytes(b"not parquet, made up for this test")
    with pytest.raises(Exception):
        training.load_state(spark, str(tmp_path))
    assert training.load_state(spark, str(tmp_path / "absent")) is None


def test_empty_table_fails(spark):
    df = examples(spark, n=10).where(F.lit(False))
    with pytest.raises(ValueError):
        training.train(df, spec(), training.TrainConfig(epochs=1), id_col="id")


def test_line_training_reaches_accuracy_law(spark, data_dir):
    from pixelframe.plans import train
    row = train.lines_train_evaluate(spark, data_dir).first()
    assert row["train_rows"] >= 1000
    assert row["accuracy"] >= 0.9
    assert row["categories"] == 9


def test_training_history_loss_falls(spark, data_dir):
    from pixelframe.plans import ingest, scoring
    ex = ingest.line_examples(spark, data_dir)
    cfg = training.TrainConfig(num_workers=3, window=5, epochs=3, scale=250.0)
    net = scoring.stored_network(spark, data_dir, scoring.PIXEL_MODEL)
    res = training.train(ex.where("split = 'train'"), net, cfg, id_col="example_key",
                         validation=ex.where("split = 'test'").select("features", "label"))
    assert res.history[-1]["loss"] < res.history[0]["loss"]
    assert res.history[-1]["val_loss"] < res.history[0]["val_loss"]


def test_returned_model_rows_reload_and_meet_the_law(spark, data_dir):
    from pixelframe.operators.layers import load_network, predict
    from pixelframe.plans import ingest, train
    rows = train.train_classifier(spark, data_dir)
    assert rows.count() == 5
    model_id = rows.first()["model_id"]
    net = load_network(rows.withColumn("model_name", F.lit("trained")), model_id)
    ex = ingest.line_examples(spark, data_dir)
    assert ex.where("split = 'train'").count() >= 1000
    test = ex.where("split = 'test'").select("features", "label")
    scored = predict(test, net, "features", scale=250.0, keep=["label"])
    acc = scored.selectExpr("avg(cast(prediction_index = label as double))").first()[0]
    assert acc >= 0.9


def test_staged_fit_predicts_held_out_rows(spark, data_dir):
    from pixelframe.plans import ingest, train
    out = train.staged_fit(spark, data_dir, epochs=12)
    right, rows = out.selectExpr("avg(cast(prediction_index = label as double))", "count(*)").first()
    assert rows == ingest.grid_examples(spark, data_dir).where("split = 'test'").count()
    assert right > 0.5                     # nine classes: chance is 0.11
