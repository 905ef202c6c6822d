"""Photo jobs without a SQL statement, checked against plain Python over collected rows."""

import hashlib
import math
from collections import Counter

from pixelframe.plans import ingest, labels, scoring


def _key(seed, ident):
    return int(hashlib.md5(f"{seed}:{ident}".encode("utf-8")).hexdigest()[:8], 16)


def _labelled(spark, data_dir):
    decodable = {r["path"] for r in ingest.photo_ingest(spark, data_dir).select("path").collect()}
    lab = {r["path"]: r["label"] for r in labels.photo_labels(spark, data_dir).collect()}
    return {p: l for p, l in lab.items() if l is not None and p in decodable}


def test_split_matches_python_md5(spark, data_dir):
    rows = _labelled(spark, data_dir)
    got = {r["path"]: (r["label"], r["split"]) for r in labels.split_train_test(spark, data_dir).collect()}
    assert set(got) == set(rows)
    for p, l in rows.items():
        side = "test" if _key(4, p) < math.floor(0.2 * 2 ** 32) else "train"
        assert got[p] == (l, side)


def test_exact_split_matches_python_order(spark, data_dir):
    rows = _labelled(spark, data_dir)
    order = sorted(rows, key=lambda p: (_key(4, p), p))
    n_test = math.ceil(len(order) * 0.2)
    got = {r["path"]: r["split"] for r in labels.split_train_test_exact(spark, data_dir).collect()}
    assert {p for p, s in got.items() if s == "test"} == set(order[:n_test])


def test_batch_label_summary_matches_python(spark, data_dir):
    decodable = {r["path"] for r in ingest.photo_ingest(spark, data_dir).select("path").collect()}
    lab = labels.photo_labels(spark, data_dir).collect()
    files = Counter((r["batch_id"], r["label"]) for r in lab)
    imgs = Counter((r["batch_id"], r["label"]) for r in lab if r["path"] in decodable)
    got = {(r["batch_id"], r["label"]): (r["files"], r["images"])
           for r in labels.batch_label_summary(spark, data_dir).collect()}
    assert got == {k: (files[k], imgs.get(k, 0)) for k in files}


def test_photo_accuracy_per_batch_matches_python(spark, data_dir):
    rows = _labelled(spark, data_dir)
    pred = {r["path"]: (r["batch_id"], r["prediction_index"])
            for r in scoring.score_photos(spark, data_dir).collect()}
    per = {}
    for p, l in rows.items():
        b, k = pred[p]
        n, c = per.get(b, (0, 0))
        per[b] = (n + 1, c + (k == l))
    got = {r["batch_id"]: (r["photos"], r["correct"]) for r in
           scoring.evaluate_photo_model(spark, data_dir).collect()}
    assert got == per
