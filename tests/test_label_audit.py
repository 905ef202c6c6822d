"""Ranges compared with the classes that pictures get, against plain Python."""

import random
from collections import Counter

from pyspark.sql import functions as F

from pixelframe.plans import ingest, label_audit, labels


def expected(ranges, classes):
    out = set()
    for batch, version, lo, hi, label in set(ranges):
        if lo < hi:
            own = [c for (b, p), c in classes.items() if b == batch and lo <= p < hi]
            votes = Counter(c for c in own if c is not None)
            found = min(votes, key=lambda c: (-votes[c], c)) if votes else None
            out.add((batch, version, lo, hi, label, len(own), sum(c == label for c in own
                                                                 if c is not None), found))
    return out


def test_evidence_matches_python(spark):
    # Made-up sheets with overlapping, empty, negative and endless ranges and odd labels.
    rng = random.Random(3)
    ranges = [(rng.randrange(5), rng.randrange(1, 3), lo := rng.randrange(-5, 2500),
               rng.choice([lo, lo - 3, lo + 7, lo + 1500, 2**62]), rng.choice([None, 9, *range(9)]))
              for _ in range(60)]
    classes = {(b, p): rng.choice([None, *range(9)]) for b in range(4) for p in range(0, 2400, 3)}
    got = label_audit.range_evidence(
        spark.createDataFrame(ranges + ranges[:5],
                              "batch_id long, version int, lo long, hi long, label int"),
        spark.createDataFrame([(*k, c) for k, c in classes.items()],
                              "batch_id long, position long, found int")).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == expected(ranges, classes)


def test_groups_leave_labelled_photos_to_all_others(spark):
    for labelled in (0, 1, 2, 7):
        photos = spark.createDataFrame(
            [(b, 1 if b < labelled else None) for b in range(9)], "batch_id long, label int")
        group = dict(map(tuple, label_audit.batch_groups(photos).collect()))
        assert len(group) == 9
        for batch in group:
            others = set(range(labelled)) - {batch}
            assert bool(others) == any(group[b] != group[batch] for b in others)


def test_every_range_is_judged(spark, small_dir):
    got = label_audit.suspect_label_ranges(spark, small_dir, epochs=2)
    sheets = labels.annotations(spark, small_dir)
    assert got.count() == sheets.where("lo < hi").select(
        "batch_id", "version", "lo", "hi", "label").distinct().count()
    images = ingest.photo_ingest(spark, small_dir).select("path")
    placed = labels.photo_labels(spark, small_dir).join(images, "path").select(
        "batch_id", "position", F.lit(None).cast("int").alias("found"))
    plain = label_audit.range_evidence(sheets, placed)
    columns = ["batch_id", "version", "lo", "hi", "label", "images"]
    assert got.select(columns).exceptAll(plain.select(columns)).isEmpty()
    assert got.where("agreeing > images or (images = 0 and found is not null)").isEmpty()
