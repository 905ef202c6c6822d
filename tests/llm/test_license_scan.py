"""Licence notices against a plain comparison of every block with every template."""

import random
import re

from pixelframe.llm import jobs
from pixelframe.llm.license_scan import PHRASES, TEMPLATES, Notice, license_notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_places(text, phrases):
    words = words_of(text)
    return sorted((i, p.label) for p in phrases for i in range(len(words))
                  if words[i:i + len(p.words)] == p.words)


def plain_notices(text, templates, threshold):
    found = []
    for block in re.split(r"(?<=[.!?;])\s+|\n\s*\n", text or ""):
        own = set(words_of(block))
        scored = [(len(own & set(t.words)) / len(set(t.words)), len(set(t.words)), -i, t.label)
                  for i, t in enumerate(templates)]
        best = max(s for s in scored)
        if best[0] >= threshold:
            found.append((block, best[3], best[0]))
    return found


def test_equals_plain_comparison(spark):
    # Made-up sentences: pieces of notices, shuffled and mixed with other words.
    rng = random.Random(7)
    pool = [w for t in TEMPLATES for w in t.text.split()]
    rows = []
    for i in range(150):
        parts = []
        for _ in range(rng.randint(0, 6)):
            words = rng.choice(TEMPLATES).text.split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(pool + ["kiwi", "Öl"])
            parts.append(" ".join(words) + rng.choice([".", "", "!", "\n\n", ". \n"]))
        rows.append((i, " ".join(parts)))
    found = license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts, hits = dict(rows), 0
    for row in found:
        text = texts[row.doc_id]
        assert row.n_words == len(words_of(text))
        assert [tuple(p) for p in row.places] == plain_places(text, PHRASES)
        assert [tuple(n) for n in row.notices] == plain_notices(text, TEMPLATES, 0.8)
        hits += len(row.notices)
    assert len(found) == 150 and hits > 100


def test_odd_rows(spark):
    rows = [(1, None, 5), (1, "", 5), (None, "MIT.\nLicense", 5), (2, "MIT LICENSE", 6),
            (2, "MIT LICENSE", 6), (3, "x " * 200_000 + "mit license", 7), (4, "!!!", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row long")
    found = license_notices(docs)
    assert found.columns == ["doc_id", "n_words", "places", "notices"]
    got = sorted((r.doc_id or 0, r.n_words, [p.word for p in r.places]) for r in found.collect())
    assert got == [(0, 2, [0]), (1, 0, []), (1, 0, []), (2, 2, [0]), (2, 2, [0]),
                   (3, 200_002, [200_000]), (4, 0, [])]
    assert license_notices(docs.where("false")).count() == 0


def test_own_wordings(spark):
    docs = spark.createDataFrame([(1, "all rights are kept here")], "doc_id long, text string")
    row = license_notices(docs, [Notice("own", "all rights kept")], [Notice("r", "rights")]).first()
    assert [n.label for n in row.notices] == ["own"] and row.places[0].word == 1
    row = license_notices(docs, [], []).first()
    assert row.notices == [] and row.places == [] and row.n_words == 5


def test_labels_of_stored_documents(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for row in jobs.license_labels(spark, small_dir).collect():
        places = plain_places(texts[row.doc_id], PHRASES)
        assert row.n_base == len(places)
        assert row.first_word == (places[0][0] if places else None)
        assert row.last_word == (places[-1][0] if places else None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) | {""}
        assert 0 <= row.score <= 1
