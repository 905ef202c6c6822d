"""Periodic stretches against a plain search over every period."""

import random

from pixelframe.llm import jobs
from pixelframe.llm.periodic_runs import with_periodic_runs


def plain_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def plain_rest(words, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_up_texts(count):
    """Texts of few different words, most with a repeated part; invented for the test."""
    rng = random.Random(3)
    for number in range(count):
        names = rng.choice([["a"], ["a", "b"], ["a", "b", "É"], [f"w{i}" for i in range(40)]])
        words = [rng.choice(names) for _ in range(rng.randint(0, 120))]
        if words and rng.random() < 0.7:
            start = rng.randrange(len(words))
            period = rng.randint(1, max(1, (len(words) - start) // 2))
            words = words[:start] + [words[start + i % period] for i in range(len(words) - start)]
            words += [rng.choice(names) for _ in range(rng.randint(0, 9))] + words[:40]
        yield number, rng.choice([" ", "\n", " \t\r\n"]).join(words)


def test_equals_plain_search(spark):
    rows = list(made_up_texts(600))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found, texts, total = with_periodic_runs(docs).collect(), dict(rows), 0
    assert len(found) == len(rows)
    for row in found:
        words = texts[row.doc_id].split()
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == plain_rest(words, runs)
        total += len(runs)
    assert total > 300


def test_odd_rows(spark):
    rows = [(1, None, 1), (1, "", 1), (None, "a " * 12, 1), (2, "a " * 11, 1), (2, "a " * 11, 1),
            (3, "Aa aA " * 100_000, 1), (4, "x\u00a0x " * 12, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    found = with_periodic_runs(docs)
    assert found.columns == ["doc_id", "runs", "collapsed"]
    got = sorted(((r.doc_id or 0), [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    eleven = " ".join("a" * 11)
    assert got == [(0, [(0, 12, 1)], "a"), (1, [], ""), (1, [], ""), (2, [], eleven),
                   (2, [], eleven), (3, [(0, 200_000, 2)], "Aa aA"),
                   (4, [(0, 12, 1)], "x\u00a0x")]
    assert with_periodic_runs(docs.where("false")).count() == 0


def test_report_names_the_longest_run(spark):
    text = "q " + "a b " * 8 + "z " + "c " * 16
    row = jobs.periodic_run_report(
        spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 1, 16, 2, 8000)
