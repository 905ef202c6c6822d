"""Corpus jobs over a whole small folder against plain Python, and operators on empty tables."""

import hashlib
import re

import pytest

from pixelframe.llm import (
    decontamination, fingerprints, jobs, mixing, near_duplicates, page_text, repeated_lines,
    surrogates, url_filter, web_archive,
)

UPPER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: (r.text or "").translate(UPPER) for r in rows}


def test_near_duplicates_match_all_pairs(spark, small_dir, texts):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in jobs.near_duplicate_groups(spark, small_dir).collect()}
    assert got == {i: (len(sets[i]), find(i), find(i) == i) for i in ids}
    assert any(find(i) != i for i in ids)


def test_contamination_matches_all_windows(spark, small_dir, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect():
        words = word.findall((item.text or "").translate(UPPER))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(str(item.item_id))
    widths = {len(w) for w in windows}
    expected = {}
    for i, text in texts.items():
        words, hit, items = word.findall(text), set(), set()
        for width in widths:
            for k in range(len(words) - width + 1):
                found = windows.get(tuple(words[k:k + width]))
                if found:
                    hit.update(range(k, k + width))
                    items |= found
        expected[i] = (len(words), len(hit), len(items),
                       hashlib.sha256(",".join(sorted(items)).encode()).hexdigest())
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256)
           for r in jobs.benchmark_contamination(spark, small_dir).collect()}
    assert got == expected and any(n for _, n, _, _ in got.values())


def test_archives_match_digests(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").select("page_id", "html").collect()
    payload = {r.page_id: (r.html or "").encode() for r in pages}
    first = {}
    for i in sorted(payload):
        first.setdefault(payload[i], i)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to)
           for r in jobs.page_archives(spark, small_dir).collect()}
    assert got == {i: (len(p), "response", None) if first[p] == i else
                   (len(p), "revisit", first[p]) for i, p in payload.items()}


def test_empty_tables_and_columns_with_the_names_of_helpers(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    pages = spark.read.parquet(f"{small_dir}/pages.parquet")
    benchmark = spark.read.parquet(f"{small_dir}/benchmark.parquet")
    extra = {name: "'x'" for name in ("id", "of", "key", "n", "spans", "place", "group", "rate",
                                      "order", "words", "size_of", "own", "next", "found")}
    wide = docs.limit(20).selectExpr("*", *[f"{v} as `{k}`" for k, v in extra.items()])
    for table, rows in ((docs.where("false"), 0), (wide, 20)):
        assert surrogates.with_surrogates(table, "k").count() == rows
        assert mixing.mixed_documents(table, even="lang").count() == rows
        assert fingerprints.fingerprints(table, "text", "sums").count() == rows
        for kept in (decontamination.without_benchmark(table, benchmark),
                     near_duplicates.without_near_duplicates(table),
                     repeated_lines.without_repeated_passages(table)):
            assert kept.count() <= rows and set(table.columns) <= set(kept.columns)
    none = pages.where("false")
    assert page_text.extract_main_text(none).isEmpty()
    assert web_archive.archive_round_trip(none).isEmpty()
    assert url_filter.judge_urls(none, jobs.URL_RULES).isEmpty()
