"""Corpus operators on small made-up rows, against plain Python or exact round trips."""

import io
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from pixelframe.llm import (
    decontamination, fingerprints, mixing, near_duplicates, page_text, quality, repeated_lines,
    surrogates, url_filter, web_archive,
)
from pixelframe.llm.common import join_groups

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[:120])
# Made up: a text, its exact and near copies, odd rows and a repeated row.
DOCS = [(1, LONG), (2, LONG), (3, " ".join(["new", *WORDS[1:120]])), (4, " ".join(WORDS[200:330])),
        (5, None), (6, ""), (7, "one"), (7, "one"), (None, "no id here at all"), (8, "ONE")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(DOCS, "doc_id bigint, text string").withColumn(
        "source", F.when(F.col("doc_id") % 2 == 0, "a"))


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_near_duplicates(docs, empty):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicates(docs, width=4).collect()}
    assert [rows[i].component_id for i in (1, 2, 3, 4, 5, 6, 7, 8)] == [1, 1, 1, 4, 5, 6, 7, 7]
    assert rows[1].n_shingles == 117 and rows[7].n_shingles == 1 and rows[5].n_shingles == 0
    kept = near_duplicates.without_near_duplicates(docs, width=4)
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "4", "5", "6", "7", "None"]
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_contamination(spark, docs, empty):
    items = spark.createDataFrame(
        [(1, " ".join(WORDS[100:115])), (2, "no id"), (3, ""), (4, None), (1, "W300, w301!")],
        "item_id bigint, text string")
    rows = {r.doc_id: r for r in decontamination.contamination_report(docs, items).collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1].items) == (120, 15, [1])
    assert (rows[4].n_hit, rows[4].items) == (2, [1])
    assert (rows[None].n_hit, rows[None].items) == (2, [2])
    assert (rows[5].n_words, rows[5].n_hit, rows[5].items) == (0, 0, [])
    assert decontamination.contamination_report(empty, items).count() == 0
    none = decontamination.contamination_report(docs, items.where("false"))
    assert none.agg(F.sum("n_hit")).first()[0] == 0


def test_short_benchmark_texts_drop_no_documents(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[100:110])), (2, "one"), (3, "w300 w301")],
                                  "item_id bigint, text string")
    kept = decontamination.without_benchmark(docs, items).collect()
    assert sorted(str(r.doc_id) for r in kept) == ["4", "5", "6", "7", "7", "8", "None"]


def test_repeated_passages(docs, empty):
    rows = {r.doc_id: r.text for r in repeated_lines.without_repeated_passages(docs).collect()}
    assert rows[1] == LONG and rows[2] == "" and rows[4] == DOCS[3][1] and rows[5] is None
    assert repeated_lines.without_repeated_passages(empty).count() == 0


def test_large_and_small_groups_join_alike(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, -1).otherwise(
        F.floor(F.col("id") / 4)).alias("key"))
    groups = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 2")
    joined, plain = join_groups(rows, groups, ["key"]), rows.join(groups, "key")
    assert sorted(joined.collect()) == sorted(plain.collect())
    assert joined.where("key = -1").count() == 1667 and joined.count() > 1667


def test_repeated_passage_inside_other_text(spark):
    # Made up: both texts share a passage of 60 words between sentences of their own.
    shared = " ".join(WORDS[:30]) + ". " + " ".join(WORDS[30:60]) + "."
    table = spark.createDataFrame([(1, f"First own line.\n{shared} End one."),
                                   (2, f"Second own. {shared}\nEnd two.")],
                                  "doc_id bigint, text string")
    rows = {r.doc_id: r.text for r in repeated_lines.without_repeated_passages(table).collect()}
    assert rows[1].endswith("End one.") and shared in rows[1]
    assert rows[2] == "Second own. End two."


def test_repeated_passage_is_cut_to_its_last_line(spark):
    # Made up: lines of 60, 45, 20 and 49 words, copied whole and between other lines.
    ends = [0, 60, 105, 125, 174]
    shared = "\n".join(" ".join(WORDS[a:b]) for a, b in zip(ends, ends[1:]))
    table = spark.createDataFrame([(1, shared), (2, shared), (3, f"Before.\n{shared}\nAfter.")],
                                  "doc_id bigint, text string")
    rows = {r.doc_id: r.text for r in repeated_lines.without_repeated_passages(table).collect()}
    assert rows == {1: shared, 2: "", 3: "Before.\nAfter."}


def test_fingerprints_add_up(spark):
    table = spark.createDataFrame([(1, "a b\nc d"), (2, "c d\na b"), (3, "a b"), (4, "c d"),
                                   (5, None), (5, None)], "id bigint, text string")
    rows = fingerprints.fingerprints(table)
    assert rows.count() == 6
    p = {r.id: r.fingerprint for r in rows.collect()}
    assert p[1] == p[2] != p[3] and set(p[5]) == {0}
    got = spark.createDataFrame([(p[3], p[4], p[1])], "a array<bigint>, b array<bigint>, "
                                "c array<bigint>").select(
        fingerprints.plus(F.col("a"), F.col("b")), fingerprints.minus(F.col("c"), F.col("b")),
        fingerprints.likeness(F.col("a"), F.col("a"))).first()
    assert list(got) == [p[1], p[3], 1.0]


def test_fingerprints_of_many_equal_rows(spark):
    text = F.repeat(F.lit("x "), 1000).alias("text")
    many = fingerprints.fingerprints(spark.range(2200).select(F.lit(None).alias("id"), text))
    one = fingerprints.fingerprints(spark.range(1).select(F.lit(None).alias("id"), text))
    got = many.groupBy("fingerprint").count().collect()
    assert [(r["fingerprint"], r["count"]) for r in got] == [(one.first().fingerprint, 2200)]


def test_next_document_wraps_around(docs):
    rows = {r.doc_id: r.next_id for r in fingerprints.with_next(docs).collect()}
    assert [rows[i] for i in (1, 2, 6, 8, None)] == [2, 3, 7, 1, None]


def test_mix_meets_targets(spark):
    table = spark.createDataFrame(
        [(i, "x " * (i % 9), ["a", "b", None][i % 3]) for i in range(900)] + [(None, None, "d")],
        "doc_id bigint, text string, source string")
    got = mixing.mix_sources(table)
    sums = got.groupBy("target", "source_size").agg(F.sum(F.col("copies") * F.col("size"))).collect()
    assert len(sums) == 4
    assert all(abs(taken - target) <= 2 and target <= 3 * size for target, size, taken in sums)
    assert got.where("copies > 3 or copies < 0").isEmpty()
    assert sorted(map(str, got.collect())) == sorted(map(str, mixing.mix_sources(table).collect()))


def test_mix_balances_a_text_that_outweighs_all_others(spark):
    table = spark.createDataFrame(
        [(0, "x " * 16_000, "a"), (-1, "x " * 17_597, "b")] + [
            (i, "x x x", "a") for i in range(1, 2000)], "doc_id bigint, text string, source string")
    target, taken = mixing.mix_sources(table).where("source_size = 21997").agg(
        F.max("target"), F.sum(F.col("copies") * F.col("size"))).first()
    assert abs(taken - target) <= 3


def test_mix_keeps_language_shares_within_the_targets(spark):
    # Source a is mostly German and weighs less than b, which is mostly English.
    rows = [(i, "x " * (5 + i % 7), "ab"[i % 2], ["de", "en"][(i % 2) ^ (i % 10 < 3)])
            for i in range(6000)] + [(None, "x x", "a", "de")] * 250 + [(-1, None, "c", None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")

    def german(even):
        got = mixing.mixed_documents(table.where("doc_id is not null"), (1, 3), even=even)
        off = got.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias(
            "n")).where("abs(n - target) > 6")
        assert off.isEmpty()
        return got.agg(F.sum(F.expr("if(lang = 'de', copies * size, 0)")) / F.sum(
            F.col("copies") * F.col("size"))).first()[0]

    sizes = [(len(text or "") // 2, lang) for i, text, _, lang in rows if i is not None]
    share = sum(n for n, lang in sizes if lang == "de") / sum(n for n, _ in sizes)
    assert abs(german("lang") - share) < 0.01 < 0.04 < abs(german(None) - share)
    assert mixing.mix_sources(table, even="lang").count() == len(rows)
    assert mixing.mix_sources(table.where("false"), even="lang").count() == 0


def test_quality_rules(spark):
    good, bad = "Some plain words that differ, {} in all.", "BUY!!! $$$ {} ***"
    table = spark.createDataFrame(
        [(i, (bad if i % 3 else good).format(i), int(i % 3 == 0)) for i in range(300)]
        + [(900, None, None)], "doc_id bigint, text string, quality int")
    model = quality.fit_rules(table, table.where("doc_id < 200"))
    held = table.where("doc_id >= 200 and quality is not null").select(
        "quality", model.score(F.col("text")).alias("s"))
    assert held.where("(s >= 0.5) <> (quality = 1)").isEmpty()
    flat = quality.fit_rules(table, table.where("false"))
    assert table.select(flat.score(F.col("text"))).distinct().collect() == [(0.5,)]


def test_surrogates_keep_format_and_identity(spark):
    # Made up: every person, address and number below is invented for this test.
    text = "Mrs. Anna Smith, a.b@c.de and a.b@c.de, +1 (017) 555-0100, 10.1.2.3. 4111 1111 1111 1111"
    table = spark.createDataFrame([(1, text), (2, "Plain text, 12 of 300."), (3, None)],
                                  "doc_id bigint, text string")
    rows = {r.doc_id: r for r in surrogates.with_surrogates(table, "k").collect()}
    new = rows[1].text
    assert rows[1].n_entities == 6 and rows[2].text == "Plain text, 12 of 300."
    assert rows[3].text is None
    mails = re.findall(r"\S+@example\.\w+", new)
    assert len(mails) == 2 and mails[0] == mails[1]
    assert re.search(r"^Mrs\. \w+a \w+, .* \+1 \(\d{3}\) \d{3}-\d{4}, (\d{1,3}\.){4} \d{4} ", new)
    assert not any(x in new for x in ("Anna", "Smith", "a.b@", "555-0100", "4111"))


def test_hexadecimal_secrets_in_any_case(spark):
    # Made up: these keys were typed for this test and open nothing.
    keys = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789abCDEF" * 4]
    table = spark.createDataFrame([(1, " ".join(keys))], "doc_id bigint, text string")
    row = surrogates.with_surrogates(table, "k").first()
    new = row.text.split(" ")
    assert row.n_entities == 3 and not set(new) & set(keys)
    assert [len(x) for x in new] == [32, 32, 64]
    assert re.fullmatch("[0-9a-f]+ [0-9A-F]+ [0-9a-fA-F]+", row.text)


def test_more_surnames_than_short_surrogates(spark):
    # Made up: 70,000 invented surnames, more than four syllables can tell apart.
    letters = F.translate(F.lpad(F.col("id").cast("string"), 5, "0"), "0123456789", "bcdfghjklm")
    table = spark.range(70_000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("Mr X"), letters, F.lit(" met Mrs Anna X"), letters).alias("text"))
    new = surrogates.with_surrogates(table, "k").select(F.split("text", " ").alias("w")).select(
        F.col("w")[1].alias("his"), F.col("w")[5].alias("hers"))
    assert new.where("his <> hers").isEmpty()
    assert new.select("his").distinct().count() == 70_000


def test_url_rules_and_links(spark):
    link = '<a class="x" href="http://{}/p">x</a>'.format
    pages = spark.createDataFrame([
        (1, "http://Bad.net/x?q", ""), (2, "http://shop.com/a", link("bad.net")),
        (3, "http://good.org/fr/a#b", link("fine.com")), (4, "http://fine.com", None),
        (5, None, None), (6, "no url", "")], "page_id bigint, url string, html string")
    rules = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "org", "/fr/")]
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [rows[i].verdict for i in range(1, 7)] == [
        "block", "block", "allow", "allow", "allow", "allow"]
    assert (rows[1].host, rows[1].path, rows[1].rule) == ("bad.net", "/x", "net/")
    assert (rows[5].host, rows[5].path, rows[5].rule) == ("", "", None)


def test_archive_round_trip(spark):
    table = spark.createDataFrame([(3, "http://a/", "<p>é</p>"), (1, None, "<p>é</p>"),
                                   (2, "http://b/", None), (None, "x", "z")],
                                  "page_id bigint, url string, html string")
    rows = {r.page_id: r for r in web_archive.archive_round_trip(table).collect()}
    assert bytes(rows[1].payload).decode() == "<p>é</p>" and rows[3].payload is None
    assert (rows[3].record_type, rows[3].refers_to, rows[3].payload_bytes) == ("revisit", 1, 9)
    assert rows[2].payload_bytes == 0 and len(rows) == 4


def test_members_of_a_zip64_directory(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:
        package.writestr("a", b"x" * 50)
        package.writestr("b", b"y" * 60)

    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    found = web_archive.members(File(raw.getvalue()))
    assert {n: raw.getvalue()[a:a + s] for n, (a, s) in found.items()} == {
        "a": b"x" * 50, "b": b"y" * 60}


def test_page_text(spark):
    page = ("<html><head><title>T</title><script>a='<p>'</script></head><body><nav>menu</nav>"
            "<article><h1>Head &amp; {0}</h1><p>Body  <b>{0}</b>\n text<div class='ad'>buy</div>"
            "<p>More</article><footer>end</footer>")
    table = spark.createDataFrame(
        [(i, f"http://h/{i}", page.format(i)) for i in range(3)] + [(9, None, None)],
        "page_id bigint, url string, html string")
    rows = {r.page_id: r.text for r in page_text.extract_main_text(table).collect()}
    assert rows[1] == "Head & 1\nBody 1 text\nMore" and rows[9] == ""


def test_page_text_of_wrappers_headings_and_older_layouts(spark):
    # Made up: nine pages with an article, and one of an older layout without.
    page = ('<body class="home has-sidebar"><div class="sidebar">side</div><article>'
            '<header class="entry-header"><h1>Head {0}</h1></header><h2 id="related-work">Related'
            '</h2><p>Body {0}</article>after</body>')
    table = spark.createDataFrame(
        [(i, f"http://h/{i}", page.format(i)) for i in range(9)]
        + [(9, "http://h/9", "<body><div>Old text</div></body>")],
        "page_id bigint, url string, html string")
    rows = {r.page_id: r.text for r in page_text.extract_main_text(table).collect()}
    assert rows[1] == "Head 1\nRelated\nBody 1" and rows[9] == "Old text"


def test_page_text_without_the_lines_that_all_pages_share(spark):
    # Made up: a menu and a notice in plain containers, and a host with a page that has no more.
    page = ('<body><div class="box"><ul><li>Home<li>News</ul>All rights kept</div>'
            '<div class="text"><p>Body {0}<p>Home</div></body>')
    table = spark.createDataFrame(
        [(i, f"http://h/{i}", page.format(i)) for i in range(5)]
        + [(7, "http://one/", page.format(7))]
        + [(i, f"http://same/{i}", "<body><p>Same") for i in (8, 9)],
        "page_id bigint, url string, html string")
    rows = {r.page_id: r.text for r in page_text.extract_main_text(table).collect()}
    assert rows[1].split("\n")[0] == "Body 1" and "News" not in rows[1] and "kept" not in rows[1]
    assert rows[7] == "Home\nNews\nAll rights kept\nBody 7\nHome" and rows[9] == "Same"
