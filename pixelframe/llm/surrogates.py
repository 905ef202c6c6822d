"""Personal data replaced by surrogates of the same kind, in DataFrame functions only.

E-mail addresses, card, phone, account and social security numbers, IP addresses, secret keys
and names after a title each get a replacement made from a keyed hash of the original. It has
the same format; names keep their gender and script. The same entity gets the same surrogate
everywhere, so references within and across documents stay intact. All distinct entities of the
corpus are checked: where two share a surrogate, or one equals a real entity, later ones are
drawn anew until all differ. Names are settled word by word, so all mentions of a person change
together, and each new draw is a syllable longer, so there are always enough.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let, written

_MALE, _FEMALE = r"(?:Mr|Herr|Señor|г-н)", r"(?:Mrs|Ms|Miss|Frau|Mme|Señora|г-жа)"
_TITLED = rf"^(?:{_MALE}|{_FEMALE})\.? "
#: What counts as an entity, by kind; the first kind that fits at a place wins.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "secret": r"(?<![\p{L}\p{N}])(?:[0-9a-fA-F]{32,128}|AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36}|sk-"
              r"[A-Za-z0-9]{20,128})"
              r"(?![\p{L}\p{N}])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?"
               r"(?![\p{L}\p{N}])",
    "card": r"(?<![\p{L}\p{N}])\d{4}([ -]?)\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\p{L}\p{N}])",
    "address": r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?[\p{L}\p{N}])",
    "phone": r"(?<![\p{L}\p{N}+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}"
             r"|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
    "security": r"(?<![\p{L}\p{N}-])\d{3}-\d{2}-\d{4}(?![\p{L}\p{N}-])",
    "name": rf"(?<!\p{{L}})(?:{_MALE}|{_FEMALE})\.? \p{{Lu}}[\p{{L}}'-]+(?: \p{{Lu}}[\p{{L}}'-]+)?",
}
#: Beginnings that tell the kind of an entity: dialling codes, key prefixes, account countries.
_KEPT = r"^(?:\+\d{1,3}(?=[ .(-])|AKIA|gh[pousr]_|sk-|[A-Z]{2}(?=\d{2}))"
ENTITY = "(?:" + "|".join(PATTERNS.values()).replace("([ -]?)", "[ -]?") + ")"

_LATIN = ["bel", "cor", "dan", "fen", "gar", "hol", "kel", "lor", "mar", "nel", "por", "ren",
          "sel", "tam", "vor", "wen"]
_CYRILLIC = ["бел", "вор", "гар", "дан", "зор", "кел", "лом", "мар", "нел", "пол", "рен", "сав",
             "там", "фед", "хол", "чер"]


def _pick(options: list[str], digest: Column, at: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), (
        F.pmod(F.xxhash64(digest, at), F.lit(len(options))) + 1).cast("int"))


def _like(text: Column, digest: Column, letters: str, kept: Column) -> Column:
    """``text`` with new digits and letters after its first ``kept`` characters."""
    def change(c: Column, i: Column) -> Column:
        draw = F.pmod(F.xxhash64(digest, i), F.lit(10 * 26))
        letter = F.substring(F.lit(letters), (draw % len(letters) + 1).cast("int"), F.lit(1))
        return (F.when(i < kept, c).when(c.rlike("[0-9]"), (draw % 10).cast("string"))
                .when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter)
                .otherwise(c))
    return F.array_join(F.transform(F.split(text, ""), change), "")


def _stem(word: Column, key: str, attempt: Column) -> Column:
    """A new name for ``word``, of four syllables and one more for each ``attempt``."""
    def build(digest: Column) -> Column:
        def drawn(syllables: list[str]) -> Column:
            return F.array_join(F.transform(F.sequence(F.lit(0), attempt + 3), lambda k: _pick(
                syllables, digest, k)), "")
        return F.initcap(F.when(word.rlike(r"\p{IsCyrillic}"), drawn(_CYRILLIC)).otherwise(
            drawn(_LATIN)))
    return let(F.sha2(F.concat(F.lit(key), word, attempt.cast("string")), 256), build)


def _name(name: Column, stem: Callable[[Column], Column]) -> Column:
    """The title and the ``stem`` of each word after it; a given name ends by gender."""
    words = F.split(name, " ")
    female = name.rlike(f"^{_FEMALE}")
    given = F.size(words) > 2

    def change(word: Column, i: Column) -> Column:
        cyrillic = word.rlike(r"\p{IsCyrillic}")
        end = F.when(~(given & (i == 1)), "").when(female & cyrillic, "а").when(
            female, "a").when(cyrillic, "ий").otherwise("o")
        return F.when(i == 0, word).otherwise(F.concat(stem(word), end))
    return F.array_join(F.transform(words, change), " ")


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of one entity; each ``attempt`` gives another."""
    seed = F.concat(attempt.cast("string"), F.lit(":"), F.sha2(
        F.concat(F.lit(key), attempt.cast("string"), entity), 256))
    alphabet, digits = "abcdefghijklmnopqrstuvwxyz", F.lit(0)

    def build(digest: Column) -> Column:
        local = F.rpad(F.regexp_extract(entity, r"^[^@]+", 0), 12, "user")
        local = F.when(F.length(F.regexp_extract(entity, r"^[^@]+", 0)) < 12, local).otherwise(
            F.regexp_extract(entity, r"^[^@]+", 0))
        octets = F.transform(F.split(entity, r"\."), lambda _, i: F.pmod(
            F.xxhash64(digest, i), F.lit(256)).cast("string"))
        kept = F.length(F.regexp_extract(entity, _KEPT, 0))
        return (F.when(entity.contains("@"), F.concat(
            _like(local, digest, alphabet, digits), F.lit("@"),
            _pick(["example.com", "example.net", "example.org"], digest, F.lit(-1))))
            .when(entity.rlike(_TITLED), _name(entity, lambda word: _stem(word, key, attempt)))
            .when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), F.array_join(octets, "."))
            .when(entity.rlike("^[0-9a-fA-F]{32,}$"), _like(entity, digest, "abcdef", digits))
            .otherwise(_like(entity, digest, alphabet, kept)))
    return let(seed, build)


def _settled(found: DataFrame, real: DataFrame, draw: Callable[[Column, Column], Column]
             ) -> DataFrame:
    """(entity, surrogate) of each row of ``found(entity)``, by ``draw(entity, attempt)``.

    All surrogates differ from each other and from those in ``real(surrogate)``.
    """
    table = written(found.select("entity", F.lit(0).alias("attempt"), draw(
        F.col("entity"), F.lit(0)).alias("surrogate")), "surrogates")
    while True:
        taken = table.select("surrogate", "entity").unionByName(
            real.select("surrogate", F.lit("").alias("entity")))
        first = taken.groupBy("surrogate").agg(
            F.min("entity").alias("owner"), F.count("*").alias("n")).where("n > 1")
        clash = written(table.join(first, "surrogate").where("entity <> owner").select(
            "entity"), "clashes")
        if clash.isEmpty():
            return table.drop("attempt")
        again = table.join(clash, "entity").select("entity", (F.col("attempt") + 1).alias("attempt"))
        table = written(table.join(clash, "entity", "left_anti").unionByName(again.select(
            "entity", "attempt", draw(F.col("entity"), F.col("attempt")).alias("surrogate"))),
            "surrogates")


def _settled_names(names: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) of ``names(entity)``, where each word has one new name of its own."""
    listed = names.select("entity", F.explode(F.expr(
        "slice(split(entity, ' '), 2, 2)")).alias("word"))
    words = written(listed.select(F.col("word").alias("entity")).distinct(), "name-words")
    real = words.select(F.explode(F.array("entity", F.regexp_replace(
        "entity", "(?:[aoа]|ий)$", ""))).alias("surrogate"))
    stems = _settled(words, real, lambda word, attempt: _stem(word, key, attempt)).select(
        F.col("entity").alias("word"), F.col("surrogate").alias("stem"))
    return listed.join(stems, "word").groupBy("entity").agg(F.map_from_entries(F.collect_set(
        F.struct("word", "stem"))).alias("stems")).select("entity", _name(
            F.col("entity"), lambda word: F.element_at("stems", word)).alias("surrogate"))


def _is_entity(found: Column) -> Column:
    """Whether what fits a pattern is one: long numbers are cards only if their check digit fits."""
    digits = F.reverse(F.regexp_replace(found, "[ -]", ""))
    total = F.aggregate(F.transform(F.split(digits, ""), lambda c, i: F.when(
        i % 2 == 0, c.try_cast("int")).otherwise(
        2 * c.try_cast("int") - F.when(c >= "5", 9).otherwise(0))), F.lit(0), lambda a, x: a + x)
    return ~found.rlike(r"^\d[\d -]{12,}$") | (total % 10 == 0)


def _mentions(found: Column, new: Column) -> Column:
    """(old, new) of each word of the titled names in ``found``, to change bare mentions too."""
    pairs = F.flatten(F.transform(F.arrays_zip(found.alias("old"), new.alias("new")), lambda e: F.when(
        e["old"].rlike(_TITLED), F.slice(F.arrays_zip(F.split(e["old"], " ").alias("old"), F.split(
            e["new"], " ").alias("new")), 2, 2)).otherwise(
        F.array().cast("array<struct<old:string,new:string>>"))))
    return F.array_distinct(pairs)


def surrogate_table(docs: DataFrame, key: str) -> DataFrame:
    """(entity, surrogate) of all distinct entities in ``docs.text``; no surrogate is used twice."""
    found = written(docs.select(F.explode(F.regexp_extract_all(
        "text", F.lit(f"({ENTITY})"), F.lit(1))).alias("entity")).where(_is_entity(
            F.col("entity"))).distinct(), "entities")
    named = F.col("entity").rlike(_TITLED)
    others = found.where(~named)
    table = _settled(others, others.select(F.col("entity").alias("surrogate")),
                     lambda entity, attempt: surrogate(entity, key, attempt))
    names = found.where(named)
    return table if names.isEmpty() else table.unionByName(
        written(_settled_names(names, key), "names"))


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the entities in ``text`` replaced, and ``n_entities``, how many there were.

    Null and empty texts stay as they are, and so does all text between entities, except that the
    words of a name found with its title change wherever the text repeats them. ``n_chars``,
    where present, follows the new text. ``key`` decides the surrogates; keep it secret.
    """
    table = surrogate_table(docs, key)
    redrawn = written(table.where(F.col("surrogate") != surrogate(
        F.col("entity"), key, F.lit(0))), "redrawn")
    entities = F.regexp_extract_all("text", F.lit(f"({ENTITY})"), F.lit(1))
    special = docs.select("doc_id", F.xxhash64("text").alias("__of"), F.explode(
        entities).alias("entity")).join(redrawn, "entity").groupBy("doc_id", "__of").agg(
        F.map_from_entries(F.collect_set(F.struct("entity", "surrogate"))).alias("__drawn"))
    special = written(special, "redrawn").withColumnRenamed("doc_id", "__id")
    docs_with = docs.join(special, F.col("doc_id").eqNullSafe(F.col("__id")) & (
        F.xxhash64("text") == F.col("__of")), "left").select(*docs.columns, "__drawn")
    new = F.transform("__found", lambda e: F.when(_is_entity(e), F.coalesce(
        F.try_element_at("__drawn", e), surrogate(e, key, F.lit(0)))).otherwise(e))
    pieces = F.zip_with(F.split("text", ENTITY), F.array_append("__new", F.lit("")),
                        lambda between, entity: F.concat(between, entity))
    titled = F.exists("__found", lambda e: e.rlike(_TITLED))
    text = F.when(titled, F.aggregate(
        _mentions(F.col("__found"), F.col("__new")), F.array_join(pieces, ""),
        lambda text, word: F.regexp_replace(
            text, F.concat(F.lit(r"(?<![\p{L}\p{N}])"), word["old"], F.lit(r"(?![\p{L}\p{N}])")),
            word["new"]))).otherwise(F.array_join(pieces, ""))
    out = docs_with.withColumn("__found", F.coalesce(entities, F.array().cast("array<string>")))
    out = out.withColumn("__new", new).withColumn("text", F.when(F.size("__found") > 0, text).otherwise(
        F.col("text"))).withColumn("n_entities", F.size(F.filter("__found", _is_entity)).cast(
        "bigint"))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("n_entities") > 0, F.length("text").cast(
            docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*[c for c in docs.columns if c != "n_entities"], "n_entities")
