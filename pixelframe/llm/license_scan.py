"""Licence notices in documents, by an exact set-similarity join, in DataFrame functions only.

A text is cut into blocks, its sentences, and a block matches a template if it holds at least
``threshold`` of the template's different words. Words that stand in no template never count, so
blocks are reduced to template words, listed from the rarest in the corpus to the most common.
With ``c`` words needed of a template of ``t``, three filters leave few pairs to compare:

* prefix: a match shares one of the template's first ``t - c + 1`` words, so only blocks with
  such a word are kept, and only those words are joined;
* length: the block has ``c`` template words or more;
* position: from the first shared word on, both lists are still long enough for ``c`` words.

Every pair left is compared in full, so no match is missed and none is reported by chance.

A phrase is a template that must be present whole and in order. Its first word alone is its
prefix: texts without it are passed over, and in the others its places are counted.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import ascii_lower, let, written
from .decontamination import NOT_WORD, word_list

BLOCK_END = r"(?<=[.!?;])\s+|\n\s*\n"


@dataclass(frozen=True)
class Notice:
    """A wording and the licence it stands for."""
    label: str
    text: str

    @property
    def words(self) -> list[str]:
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), self.text)
        return [w for w in re.split(NOT_WORD, folded) if w]


#: Sentences that licences ask to be put into a work.
TEMPLATES = [
    Notice("agpl", "under the terms of the GNU Affero General Public License"),
    Notice("apache", "Licensed under the Apache License, Version 2.0"),
    Notice("apache", "you may not use this file except in compliance with the License"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without "
                  "modification, are permitted provided that the following conditions are met"),
    Notice("cc-by", "licensed under CC BY 4.0"),
    Notice("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0"),
    Notice("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                       "International License"),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0"),
    Notice("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                       "International License"),
    Notice("gpl", "licensed under the GNU General Public License, version 3"),
    Notice("gpl", "you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation"),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License"),
    Notice("mit", "Released under the MIT License"),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy "
                  "of this software and associated documentation files"),
    Notice("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
]

#: Phrases that name a licence wherever they stand.
PHRASES = [
    Notice("mit", "mit license"),
    Notice("apache", "apache license"),
    Notice("gpl", "general public license"),
]


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def by_rarity(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """``vocabulary`` from the word in the fewest texts to that in the most; ties by word."""
    held = docs.select(F.explode(F.array_intersect(
        _strings(vocabulary), word_list(ascii_lower(F.col("text"))))).alias("word"))
    found = {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(vocabulary, key=lambda w: (found.get(w, 0), w))


def _places(words: Column, notice: Notice, rank: dict[str, int]) -> Column:
    """Where the phrase's words stand one after another, with its label."""
    phrase = notice.words
    at = F.filter(F.sequence(F.lit(0), F.size(words) - len(phrase)), lambda i: reduce(
        and_, [F.get(words, i + k) == w for k, w in enumerate(phrase)]))
    found = F.transform(at, lambda i: F.struct(i.cast("bigint").alias("word"),
                                               F.lit(notice.label).alias("label")))
    rarest = min(phrase, key=rank.__getitem__)
    return F.when(F.array_contains(words, rarest) & (F.size(words) >= len(phrase)),
                  found).otherwise(F.array().cast("array<struct<word:bigint,label:string>>"))


def license_notices(docs: DataFrame, templates: list[Notice] = TEMPLATES,
                    phrases: list[Notice] = PHRASES, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_words, places, notices) of every row of ``docs``.

    ``places`` are the (word, label) of each phrase, ``word`` counting from 0 over the whole text,
    in order. ``notices`` are the (block, label, containment) of each block that holds
    ``threshold`` of a template's words or more; a block takes its best template, of equally good
    ones the longest. Null and wordless texts have neither. Other columns of ``docs`` are ignored,
    repeated rows are each reported. The wordings are a setting, a few thousand words at most.
    """
    templates = [t for t in templates if t.words]
    phrases = [p for p in phrases if p.words]
    order = by_rarity(docs, sorted({w for n in templates + phrases for w in n.words}))
    rank = {w: i for i, w in enumerate(order)}
    index = []
    for number, notice in enumerate(templates):
        words = sorted(set(notice.words), key=rank.__getitem__)
        needed = max(1, math.ceil(threshold * len(words) - 1e-9))
        index += [(w, i, needed, number, notice.label, words)
                  for i, w in enumerate(words[:len(words) - needed + 1])]
    starts, least = sorted({x[0] for x in index}), min((x[2] for x in index), default=1)
    known = _strings([w for w in order if any(w in x[5] for x in index)])

    def reduced(block: Column) -> Column:
        return F.struct(block.alias("text"), F.array_intersect(
            known, word_list(ascii_lower(block))).alias("words"))

    blocks = F.filter(F.transform(F.split("text", BLOCK_END), reduced), lambda b: (
        F.size(b["words"]) >= least) & F.arrays_overlap(b["words"], _strings(starts)))
    none = F.array().cast("array<struct<text:string,words:array<string>>>")
    judged = docs.select("doc_id", "text", let(word_list(ascii_lower(F.col("text"))), lambda words: (
        F.struct(F.size(words).cast("bigint").alias("n_words"),
                 F.array_sort(F.concat(*[_places(words, p, rank) for p in phrases], F.array().cast(
                     "array<struct<word:bigint,label:string>>"))).alias("places"),
                 F.arrays_overlap(words, _strings(starts)).alias("suspect")))).alias("found"))
    rows = written(judged.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "found.n_words", "found.places",
        F.when(F.col("found.suspect"), blocks).otherwise(none).alias("blocks")), "notices")

    spark = docs.sparkSession
    wanted = spark.createDataFrame(index, "word string, i int, needed int, template int, "
                                          "label string, wanted array<string>")
    listed = rows.select("row", F.posexplode("blocks").alias("at", "block"))
    pairs = listed.select("*", F.posexplode("block.words").alias("j", "word")).join(wanted, "word")
    left = F.least(F.size("wanted") - F.col("i"), F.size("block.words") - F.col("j"))
    shared = F.size(F.array_intersect("wanted", "block.words"))
    best = pairs.where(left >= F.col("needed")).where(shared >= F.col("needed")).groupBy(
        "row", "at").agg(F.max_by(
            F.struct(F.col("block.text").alias("block"), "label", (
                shared / F.size("wanted")).alias("containment")),
            F.struct(shared / F.size("wanted"), F.size("wanted"), -F.col("template"))).alias("best"))
    notices = best.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("at", "best"))).alias("found"))
    return rows.join(notices, "row", "left").select(
        "doc_id", "n_words", "places", F.coalesce(
            F.transform("found", lambda x: x["best"]), F.array().cast(
                "array<struct<block:string,label:string,containment:double>>")).alias("notices"))
