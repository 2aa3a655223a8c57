"""License notices in documents: fixed phrases and an exact set-similarity join with notice templates."""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsentry.llm.tables import in_cells, stored

#: What parts words: ASCII characters other than letters and digits.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Phrases whose words stand for a license wherever they stand in a row.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

class Notice(NamedTuple):
    """A notice's opening sentence, the words that tell it from similar ones, and words that only those others hold."""

    label: str
    text: str
    needed: str
    barred: str = ""


TEMPLATES = [
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met", "redistribution binary"),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc nc 4", "sa nd"),
    Notice("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                           "License", "sharealike 4", "noncommercial"),
    Notice("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", "gnu 3",
           "lesser affero library"),
    Notice("gpl-notice", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation", "gnu",
           "lesser affero library"),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted", "permission fee"),
    Notice("mit-notice", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
                         "software and associated documentation files", "permission charge"),
    Notice("mit-release", "Released under the MIT License", "mit"),
    Notice("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
           "mozilla 2"),
    Notice("unlicense", "This is free and unencumbered software released into the public domain",
           "unencumbered domain"),
]
CONTAINMENT = 0.8


def _phrase(words: str) -> str:
    return f"(?i)(?<!{WORD})" + f"{GAP}+".join(words.split()) + f"(?!{WORD})"


def _words(text: str) -> list[str]:
    kept = "".join(c if c.isalnum() else " " for c in text.lower())
    return kept.split()


def matching_notices(docs: DataFrame, templates: list[Notice] = TEMPLATES) -> DataFrame:
    """(doc_id, order, label, containment) of every template of which a passage holds 0.8 or more of the distinct words.

    The passage must hold all of the template's needed words and none of its barred ones, as licenses of one
    family share more than that part of their notices.

    Passages are blocks of twice the template's words, whatever the line breaks. They start at every half
    of its length, so a notice with up to half as many words added is whole in one of them.

    Whole texts are compared first, as a text holds what its passages hold. Only words that some template
    has count. They are ordered by their frequency in all texts, rarest first. A text that holds enough of a
    template shares a word of the template's prefix, has enough words (length filter), and enough words after
    the first shared one (positional filter). Only texts that hold enough are cut into blocks.
    """
    lengths = [len(_words(notice.text)) for notice in templates]
    wanted = [(notice, list(dict.fromkeys(_words(notice.text)))) for notice in templates]
    universe = sorted({w for _, words in wanted for w in words})
    least = min(ceil(CONTAINMENT * len(words)) for _, words in wanted)
    literal = lambda words: F.array(*[F.lit(w) for w in words])
    split = F.split(F.lower("text"), f"{GAP}+")
    texts = docs.select("doc_id", F.xxhash64("text").alias("order"), "text")
    held = texts.select("doc_id", "order", F.array_intersect(split, literal(universe)).alias("words")).filter(
        F.size("words") >= least)
    held = stored(held, "licenses")
    # the templates' words are few, so their counts can go to the driver
    count = {r["w"]: r["n"] for r in held.select(F.explode("words").alias("w")).groupBy("w").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    rank = lambda word: (count.get(word, 0), word)
    index = []
    for i, (notice, words) in enumerate(wanted):
        words = sorted(words, key=rank)
        need = ceil(CONTAINMENT * len(words))
        index += [(words[at], i, at, len(words), need, words, notice.needed.split()) for at in range(len(words) - need + 1)]
    prefixes = docs.sparkSession.createDataFrame(
        index, "word string, template int, at int, n int, need int, template_words array<string>, needed array<string>")
    ordered = held.select("doc_id", "order", F.array_intersect(
        literal(sorted(universe, key=rank)), F.col("words")).alias("words"))
    first = ordered.filter(F.arrays_overlap("words", literal(sorted({row[0] for row in index})))).select(
        "doc_id", "order", "words", F.posexplode("words").alias("place", "word"))
    pairs = first.join(F.broadcast(prefixes), "word").filter(
        (F.size("words") >= F.col("need"))
        & (1 + F.least(F.col("n") - F.col("at") - 1, F.size("words") - F.col("place") - 1) >= F.col("need")))
    enough = F.size(F.array_intersect("template_words", "words")) >= F.col("need")
    likely = stored(pairs.filter(enough & (F.size(F.array_except("needed", "words")) == 0)).groupBy(
        F.col("doc_id").alias("_doc"), F.col("order").alias("_order")).agg(
        F.collect_set("template").alias("templates")), "licenses")
    again = in_cells(texts, "order", likely, "_order").join(
        likely, (F.col("order") == F.col("_order")) & F.col("doc_id").eqNullSafe(F.col("_doc")))
    words = again.select("doc_id", "order", "templates", F.posexplode(split).alias("place", "word"))
    members = docs.sparkSession.createDataFrame(
        [(w, i, max(1, lengths[i] // 2), 2 * lengths[i])
         for i, (notice, words) in enumerate(wanted) for w in [*words, *notice.barred.split()]],
        "word string, template int, step int, span int")
    # a block is known by its number: it starts at so many steps, and may start before the text
    blocks = words.join(F.broadcast(members), "word").filter(F.array_contains("templates", F.col("template"))).select(
        "doc_id", "order", "template", "word", F.explode(F.sequence(
            F.floor((F.col("place") - F.col("span")) / F.col("step")) + 1,
            F.floor(F.col("place") / F.col("step")))).alias("block"))
    notices = docs.sparkSession.createDataFrame(
        [(i, notice.label, words, notice.needed.split(), notice.barred.split()) for i, (notice, words) in enumerate(wanted)],
        "template int, label string, words array<string>, needed array<string>, barred array<string>")
    held = blocks.groupBy("doc_id", "order", "template", "block").agg(F.collect_set("word").alias("held"))
    return held.join(F.broadcast(notices), "template").filter(
        (F.size(F.array_except("needed", "held")) == 0) & ~F.arrays_overlap("barred", "held")).select(
        "doc_id", "order", "label",
        (F.size(F.array_intersect("words", "held")) / F.size("words")).alias("containment")).filter(
        F.col("containment") >= CONTAINMENT).distinct()


def license_labels(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places of the fixed phrases, first_word and last_word are the first and last of
    their starts, in words from 0 (null without one). `labels` adds those of notice templates found in a
    passage. `score` is the greatest containment of a template, 1 where a phrase stands, else 0. A null
    text is empty; repeated rows are labelled alike.
    """
    text = F.coalesce("text", F.lit(""))
    any_phrase = "(?:" + "|".join(_phrase(p).removeprefix("(?i)") for p in PHRASES) + ")"
    word_count = lambda c: F.regexp_count(c, F.lit(f"{WORD}+")).cast("long")
    found = docs.select(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("order"), word_count(text).alias("n_words"),
        F.regexp_count(text, F.lit("(?i)" + any_phrase)).cast("long").alias("n_base"), text.alias("text"))
    some = F.col("n_base") > 0
    labels = F.array_compact(F.array(*[F.when(some & F.col("text").rlike(_phrase(p)), F.lit(label))
                                       for p, label in PHRASES.items()]))
    base = found.select(
        "doc_id", "order", "n_words", "n_base",
        F.when(some, word_count(F.regexp_extract("text", "(?is)^(.*?)" + any_phrase, 1))).alias("first_word"),
        F.when(some, word_count(F.regexp_extract("text", "(?is)^(.*)" + any_phrase, 1))).alias("last_word"),
        F.array_sort(F.array_distinct(labels)).alias("base"))
    matched = matching_notices(docs).groupBy(F.col("doc_id").alias("_doc"), F.col("order").alias("_order")).agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    both = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    return base.join(matched, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("order") == F.col("_order")), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(both, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return license_labels(spark.read.parquet(f"{data_dir}/documents.parquet"))
