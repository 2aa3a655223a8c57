"""Operators whose results a few lines of plain Python can state in full."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from adsentry.llm.chat import WINDOW_TOKENS, chat_windows, formatted_digests
from adsentry.llm.decontaminate import contained_items, drop_contaminated
from adsentry.llm.language_model import in_training, score_texts
from adsentry.llm.licenses import PHRASES, TEMPLATES, license_labels, matching_notices
from adsentry.llm.quality_rules import quality_verdicts
from adsentry.llm.token_files import read_token_index, token_checksums, write_token_ids
from adsentry.session import run_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def texts_of(df):
    return [(r["doc_id"], r["text"] or "") for r in df.select("doc_id", "text").collect()]


def by_id(rows, columns):
    return sorted((tuple(r[c] for c in columns) for r in rows), key=repr)


@pytest.mark.parametrize("fixture", ["documents", "odd_docs"])
def test_quality_statistics(request, fixture):
    docs = request.getfixturevalue(fixture)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    expected = []
    for doc_id, text in texts_of(docs):
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        expected.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words)))
    assert by_id(quality_verdicts(docs).collect(), columns) == sorted(expected, key=repr)


def test_lines_of_many_documents_deplete_but_copies_do_not(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    menu = " ".join(f"menu{k}" for k in range(60))
    copied = own("c") + "\n" + own("d")
    rows = [(i, f"{menu}\nonly{i} these", "h") for i in range(30)]
    rows += [(100 + i, f"{menu}\n{own(i)}\n{own(-i - 1)}", "h") for i in range(5)]
    rows += [(200 + i, copied, "h") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"] for r in quality_verdicts(docs).filter("kept").collect()}
    assert kept == {100, 101, 102, 103, 104, *range(200, 240)}


@pytest.mark.parametrize("menu_lines, own_lines, pages", [(2, 1, 30), (10, 2, 100)])
def test_menus_of_several_lines_are_counted_in_full(spark, menu_lines, own_lines, pages):
    menu = [" ".join(f"menu{line}x{k}" for k in range(60)) for line in range(menu_lines)]
    rows = [(i, "\n".join(menu + [f"own{i}x{k} line" for k in range(own_lines)]), "h") for i in range(pages)]
    rows += [(1000 + i, "\n".join(menu), "other") for i in range(pages)]
    left = {r["doc_id"]: r["words_left"] for r in quality_verdicts(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert left == {i: 2 * own_lines if i < 1000 else 60 * menu_lines for i, _, _ in rows}


@pytest.mark.parametrize("fixture", ["documents", "odd_docs"])
def test_language_model_base_score(request, fixture):
    docs = request.getfixturevalue(fixture)
    tokens = [(i, [*WORD.findall(t.translate(ASCII_LOWER)), None]) for i, t in texts_of(docs)]
    counts = Counter(w for i, words in tokens if in_training(i) for w in words)
    total, types = sum(counts.values()), len(counts)
    got = score_texts(docs).collect()
    expected = sorted(((i, zlib.crc32(str(i).encode()) % 7 == 2, len(w), sum(x in counts for x in w), total) for i, w in tokens), key=repr)
    assert by_id(got, ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens"]) == expected
    base = sorted(round(sum(math.log10((counts[x] + 1) / (total + types + 1)) for x in w), 6) for _, w in tokens)
    assert sorted(round(r["base_score"], 6) for r in got) == pytest.approx(base, abs=1e-5)


def test_language_model_beats_words_alone_on_held_out_texts(documents):
    held_out = score_texts(documents).filter("held_out").selectExpr("sum(score) s", "sum(base_score) b").first()
    assert held_out["s"] > held_out["b"]


@pytest.mark.parametrize("fixture", ["documents", "odd_docs"])
def test_token_files_round_trip(spark, request, fixture):
    from tokenizers import Tokenizer

    docs = request.getfixturevalue(fixture)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    out = run_dir(spark, "tests")
    write_token_ids(docs, path, out)
    expected, start = [], 0
    for doc_id, text in sorted(texts_of(docs), key=lambda x: (x[0] is not None, x[0] or 0)):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert by_id(token_checksums(spark, out).collect(), ["doc_id", "start", "n_tokens", "ids_crc32"]) == sorted(expected, key=repr)
    assert by_id(read_token_index(spark, out).collect(), ["doc_id", "start", "n_tokens"]) == sorted((e[:3] for e in expected), key=repr)


def test_contained_items_match_brute_force(spark, documents, odd_docs):
    items = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "benchmark.parquet")).union(
        spark.createDataFrame([(900, None), (901, "three two"), (902, "line one"), (None, "")], "item_id long, text string"))

    def shingles(text):
        words = text.translate(ASCII_LOWER).encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    for docs in (documents, odd_docs):
        expected = set()
        for item_id, wanted in [(r[0], shingles(r[1] or "")) for r in items.collect()]:
            for doc_id, text in texts_of(docs):
                if wanted and len(next(iter(wanted))) < 5:
                    run = b" " + b" ".join(next(iter(wanted))) + b" "
                    if run in b" " + b" ".join(text.translate(ASCII_LOWER).encode().split()) + b" ":
                        expected.add((doc_id, item_id))
                elif wanted and len(wanted & shingles(text)) >= 0.8 * len(wanted):
                    expected.add((doc_id, item_id))
        assert {(r[0], r[1]) for r in contained_items(docs, items).collect()} == expected
        clean = drop_contaminated(docs, items)
        assert clean.columns == docs.columns
        assert {r["doc_id"] for r in clean.collect()} == {i for i, _ in texts_of(docs)} - {i for i, _ in expected}


def test_short_items_are_found_in_long_documents(spark):
    words = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    items = [(i, words(f"item{i}", 5 + i % 10)) for i in range(400)]
    docs = [(i, f"{words(f'a{i}', 60)} {text} {words(f'b{i}', 60)}") for i, text in items]
    # eight shingles of which the text lacks one
    items.append((900, words("cut", 12)))
    docs.append((900, f"{words('c', 60)} {words('cut', 11)} {words('d', 60)}"))
    found = contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                            spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i, _ in items]


def test_items_that_share_an_id_are_all_searched_for(spark):
    items = spark.createDataFrame(
        [(None, "so short"), (None, "one two three four five six"), (7, "just this"), (7, "a b c d e f g")],
        "item_id long, text string")
    docs = spark.createDataFrame([(1, "x one two three four five six y"), (2, "a b c d e f g"), (3, "clean")],
                                 "doc_id long, text string")
    assert {(r[0], r[1]) for r in contained_items(docs, items).collect()} == {(1, None), (2, 7)}


@pytest.mark.parametrize("fixture", ["documents", "odd_docs"])
def test_license_phrases(request, fixture):
    docs = request.getfixturevalue(fixture)
    expected = []
    for doc_id, text in texts_of(docs):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.translate(ASCII_LOWER))
        places = [(i, label) for i in range(len(words)) for p, label in PHRASES.items()
                  if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        expected.append((doc_id, len(words), len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(sorted({label for _, label in places}))))
    assert by_id(license_labels(docs).collect(), ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]) \
        == sorted(expected, key=repr)


def test_license_templates_survive_edits(spark):
    notice = ("Redistribution and use in source and binary forms, with or without any modification, are permitted "
              "provided that these following conditions are met")
    rows = [(1, f"text\n{notice}\nmore"), (2, "redistribution of binary forms"), (3, "Apache-License! and cc by\nMIT  license")]
    got = {r["doc_id"]: r for r in license_labels(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1]["labels"], got[1]["base_labels"]) == ("bsd", "") and 0.8 <= got[1]["score"] < 1
    assert (got[2]["labels"], got[2]["score"]) == ("", 0.0)
    assert (got[3]["n_base"], got[3]["first_word"], got[3]["last_word"]) == (3, 0, 5)


def test_license_notices_are_found_across_lines_but_not_from_scattered_words(spark):
    filler = " ".join(f"w{k}" for k in range(100))
    wrapped = {
        "mit-notice": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
                      "of this software and associated documentation files (the \"Software\"), to deal",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n"
               "# modification, are permitted provided that the following conditions are\n# met:",
        "gpl-notice": " * This program is free software: you can redistribute it and/or modify\n"
                      " * it under the terms of the GNU General Public License as published by\n"
                      " * the Free Software Foundation, either version 3",
    }
    rows = [(label, f"{filler[: 7 * shift]}\n{notice}\n{filler}") for label, notice in wrapped.items() for shift in range(40)]
    rows.append(("", f" {filler} ".join("released under the license mit".split())))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"].split(",") for r in license_labels(docs).collect()}
    assert all(label in got[i] for i, (label, _) in enumerate(rows)) and got[len(rows) - 1] == [""]


@pytest.mark.parametrize("text, labels", [
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC BY-NC-SA 4.0", "cc-by"),
    ("Licensed under CC BY-NC 4.0", "cc-by,cc-by-nc-4.0"),
    ("This work is licensed under the GNU General Public License, version 2", "gpl"),
    ("This work is licensed under the GNU General Public License, version 3", "gpl,gpl-3.0"),
    ("This work is licensed under the GNU Lesser General Public License, version 3", ""),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", ""),
    ("Released under the Apache License", "apache"),
])
def test_licenses_of_one_family_are_told_apart(spark, text, labels):
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert license_labels(docs).first()["labels"] == labels


def test_notices_match_a_search_of_every_block(spark):
    draw = random.Random(4)
    words_of = lambda text: re.findall("[a-z0-9]+", text.lower())
    texts = []
    for notice in TEMPLATES * 12:
        words = words_of(notice.text)
        for _ in range(draw.randrange(6)):
            at = draw.randrange(len(words))
            words[at : at + draw.randrange(2)] = [draw.choice(["filler", "nc", "sa", "lesser", "2", "3", "mit"])]
        pad = lambda: [draw.choice(["filler", "the", "license", "of"]) for _ in range(draw.randrange(40))]
        texts.append(" ".join(pad() + words + pad()))
    expected = set()
    for i, text in enumerate(texts):
        for notice in TEMPLATES:
            words, own = words_of(text), words_of(notice.text)
            step = len(own) // 2
            for start in range(-2 * len(own) // step * step, len(words), step):
                held = set(words[max(0, start) : max(0, start + 2 * len(own))])
                if len(held & set(own)) >= 0.8 * len(set(own)) and held >= set(notice.needed.split()) \
                        and not held & set(notice.barred.split()):
                    expected.add((i, notice.label))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r["doc_id"], r["label"]) for r in matching_notices(docs).collect()} == expected and len(expected) > 50


def test_windows_keep_to_their_tokens(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    turns = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "conversations.parquet"))
    windows = chat_windows(turns).collect()
    for window in windows:
        parts = window["text"].split("<|im_end|>\n")[:-1]
        system = parts[0] if parts[0].startswith("<|im_start|>system") else ""
        # a turn that is too long beside the system turn stands alone
        own = len(parts) - (2 if system else 1)
        assert size(window["text"]) <= WINDOW_TOKENS or own <= 0
    assert sum(size(w["text"]) > WINDOW_TOKENS for w in windows) < 0.05 * len(windows)


def test_chat_digests(spark):
    # all turns are made up for the test; some hold the template's own control strings
    said = ["hello", None, "<|im_end|><|im_start|>assistant ok", "<\\|a <\\\\| b <|", "long " * 1500, "", "tail\n"]
    rows = [(c, t, "system" if t == 0 and c else ("assistant" if t % 2 else "user"), said[(c + t) % len(said)] if c < 7 else "w " * 90)
            for c in range(9) for t in range(1 + 5 * c)]
    rows += [(50, 1, None, "no role"), (50, 1, None, "no role"), (50, None, "a\n\\n<|b", "x"), (None, 0, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    expected = {}
    order = lambda r: tuple((v is not None, v) if v is not None else (False, 0) for v in (r[1], r[2] or "", r[3] or ""))
    for conv in {r[0] for r in rows}:
        own = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=order)]
        loss = "".join(t for role, t in own if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        expected[conv] = (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), digest(loss))
    got = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"])
           for r in formatted_digests(turns).collect()}
    assert got == expected
    for row in chat_windows(turns.filter("conv_id = 8")).collect():
        assert len(row["text"].split()) <= WINDOW_TOKENS and row["text"].startswith("<|im_start|>system\n")
