"""Text operators against brute force on small made-up rows, odd ones included."""

import itertools
import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from listwise.llm import line_dedup
from listwise.llm.decontamination import drop_leaked, find_leaks
from listwise.llm.language_id import predict_languages
from listwise.llm.language_model import score_documents
from listwise.llm.licenses import NOTICES, TEXTS, license_templates, scan_licenses
from listwise.llm.line_dedup import dedup_lines, within_edits
from listwise.llm.packing import OpenSequences, pack_documents
from listwise.llm.quality import drop_low_quality, quality_scores
from listwise.llm.sampling import fair_shares, sample_groups
from listwise.llm.simhash import keep_one_of_each, near_duplicates
from listwise.llm.text import tokenizer_file
from listwise.llm.token_counts import apply_edits, token_index
from listwise.llm.tokens import WordEncoder

VOCABULARY = "word_bpe_49k.json"
# Made-up texts: null, empty, blank, one sign, unusual white space, special tokens, a very long one.
ODD = [None, "", " \n ", "!", "a\x1cb\x85c <|endoftext|>x ΑΣ é", "it's we'll İ 12345 x² 가", "word " * 30_000]


def made_docs(spark, texts):
    """Rows with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1.5) for i, t in enumerate(texts)],
                                 "doc_id long, text string, component_id string, score double")


def words_and_end(text):
    """Lower-cased words between ASCII white space, and the end of the text."""
    return [w.lower() for w in (text or "").encode().split()] + [b"\n"]


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def changed(draw, text, most):
    letters = list(text)
    for _ in range(draw.randint(0, most)):
        at = draw.randint(0, len(letters))
        letters[at:at + draw.randint(0, 1)] = draw.choice(["", "q", "é"])
    return "".join(letters)


def test_word_encoder_gives_the_ids_of_the_tokenizer():
    path = tokenizer_file(VOCABULARY)
    texts = [t or "" for t in ODD[:-1]] + ["Mixed CASE, words... and 's signs!!"]
    ids, bounds = WordEncoder(path).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [ids[s:e].tolist() for s, e in zip(bounds, bounds[1:])] == [e.ids for e in expected]


def test_packing_is_gapless_and_keeps_every_token(spark):
    path = tokenizer_file(VOCABULARY)
    rows = pack_documents(made_docs(spark, ODD + ["some words"] * 50), path, capacity=64).collect()
    by_sequence, by_doc = {}, {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        by_doc.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
    for pieces in (*by_sequence.values(), *by_doc.values()):
        end = 0
        for start, length in sorted(pieces):
            assert start == end
            end += length
    assert max(sum(n for _, n in p) for p in by_sequence.values()) <= 64
    assert sum(n for _, n in by_doc[6]) == 30_001 and by_doc[0] == [(0, 1)]


def test_pieces_go_where_they_leave_the_least_room():
    draw, capacity, most = random.Random(6), 50, 5
    bins = OpenSequences(capacity, most, itertools.count())
    spaces, begun = {}, 0  # free space of the open sequences
    for _ in range(3000):
        length = draw.randint(1, capacity)
        sequence, offset = bins.place(length)
        fitting = [space for space in spaces.values() if space >= length]
        if fitting:
            assert capacity - offset == spaces.pop(sequence) == min(fitting)
        else:
            assert (sequence, offset) == (begun, 0)
            begun += 1
        if left := capacity - offset - length:
            if len(spaces) == most:  # the fullest closes; of several, the one opened last
                fullest = min(spaces.values())
                gone = [s for s, space in spaces.items() if space == fullest]
                spaces.pop(gone[-1])
            spaces[sequence] = left


def test_edits_keep_token_counts_exact(spark):
    path, draw = tokenizer_file(VOCABULARY), random.Random(1)
    library, texts, rows = Tokenizer.from_file(path), {}, []
    for i in range(60):
        text = original = " ".join(draw.choice(["the", "edit", "token,", "x" * 40]) for _ in range(draw.randint(0, 400)))
        edits = []
        for _ in range(5):
            start = draw.randint(0, len(text) + 2)
            edits.append((start, start + draw.choice([0, 1, 700]), draw.choice(["", "ab", " new words ", "\n"])))
            text = text[:start] + edits[-1][2] + text[edits[-1][1]:]
        texts[i] = text
        rows.append((i, original, edits))
    rows += [(98, None, None), (99, None, [(0, 0, "ab")])]
    texts |= {98: None, 99: "ab"}
    docs = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:int,stop:int,text:string>>")
    for r in apply_edits(token_index(docs, path), path).collect():
        assert r["text"] == texts[r["doc_id"]]
        assert r["tokens"][1] == len(library.encode(r["text"] or "", add_special_tokens=False).ids)


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(2)
    base = [" ".join(draw.choice("abcdefghij") * 3 for _ in range(60)) for _ in range(12)]
    texts = ODD + [" ".join([*t.split()[:-1], w]) for t in base for w in "xyzx"]
    rows = {r["doc_id"]: r for r in near_duplicates(made_docs(spark, texts)).collect()}
    prints = [rows[i]["fingerprint"] & (1 << 64) - 1 for i in range(len(texts))]
    h = xxhash.xxh64_intdigest("!", 42)
    assert prints[3] == h and prints[:3] == [0, 0, 0]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    docs = made_docs(spark, texts)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(group)


def test_edit_distance_matches_brute_force():
    draw = random.Random(3)
    left = ["".join(draw.choice("abé") for _ in range(draw.randint(1, 12))) for _ in range(500)]
    right = [changed(draw, t, 4) for t in left]
    for most in range(4):
        assert within_edits(pa.array(left), pa.array(right), most).tolist() == [
            edit_distance(a, b) <= most for a, b in zip(left, right)]


@pytest.mark.parametrize("split_rows", [1000, 3])
def test_lines_that_go_have_a_near_one_left_and_those_that_stay_have_none(spark, monkeypatch, split_rows):
    monkeypatch.setattr(line_dedup, "SPLIT_ROWS", split_rows)
    draw = random.Random(3)
    lines = ["".join(draw.choice("abcdefgh") for _ in range(30)) for _ in range(25)]
    lines = [v for t in lines for v in (t, changed(draw, t, 2), changed(draw, t, 4)) if len(v) >= 24]
    lines += ["a line that many others resemble: " + w for w in ("w", "x", "xy", "yz", "zzz", "abcdefg", "bcdefgh", "hijklmn")]
    chain = "abcdefghijklmnopqrstuvwxyz"  # each two edits from the one before
    lines += [chain[:26 - 2 * i] + "0" * 2 * i for i in range(7)]
    kept = {r["doc_id"]: not r["dropped_lines"] for r in dedup_lines(made_docs(spark, lines)).collect()}
    left = [t for i, t in enumerate(lines) if kept[i]]
    for i, t in enumerate(lines):
        near = [other for other in left if edit_distance(other, t) <= 2]
        assert near == [t] if kept[i] else near
    assert sum(kept[len(lines) - 7 + i] for i in range(7)) >= 3


def test_line_dedup_drops_short_repeats_and_keeps_blank_lines_and_other_columns(spark):
    line = "This made-up line repeats in several texts."
    docs = made_docs(spark, [f"{line}\nshort\n\nshort", f"own text\n\n \n{line}\n short", f"{line}\n{line}\nshore",
                             None, ""])
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "dropped_lines"]
    assert {r["doc_id"]: r["text"] for r in result.collect()} == {
        0: f"{line}\nshort\n", 1: "own text\n\n ", 2: "shore", 3: None, 4: ""}


def test_leaks_with_changed_slots(spark):
    item = "Today Anna has 3 apples and gives Bob 2 kg of them while Anna keeps 3 for later in the week"
    same = "Ask: today Maria has 7 apples and gives Tom 5 lb of them while Maria keeps 7 for later in the week."
    kite = "One kite needs 3 sheets of green paper and a third of that in red paper. How many sheets are used up by 3 kites?"
    texts = [same, same.replace("keeps 7", "keeps 8"), f"Before. {item} after", kite.replace("3 kites", "5 kites"), *ODD]
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, None), (None, item), (3, "too short"),
                                       (4, kite)],
                                      "item_id long, text string")
    docs = made_docs(spark, texts)
    found = {(r["doc_id"], r["item_id"]): r["changed"] > 0 for r in find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): True, (1, 1): True, (2, 1): False, (3, 4): True}
    assert drop_leaked(docs, benchmark).count() == len(texts) - 4


def test_numbers_alone_are_no_leak(spark):
    evens = "What comes next: " + " ".join(str(2 * i) for i in range(1, 16))
    table = "Rainfall by station " + " ".join(str(37 * i % 89) for i in range(1, 60))
    names = "Guests: " + ", ".join(f"Mr {chr(65 + i)}{'aeiou'[i % 5]}l" for i in range(26))
    benchmark = spark.createDataFrame([(1, evens), (2, names)], "item_id long, text string")
    texts = [table, f"Puzzle. {evens} and so on", names.replace("l", "n"), f"{names}."]
    found = {(r["doc_id"], r["item_id"], r["changed"]) for r in find_leaks(made_docs(spark, texts), benchmark).collect()}
    assert found == {(1, 1, 0), (3, 2, 0)}


def test_leaks_with_values_of_another_form(spark):
    train = "A train travels 120 km in 2 hours and then 80 km in 1 hour. What is its average speed?"
    gift = "On Monday the teacher Anna gives 4 pens to Bob and then 3 more to Carl before lunch."
    texts = [train.replace("120", "1,200").replace("2 hours", "2.5 hours").replace("80", "95.5"),
             gift.replace("Anna", "Maria Lopez").replace("Bob", "Jean Luc Petit"), "." * 30_000 + " , " * 30_000]
    benchmark = spark.createDataFrame([(1, train), (2, gift)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(made_docs(spark, texts), benchmark).collect()}
    assert found == {(0, 1), (1, 2)}


def test_classifiers_learn_on_small_rows_and_take_odd_ones(spark):
    draw = random.Random(4)
    words = {"en": "the of and with house", "de": "der und nicht haus schön", "fr": "le et une maison être"}
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=30)) + (" !!" * 30 if i % 4 == 0 else ""), lang, int(i % 4 > 0))
            for i, lang in enumerate(draw.choices(list(words), k=300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    found = predict_languages(docs, docs.where("doc_id % 2 = 0")).join(docs, "doc_id")
    assert found.where("lang_pred = lang").count() >= 295
    scores = quality_scores(docs, docs.where("doc_id % 3 > 0")).join(docs, "doc_id")
    assert scores.where("(score > 0.5) = (quality = 1)").count() >= 290
    odd = made_docs(spark, ODD)
    langs = [r["lang_pred"] for r in predict_languages(odd, docs).orderBy("doc_id").collect()]
    assert langs[:4] == ["und"] * 4 and langs[6] in words
    assert drop_low_quality(odd, docs).columns == odd.columns


def test_rare_languages_are_sampled_whole(spark):
    assert fair_shares({"a": 3, "b": 100, "c": 1000}, 63) == {"a": 3, "b": 30, "c": 30}
    rows = [(i, "rare" if i % 1000 == 0 else "en" if i % 3 else "de") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string")
    found = {r["lang"]: r["count"] for r in sample_groups(docs, "doc_id", "lang", 1000).groupBy("lang").count().collect()}
    assert found["rare"] == 6 and all(400 < found[lang] < 600 for lang in ("en", "de"))


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_classifiers_on_documents_they_have_not_seen(spark, data_dir, folder):
    docs, labels = (spark.read.parquet(f"{data_dir}/{folder}/{n}.parquet") for n in ("documents", "labels"))
    seen = F.pmod(F.xxhash64("doc_id"), F.lit(5)) > 0
    found = predict_languages(docs, docs.where(seen)).where(~seen).join(docs.select("doc_id", "lang"), "doc_id")
    found = found.where("lang is not null and lang_pred <> 'und'")
    assert found.where("lang_pred = lang").count() >= 0.97 * found.count() > 0
    scored = quality_scores(docs, labels.where(seen)).where(~seen).join(labels, "doc_id").where("quality is not null")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count() > 0


def test_language_model_beats_word_counts(spark):
    texts = ["ab cd ef gh " * 200, "one two three four " * 150] * 60
    docs = made_docs(spark, [*texts, *ODD[:4]])
    rows = score_documents(docs, F.col("doc_id") % 5 != 1).orderBy("doc_id").collect()
    assert len(rows) == len(texts) + 4
    assert all(r["score"] > r["base_score"] for r in rows[:len(texts)])
    assert [r["n_tokens"] for r in rows[-4:]] == [1, 1, 1, 2]
    assert rows[0]["train_tokens"] == sum(len((t or "").split()) + 1
                                          for i, t in enumerate([*texts, *ODD[:4]]) if i % 5 != 1)


def test_word_counts_of_the_language_model_match_plain_ones(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(["The", "the", "a", "É", "é", "x1"], k=draw.randint(0, 40))
                      + [f"only{i}", f"pair{i // 2}"]) for i in range(60)] + ODD
    learned = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in words_and_end(t))
    total, kinds = sum(learned.values()), len(learned)
    for r in score_documents(made_docs(spark, texts), F.col("doc_id") % 5 != 1).collect():
        own = words_and_end(texts[r["doc_id"]])
        base = sum(math.log10((learned[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in learned for w in own), total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
    assert score_documents(made_docs(spark, ["a b"]), F.lit(False)).first()["n_known"] == 0


def test_licenses_come_from_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", NOTICES["MIT"]), ("a/b/c/x.txt", "Plain words."), ("a/b/d/COPYING", NOTICES["GPL-3.0"]),
        ("a/b/d/e/y.txt", None), ("a/own.txt", f"Title\n{NOTICES['Apache-2.0']}"), ("z.txt", ""), (None, "x")],
        "path string, text string")
    templates = spark.createDataFrame(list(NOTICES.items()), "license string, text string")
    found = {r["path"]: (r["license"], r["declared_in"]) for r in scan_licenses(files, templates).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c/x.txt": ("MIT", "a/LICENSE"),
        "a/b/d/COPYING": ("GPL-3.0", "a/b/d/COPYING"), "a/b/d/e/y.txt": ("GPL-3.0", "a/b/d/COPYING"),
        "a/own.txt": ("Apache-2.0", "a/own.txt"), "z.txt": (None, None), None: (None, None)}


def test_license_texts_headers_and_tags_are_found(spark):
    # Made-up source files around the usual headers.
    apache = ("# Copyright 2020 Some One\n#\n# Licensed under the Apache License, Version 2.0 (the \"License\");\n"
              "# you may not use this file except in compliance with the License.\n"
              "# You may obtain a copy of the License at\n#\n#     http://www.apache.org/licenses/LICENSE-2.0\nimport os\n")
    gpl = ("/* This program is free software: you can redistribute it and/or modify\n"
           " * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation, either version 3 of the License, or\n"
           " * (at your option) any later version. */\nint main() { return 0; }\n")
    mpl = ("// This Source Code Form is subject to the terms of the Mozilla Public\n"
           "// License, v. 2.0. If a copy of the MPL was not distributed with this\n"
           "// file, You can obtain one at https://mozilla.org/MPL/2.0/.\nlet x = 1;\n")
    bsd = "/*\n" + (TEXTS / "BSD-2-Clause.txt").read_text() + "*/\n" + "int unrelated_name = other_value;\n" * 3
    rows = {"h/a.py": (apache, "Apache-2.0"), "h/g.c": (gpl, "GPL-3.0"), "h/m.js": (mpl, "MPL-2.0"),
            "h/b.c": (bsd, "BSD-2-Clause"), "h/s.c": ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
            "h/i.c": ("// SPDX-License-Identifier: ISC\nint x;", "ISC"), "h/t.txt": ("MIT License", "MIT"),
            "h/u.txt": ("MIT", None), "h/v.txt": ("We read the license of this car.", None)}
    for path in TEXTS.glob("*.txt"):
        rows[f"{path.stem}/LICENSE"] = (path.read_text(), path.stem)
        rows[f"{path.stem}/src/x.txt"] = ("Plain words.", path.stem)
    rows["body/LICENSE"] = ((TEXTS / "MIT.txt").read_text().split("\n", 2)[2], "MIT")
    files = spark.createDataFrame([(p, t) for p, (t, _) in rows.items()], "path string, text string")
    templates = spark.createDataFrame(license_templates(), "license string, text string")
    found = {r["path"]: r["license"] for r in scan_licenses(files, templates).collect()}
    assert found == {p: name for p, (_, name) in rows.items()}


@pytest.mark.parametrize("run", [
    lambda d, b: pack_documents(d, tokenizer_file(VOCABULARY)), lambda d, b: near_duplicates(d),
    lambda d, b: dedup_lines(d), lambda d, b: find_leaks(d, b),
    lambda d, b: quality_scores(d, b.selectExpr("item_id as doc_id", "1 as quality")),
    lambda d, b: predict_languages(d, d.withColumn("lang", F.lit("en"))),
    lambda d, b: score_documents(d, F.lit(True)),
    lambda d, b: apply_edits(token_index(d, tokenizer_file(VOCABULARY)).selectExpr(
        "*", "cast(null as array<struct<start:int,stop:int,text:string>>) as edits"), tokenizer_file(VOCABULARY)),
    lambda d, b: scan_licenses(d.selectExpr("'' as path", "text"), b.selectExpr("'x' as license", "text")),
])
def test_empty_tables_give_no_rows(spark, run):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert run(made_docs(spark, ["x"]).limit(0), benchmark).count() == 0
