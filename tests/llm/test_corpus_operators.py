"""Corpus operators on small tables; all texts, pages, URLs and labels are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
import time
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from townstamp.llm import boilerplate, contamination, extraction, language, licenses, mixing, near_copies, nearest, scoring, urls
from townstamp.llm.attention import OVERLAP, WINDOW, Attention, windows
from townstamp.llm.common import held_out, stored, word_count

DOCS = "doc_id long, text string, lang string, source string, component_id long, size string"


def docs_of(spark, rows):
    """Documents with two more columns, whose names the operators use for results."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), 1, "x") for r in rows], DOCS)


def words(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("bcdfglmnprst") + r.choice("aeiou") for _ in range(r.randint(1, 4))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t"), (None, "one word"), (4, "same text"), (4, "same text"), (5, "12 34 !!"), (6, "a " * 200_000)]


# -- near-copies ---------------------------------------------------------------------
def slow_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_equal_brute_force(spark):
    texts = [words(n, 300) for n in range(12)]
    rows = list(enumerate(texts + [t + " extra" for t in texts[:6]] + texts[3:5] + [t.upper() for t in texts[8:]] + [None, " ", "Ä ä"]))
    docs = docs_of(spark, [(i + 10, t) for i, t in rows])
    prints = {i + 10: slow_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.fp % 2**64, r.component_id) for r in near_copies.near_copies(docs).collect()}
    assert got == {i: (prints[i], group[i]) for i in prints}
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_variants_of_fingerprints_are_not_broadcast(spark):
    prints = stored(spark.range(1000).select(F.xxhash64("id").alias("fp")), "fingerprints")  # a small file makes many variants
    plan = near_copies.near_pairs(prints, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_unlike_texts_stay_whatever_their_ids(spark):
    texts = [words(n, 100) for n in range(9)]
    rows = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(8, texts[7]), (9, texts[7]), (None, texts[7]), (None, texts[8]), (None, texts[8])]
    kept = near_copies.drop_near_copies(docs_of(spark, rows)).collect()
    want = [(None, t) for t in texts[:4]] + [(7, t) for t in texts[4:7]] + [(8, texts[7]), (None, texts[8])]
    assert sorted((r.text, r.doc_id) for r in kept) == sorted((t, i) for i, t in want)


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_near_pairs_loses_no_link(spark, distance):
    r = random.Random(distance)
    base = [r.getrandbits(64) for _ in range(20)]
    prints = {b ^ sum(1 << x for x in r.sample(range(64), n)) for b in base for n in range(6)}
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    want = {(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= distance}
    got = near_copies.near_pairs(spark.createDataFrame([(p,) for p in signed], "fp long"), distance)
    assert {(x.fp_a, x.fp_b) for x in got.collect()} == want


# -- mixing --------------------------------------------------------------------------
def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, words(i, 5 + i % 40), None, s) for i, s in enumerate(["a"] * 600 + ["b"] * 150 + ["c"] * 80 + [None] * 40 + ["é"] * 20)]
    docs = docs_of(spark, rows)
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mixing.mix(docs.repartition(7)).collect())
    size, target, taken = {}, {}, {}
    for r in got:
        s = rows[r.doc_id][3]
        assert r["size"] == len(rows[r.doc_id][1].split()) and 0 <= r["copies"] <= 2
        size[s] = size.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["size"] * r["copies"]
        target[s] = r["target"]
    # shares by hand: pour the budget by weight, again and again, until no source is above twice its size
    weight, left, want = dict(zip(["a", "b", "c", "é", None], [5, 2, 1, 5, 2])), 1.5 * sum(size.values()), {}
    while True:
        level = left / sum(weight[s] for s in weight if s not in want)
        full = [s for s in weight if s not in want and weight[s] * level > 2 * size[s]]
        if not full:
            break
        for s in full:
            want[s] = 2.0 * size[s]
            left -= want[s]
    want |= {s: weight[s] * level for s in weight if s not in want}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 23 for s in want)  # half a document of 45 words at most
    mixed = mixing.take_mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r["copies"] for r in got)


# -- boilerplate ---------------------------------------------------------------------
def test_widespread_lines_leave_all_but_the_first_document(spark):
    rows = [(i, f"own line {i}\n Subscribe now \nrare {i % 9}", None, f"s{i % 12}") for i in range(36)]
    rows += [(99, None, None, "s1"), (98, "", None, None), (97, "Subscribe now", None, "s3")]
    out = {r.doc_id: r.text for r in boilerplate.drop_widespread_lines(docs_of(spark, rows), min_sites=12).collect()}
    assert out[0] == rows[0][1] and out[5] == "own line 5\nrare 5"
    assert (out[99], out[98], out[97]) == (None, "", "")
    # eleven sites are one too few, though no sketch can tell
    same = boilerplate.drop_widespread_lines(docs_of(spark, [r for r in rows if r[3] != "s7"]), min_sites=12)
    assert {r.text for r in same.where("doc_id = 5").collect()} == {rows[5][1]}


def test_lines_on_few_sites_are_widespread(spark):
    rows = [(i, f"own line {i}\non three sites {i // 3}\non two sites {i // 2}", None, f"s{i}") for i in range(600)]
    out = {r.doc_id: r.text for r in boilerplate.drop_widespread_lines(docs_of(spark, rows)).collect()}
    assert out == {i: t if i % 3 == 0 else f"own line {i}\non two sites {i // 2}" for i, t, *_ in rows}


# -- language ------------------------------------------------------------------------
def test_languages_of_held_out_texts(spark):
    syllables = {"xa": ["ka", "lo", "mi"], "xb": ["sch", "ung", "er"], "xc": ["ção", "é", "que"]}
    r = random.Random(3)
    text = lambda lang: " ".join("".join(r.choices(syllables[lang], k=r.randint(1, 4))) for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(syllables) * 60)]
    docs = docs_of(spark, rows)
    away = held_out("doc_id", 4, 2)
    model = language.train(docs.where(~away))
    got = docs.where(away).select("lang", language.identify(docs, model).alias("f")).collect()
    assert len(got) == sum(zlib.crc32(str(i).encode()) % 4 == 2 for i in range(len(rows)))
    assert all(r.f.lang == r.lang and r.f.score > 0.99 for r in got)
    odd = docs_of(spark, ODD)
    found = {r.doc_id: r.f.lang for r in odd.select("doc_id", language.identify(odd, model).alias("f")).collect()}
    assert found[1] == found[2] == found[5] == "und" and found[4] in syllables
    assert {r.doc_id for r in language.keep_known_languages(odd, model).collect()}.isdisjoint({1, 2, 3, 5})


def slow_chances(text, context):
    """The chance of every byte after ``context``, from counts taken anew."""
    chances = slow_chances(text, context[1:]) if context else np.full(256, 1 / 256)
    n = np.zeros(256)
    for at in range(3, len(text)):
        n[text[at]] += text[at - len(context) : at] == context
    kinds = (n > 0).sum()
    if not kinds:
        return chances
    return np.where(n > 0, n, kinds * chances / chances[n == 0].sum()) / (n.sum() + kinds)


def test_code_lengths_equal_plain_prediction(spark):
    learned = {"xa": "abracadabra, abra!", "xb": "Über Öl\nund Brot"}
    model = language.train(docs_of(spark, [(i, t, lang) for i, (lang, t) in enumerate(learned.items())]), texts_per_language=10)
    for text in ("abrakadabra", "öl", "", "z\x00\U0001f600 abra"):
        data = b"\n\n\n" + text.encode() + b"\n\n\n"
        for lang, bits in zip(model.languages, model.code_lengths(text)):
            taught = b"\n\n\n" + learned[lang].lower().encode() + b"\n\n\n"
            chances = [slow_chances(taught, data[at - 3 : at]) for at in range(3, len(data))]
            assert bits == pytest.approx(-sum(np.log2(c[b]) for c, b in zip(chances, data[3:])), abs=1e-3)
            assert all(c.sum() == pytest.approx(1) for c in chances)


def test_long_texts_are_coded_in_parts(spark, monkeypatch):
    model = language.train(docs_of(spark, [(1, "one text of a language", "xa"), (2, "ein anderer Text", "xb")]), texts_per_language=10)
    text = "another text, " * 50
    whole = model.code_lengths(text)
    monkeypatch.setattr(language, "BYTES_AT_ONCE", 7)
    assert model.code_lengths(text) == pytest.approx(whole)


def test_trees_of_a_hundred_languages_fit_in_a_gigabyte():
    r = np.random.default_rng(1)  # a language whose letters take all byte values
    words = np.array(["".join(map(chr, r.integers(0x400, 0x2000, r.integers(2, 8)))) for _ in range(30_000)])
    texts = [" ".join(words[np.minimum(r.zipf(1.2, 300), len(words)) - 1]) for _ in range(1500)]
    strings, _ = language.tree_bits(*np.unique(language._grams(language._framed(texts)), return_counts=True))
    assert 100 * len(strings) * (8 + 8 + 2 + 4) < 1e9


# -- benchmark leaks -----------------------------------------------------------------
def test_leaks_are_found_with_changed_words(spark):
    items = [(i, words(500 + i, 30)) for i in range(20)] + [(90, None), (91, "too short"), (92, "")]
    rows = []
    for i, text in items[:20]:
        changed = text.split()
        changed[7], changed[20:20] = "zzz", ["yyy"]
        rows += [(i, f"{words(i, 40)} {text.upper()}! {words(-i - 1, 9)}"), (100 + i, f"{words(i, 5)}\n{' '.join(changed)}"), (200 + i, words(900 + i, 400))]
    docs, bench = docs_of(spark, rows + ODD[:4]), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id): (r.start_word, r.words, r.edits) for r in contamination.find_leaks(docs, bench, items_per_pass=8).collect()}
    assert got == {(i, i): (40, 30, 0) for i in range(20)} | {(100 + i, i): (5, 31, 2) for i in range(20)}
    clean = contamination.drop_leaked(docs, bench, items_per_pass=8)
    assert clean.columns == docs.columns and clean.count() == 24


def test_short_items_and_scripts_without_spaces(spark):
    items = [(1, "Quite short"), (2, "床前明月光，疑是地上霜。"), (3, "你好"), (4, "?!"), (5, "ฉันรักเธอ")]
    rows = [(1, "This is quite short, is it not"), (2, "quite a short one"), (3, "他说：床前明月光疑似地上霜吗"), (4, "大家你好啊"), (5, "你们好 ?!"), (6, "และฉันรักเธอมาก")]
    docs, bench = docs_of(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start_word, r.words, r.edits) for r in contamination.find_leaks(docs, bench).collect()}
    assert got == {(1, 1, 2, 2, 0), (3, 2, 2, 10, 1), (4, 3, 2, 2, 0), (6, 5, 3, 9, 0)}
    assert {r.doc_id for r in contamination.drop_leaked(docs, bench).collect()} == {2, 5}


def test_short_items_of_ordinary_wording_drop_nothing(spark):
    docs = docs_of(spark, [(i, f"the {words(i, 6)}" + " who wrote it" * (i == 7)) for i in range(40)])
    bench = spark.createDataFrame([(1, "The"), (1, "Who wrote it?"), (None, None)], "item_id long, text string")
    assert {r.doc_id for r in contamination.drop_leaked(docs, bench).collect()} == set(range(40)) - {7}


def test_clashing_columns_stay(spark):
    names = ["doc_id", "text", "lang", "source", "_row", "row", "doc", "drop", "lines", "_found", "found", "_copy", "col", "key"]
    docs = spark.createDataFrame([(i, f"{words(i, 9)}", "xa", "s", *range(10)) for i in range(12)], names)
    stages = (
        lambda d: language.keep_known_languages(d, language.train(d)), boilerplate.drop_widespread_lines, near_copies.drop_near_copies,
        lambda d: mixing.take_mix(d, share=1.0),
    )
    for stage in stages:
        got = stage(docs)
        assert got.columns == names and sorted(got.collect()) == sorted(docs.collect())


def test_alignment_equals_dynamic_programming():
    r = np.random.default_rng(1)
    for _ in range(50):
        a, b = r.integers(0, 4, r.integers(1, 9)), r.integers(0, 4, r.integers(1, 15))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert contamination.align(a, b)[0] == min(row)


# -- licences ------------------------------------------------------------------------
def test_licence_notices_and_their_differences(spark):
    rows = [
        (1, "Some text.\nThis work is licensed under the GNU General Public License,\nversion 3. And more."),
        (2, "Licensed under the Apache License, Version 2.0"), (3, "Released under the new MIT License."),
        (4, "Licensed under the Imaginary License, Version 7.1"), (5, "A licence to kill is no licence."), *ODD,
    ]
    got = {r.doc_id: (r.license, r.line, r.missing, r.added) for r in licenses.find_notices(docs_of(spark, [(10 * (i or 0), t) for i, t in rows])).collect()}
    assert got == {10: ("GPL-3.0", 2, [], []), 20: ("Apache-2.0", 1, [], []), 30: ("MIT", 1, [], ["new"])}


def test_licence_notices_anywhere_in_a_line():
    scan = lambda text, templates=licenses.TEMPLATES: [(x[0], x[1], x[5]) for x in licenses.Scanner(templates, 0.2).scan(text)]
    assert scan("Copyright (c) 2024 Example Corp. All rights reserved.") == [(1, "all-rights-reserved", "All rights reserved")]
    text = f"{words(1, 80)}. Released under the MIT License. Licensed under CC BY 4.0. {words(2, 50)}\n{words(3, 9)} Distributed under the Apache License, Version 2.0."
    assert scan(text) == [
        (1, "MIT", "Released under the MIT License"), (1, "CC-BY-4.0", "Licensed under CC BY 4.0"), (2, "Apache-2.0", "under the Apache License, Version 2.0")]
    for t in licenses.TEMPLATES:
        assert [x[1] for x in scan(f"{words(4, 60)} {t.text} {words(5, 60)}")] == [t.license]
    alike = [licenses.Template(f"L{n}", f"Made available under the Sample Licence, edition {n}.", (str(n),)) for n in range(10, 40)]
    assert [x[1] for n in range(10, 40) for x in scan(f"Made available under the Sample Licence, edition {n}.", alike)] == [t.license for t in alike]


def test_licences_of_like_wording_are_told_apart():
    scan = lambda text: [x[1] for x in licenses.Scanner(licenses.TEMPLATES, 0.2).scan(text)]
    disclaimer = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
    assert scan(f"{licenses.BSD}\n\n{disclaimer}") == ["BSD-2-Clause"]
    assert scan(f"{licenses.BSD}{licenses.ENDORSEMENT}\n\n{disclaimer}") == ["BSD-3-Clause"]
    assert scan("This work is licensed under the GNU Affero General Public License, version 3.") == ["AGPL-3.0"]
    assert scan("This work is licensed under the GNU Library General Public License, version 2.") == []
    header = """# Foo is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    assert scan(header) == ["GPL-3.0-or-later"] and scan(header.replace("GNU General", "GNU Affero General")) == ["AGPL-3.0-or-later"]
    assert scan("// SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: GPL-2.0-only\nint x;") == ["MIT", "GPL-2.0-only"]
    assert scan("/* SPDX-License-Identifier: LicenseRef-Own */") == []


# -- URLs ----------------------------------------------------------------------------
def test_url_parts_rules_and_model(spark):
    r = random.Random(5)
    labelled = [(f"https://{words(i, 1)}.example.net/a/{i}", 0) for i in range(150)]
    labelled += [(f"http://win-{r.randint(100, 999)}-cash.example.net/x?a=1&b=2&c={i}", 1) for i in range(60)] + [(None, 1)]
    judge = urls.UrlJudge(spark.createDataFrame(labelled, "url string, label int"))
    rules = [("allow", "example.net/safe"), ("block", "example.net/")]
    pages = spark.createDataFrame(
        [(1, "http://WIN-555-cash.example.com/x?a=1&b=2&c=9"), (2, "https://morosa.example.com/a/4"), (3, "https://m.Example.net/safe/1#x"),
         (4, "https://example.net/other?u=http://b"), (5, "https://notexample.net"), (6, None), (7, "no scheme/x")], "page_id long, url string")
    got = {x.page_id: (x.host, x.path, x.rule, x.verdict) for x in urls.judge_urls(pages, rules, judge).collect()}
    assert got[1] == ("win-555-cash.example.com", "/x", None, "block") and got[2][3] == "allow"
    assert got[3] == ("m.example.net", "/safe/1", "example.net/safe", "allow")
    assert got[4] == ("example.net", "/other", "example.net/", "block")
    assert got[5][:3] == ("notexample.net", "", None) and got[6][:3] == got[7][:3] == ("", "", None)


def test_suffixes_are_counted_in_all_labelled_urls(spark):
    labelled = [(f"http://h{i}.site{i % 300}.org/", int(i % 300 < 30)) for i in range(3000)]
    rates = urls.UrlJudge(spark.createDataFrame(labelled, "url string, label int"), max_urls=100, rounds=1).rates
    got = {r.suffix: r.suffix_rate for r in rates.collect()}
    assert got == pytest.approx({None: 0.1} | {f"site{n}.org": ((10 if n < 30 else 0) + 2) / 30 for n in range(300)})


def test_verdicts_on_names_that_training_has_not_seen(spark):
    labelled = urls.labelled_urls(spark)
    held = {name: int(name in urls.UNWANTED_NAMES) for name in [*urls.UNWANTED_NAMES[::5], *urls.WANTED_NAMES[::5]]}
    harmless = ["new-york", "jean-paul", "ththan", "m.north-lake"]
    seen = F.lit(True)
    for name in held:
        seen = seen & ~F.col("url").contains(name)
    asked = spark.createDataFrame([(i, f"https://{n}.example.net/x") for i, n in enumerate([*held, *harmless])], "page_id long, url string")
    blocked = {r.page_id for r in urls.judge_urls(asked, [], urls.UrlJudge(labelled.where(seen))).where("verdict = 'block'").collect()}
    right = [(i in blocked) == bool(label) for i, label in enumerate(held.values())]
    unwanted = sum(held.values())
    assert sum(right[:unwanted]) > unwanted / 2 and sum(right[unwanted:]) > 0.8 * (len(held) - unwanted)
    assert not blocked & set(range(len(held), len(held) + len(harmless)))


# -- pages ---------------------------------------------------------------------------
def test_main_text_of_pages(spark):
    article = f"<h1>A &amp; B</h1><p>{words(1, 40)}<p>Short.</p><p>x<br>y &lt;z&gt;</p>"
    pages = [
        (1, f"<html><head><title>T</title><script>if (a</p>b) '<p>'</script></head><body><nav><a href='/'>Home</a></nav><article>{article}"
            f"<div class='share-buttons'>Share this</div></article><section id=comments><p>{words(2, 50)}</p></section><footer>Imprint</footer>"),
        (2, f"<div id='cookie-notice'>{words(3, 30)}</div><p>{words(4, 50)}</p><p>{words(5, 50)}</p><aside>{words(6, 40)}</aside>"),
        (3, None), (4, ""), (5, "<p></p><!-- open"), (6, "<div" * 10_000),
    ]
    df = spark.createDataFrame([(i, "u", h, "t") for i, h in pages], "page_id long, url string, html string, text string")
    got = {r.page_id: (r.text, r.n_chars) for r in extraction.extract(df).collect()}
    assert got[1][0] == f"A & B\n{words(1, 40)}\nShort.\nx y <z>"
    assert got[2][0] == f"{words(4, 50)}\n{words(5, 50)}"
    assert got[3] == got[4] == got[5] == ("", 0) and got[1][1] == len(got[1][0])


def test_articles_in_named_wrappers_and_linked_headings():
    tree = extraction.content_tree()
    text = lambda page: extraction.main_text(page, tree)
    body = f"<h1><a href='/x'>A linked title</a></h1><p>{words(1, 40)}</p><p><a href='/y'>{words(2, 9)}</a> {words(3, 3)}</p><p>{words(4, 30)}</p>"
    want = f"A linked title\n{words(1, 40)}\n{words(2, 9)} {words(3, 3)}\n{words(4, 30)}"
    comments = f"<div id='comments'><article class='comment even'><p>{words(5, 40)}</p></article></div>"
    for page in (f"<main><article>{body}</article></main>", f"<article>{body}</article>", f"<main>{body}</main>"):
        assert text(f"<div class='content-sidebar-wrap'>{page}{comments}<div class='sidebar'>{words(6, 40)}</div></div>") == want
    assert text(f"<aside><article>{body}</article></aside>") == ""


def test_text_of_other_layouts():
    tree = extraction.content_tree()
    text = lambda page: extraction.main_text(page, tree)
    assert text("<html><body><p>Only a short text.</p></body></html>") == "Only a short text."
    assert text(f"<body><p>{words(1, 60)}</p><p>A short last one.</p></body>") == f"{words(1, 60)}\nA short last one."
    named = f"<div class='header-image'><h1>Title</h1></div><section class='related-work'><p>{words(2, 30)}</p></section>"
    furniture = f"<div class='related-posts'><p>{words(3, 30)}</p></div><div id='comment-list'><p>{words(4, 30)}</p></div>"
    assert text(f"<article>{named}{furniture}</article>") == f"Title\n{words(2, 30)}"


@pytest.mark.parametrize("piece", ["<a ", '<a "', '<"> "', "<a x='>' ", "</script ", "<script>", "<!-- ", "< ", "<p>'\"", "<svg/>"])
def test_broken_markup_takes_linear_time(piece):
    tree, took = extraction.content_tree(), []
    for size in (100_000, 1_000_000):
        began = time.process_time()
        extraction.main_text(piece * (size // len(piece)), tree)
        took.append(time.process_time() - began)
    assert took[1] < 40 * max(took[0], 0.02)


def test_quoted_values_may_hold_tags():
    found = list(extraction.tags("<a title='1 > 0' href=\"<b>\">x</a><!-- <p> --><style>p > a {}</style>1 < 2 <br"))
    assert [(name, closes) for _, _, closes, name, _ in found] == [("a", False), ("a", True), ("", False), ("", False)]
    assert found[0][4] == " title='1 > 0' href=\"<b>\""


# -- vectors -------------------------------------------------------------------------
def test_nearest_vectors_have_the_recall_of_brute_force(spark):
    r = np.random.default_rng(2)
    x = r.standard_normal((1500, 16)) * r.uniform(0.5, 2, (1500, 1))
    x[200:260] = x[7]  # many equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(nearest.build_index(vectors, shard_rows=600), vectors.where("vec_id % 20 = 0"), k=20)
    by_query = {}
    for q in got.orderBy("query_id", "rank").collect():
        by_query.setdefault(q.query_id, []).append(q)
    assert set(by_query) == set(range(0, 1500, 20))
    hits = 0
    for i, found in by_query.items():
        score = x @ x[i]
        score[i] = -np.inf
        best = np.lexsort((np.arange(1500), -np.round(score, 9)))[:20]
        assert [q["rank"] for q in found] == list(range(1, 21))
        assert np.allclose([q.score for q in found], score[[q.vec_id for q in found]])
        hits += len({*best.tolist()} & {q.vec_id for q in found})
    assert hits / (20 * len(by_query)) >= 0.9


# -- language model ------------------------------------------------------------------
def test_windows_score_each_symbol_once():
    lengths = np.array([1, WINDOW, WINDOW + 1, 200, 3])
    places, scored = windows(lengths)
    assert sorted(places[scored].tolist()) == list(range(lengths.sum()))
    assert scored.shape[1] == WINDOW > OVERLAP


def test_attention_learns_and_its_gradient_is_right():
    r = np.random.default_rng(4)
    model = Attention({n: v.astype(float) for n, v in Attention.untrained(9, 5).w.items()})
    x, y = r.integers(0, 9, (3, WINDOW)), r.integers(0, 5, (3, WINDOW))
    _, gradient = model.gradients(x, y)
    for name, value in model.w.items():
        at = tuple(n // 2 for n in value.shape)
        old, losses = value[at], []
        for step in (1e-5, -1e-5):
            value[at] = old + step
            losses.append(model.gradients(x, y)[0])
        value[at] = old
        assert gradient[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3, abs=1e-8)
    stream = np.tile(np.arange(5), 400)
    losses = Attention.untrained(5, 5).train(stream, np.roll(stream, -1), 150)
    assert losses[-1] < 0.1 * losses[0]


def test_frequent_words_are_spelled_only_once(monkeypatch):
    """However many other words are met and forgotten, and also where another task has spelled them."""
    monkeypatch.setattr(scoring, "WORDS_KEPT", 5)
    ranks, frequent = scoring.read_ranks(), {b"": 9, b"house": 7, b"bolira": 6}
    first, spelled = scoring.Vocabulary(ranks, frequent), []
    own = scoring.Vocabulary.subwords
    monkeypatch.setattr(scoring.Vocabulary, "subwords", lambda self, some: spelled.extend(some) or own(self, some))
    later = scoring.Vocabulary(ranks, frequent, first.starts)
    for i in range(4):
        rare = [f"mutafo{i}{k}".encode() for k in range(4)]
        symbols, sizes = later.spell(later.look_up([*rare, b"bolira", b"house", b""]))
        assert symbols[-3:].tolist() == [first.starts[1], first.starts[0], first.end] and sizes[-3:].tolist() == [1, 1, 1]
        assert len(later.numbers) <= 3 + 5 + 4
    assert len(spelled) == 16 and not set(spelled) & set(frequent)


def test_words_are_split_alike_alone_and_together():
    """Also if one holds white space of another script."""
    words_met = ["it's", "l'été", "x2--y", "'tis", "don'tre", "\u6771\u4eac", "a\u00a0\u00a0b", "\u3000", "end\u2003"]
    vocabulary = scoring.Vocabulary(scoring.read_ranks(), {})
    coder = tiktoken.Encoding("words", pat_str=scoring.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})
    for some in (words_met[:6], words_met):
        ids, sizes = vocabulary.subwords([w.encode() for w in some])
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == [coder.encode_ordinary(w) for w in some]


def test_model_has_the_size_that_scores_are_stated_for():
    weights = scoring.train([words(i, 60) for i in range(40)], scoring.read_ranks(), {}, pd.DataFrame({"symbol": [], "n": [], "often": [], "kinds": []}), steps=1)["weights"]
    assert weights["token"].shape[1] == 24 and weights["guess"].shape == (24, 40)


def test_text_scores_equal_counts_by_hand(spark):
    rows = [(i, words(i % 50, 60)) for i in range(120)] + [(200, None), (201, ""), (202, "Unheard OF"), (203, "x y")]
    docs = docs_of(spark, rows)
    training = [(i, t) for i, t in rows if i < 120]
    counts = {}
    for _, t in training:
        for w in [*t.split(), ""]:
            counts[w] = counts.get(w, 0) + 1
    total, kinds = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in scoring.score_texts(docs, F.col("doc_id") < 120, scoring.read_ranks()).collect()}
    for i, t in rows:
        tokens = [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), ""]
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(w in counts for w in tokens), total)
        assert got[i].base_score == pytest.approx(sum(np.log10((counts.get(w, 0) + 1) / (total + kinds + 1)) for w in tokens))
        assert np.isfinite(got[i].score) and got[i].score < 0
    assert got[202].score < got[200].score


def test_counts_of_rare_words_enter_the_score(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FREQUENT_SHARE", 1)  # as in a corpus so large that none of these words is frequent
    rows = [(i, f"{words(i, 20)} bolira" + " bolire" * (i == 0)) for i in range(300)]
    docs = docs_of(spark, rows + [(1001, "bolira"), (1002, "bolire"), (1003, "boliru")])
    got = {r.doc_id: r.score for r in scoring.score_texts(docs, F.col("doc_id") < 1000, scoring.read_ranks(), sample_texts=0).collect()}
    assert got[1001] > got[1002] + 1 and got[1002] > got[1003]


def test_context_counts_in_all_texts(spark, monkeypatch):
    """A word scores higher after a word that it followed more than once."""
    rows = [(i, f"{words(i, 20)} bolira mutafo") for i in range(40)] + [(50, "bolira"), (51, "mutafo bolira"), (52, "bolira mutafo"), (53, None)]
    ranks, taught = scoring.read_ranks(), F.col("doc_id") < 40
    with_pairs = {r.doc_id: r.score for r in scoring.score_texts(docs_of(spark, rows), taught, ranks, sample_texts=0).collect()}
    monkeypatch.setattr(scoring, "FOLLOWING", 1e-12)
    without = {r.doc_id: r.score for r in scoring.score_texts(docs_of(spark, rows), taught, ranks, sample_texts=0).collect()}
    never = np.log10(0.9)
    assert with_pairs[50] - without[50] == pytest.approx(2 * never, abs=1e-3)   # neither begins a text nor ends one in training
    assert with_pairs[51] - without[51] == pytest.approx(3 * never, abs=1e-3) and with_pairs[52] - without[52] > 1
    assert with_pairs[52] > with_pairs[51] + 1


def test_all_texts_teach_the_attention_model(spark, monkeypatch):
    """Tasks learn from every stream of symbols, and what each has learned enters the weights."""
    monkeypatch.setattr(scoring, "RATE", 0.05)  # as there is little to learn from
    cycles = [np.tile(np.array(c, np.uint16), 300_000) for c in ([0, 1, 2], [3, 5, 4])]
    streams = spark.createDataFrame([(bytearray(c.tobytes()),) for c in cycles], "symbols binary").repartition(2)
    beside = scoring.neighbours_in_all(streams, 6).reshape(6, 12)
    assert beside[1, 0] == beside[4, 5] == 300_000 and beside[1, 6 + 2] == 300_000 and beside[1, 3] == 0
    start = Attention.untrained(6, 6).w
    learned = scoring.learn_from_all(streams, start, np.arange(6))
    for c in cycles:
        before, after = (Attention(w).score(c[:200], c[1:201], np.array([200])).mean() for w in (start, learned))
        assert after > 1.5 * before  # one task has seen each cycle, and the weights are the mean of two


def test_blocks_of_texts_share_their_counts_and_move_few_bytes(spark):
    """Each different word or pair of a block is asked for once, in a few bytes, however often it stands there."""
    texts = [[words(i, 300) for i in range(40)], [words(i, 300) for i in range(20, 60)], ["x y", None, ""]]
    blocks = [pa.table({"text": pa.array(t, pa.string()), "teaches": [True] * len(t), "block": [b] * len(t)}) for b, t in enumerate(texts)]
    asked = [scoring._ask(block, 3) for block in blocks]
    for block, own in zip(blocks, asked):
        again = scoring._ask(pa.concat_tables([block] * 5), 3)
        assert again["keys"].to_pylist() == own["keys"].to_pylist()
    everything = scoring._ask(pa.concat_tables(blocks), 3)
    whole = {b: dict(zip(np.cumsum(scoring._unpack(k)), scoring._unpack(n))) for b, k, n in zip(*(everything[c].to_pylist() for c in ("bucket", "keys", "n")))}
    held = {(r["block"], r["bucket"]): r for t in asked for r in t.to_pylist()}
    for bucket in range(3):
        rows = pa.Table.from_pylist([r for (_, b), r in held.items() if b == bucket], scoring.ASKED)
        for answer in scoring._answer(rows).to_pylist():
            own = held[answer["block"], bucket]
            keys, n = np.cumsum(scoring._unpack(own["keys"])), scoring._unpack(own["n"])
            n[np.cumsum(scoring._unpack(answer["keys"]))] = scoring._unpack(answer["n"])
            assert dict(zip(keys, n)) == {k: whole[bucket][k] for k in keys}


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    rows = [(i, words(i % 25, 60)) for i in range(60)] + [(70, None), (70, "x y"), (None, "bolira"), (None, None)]
    docs, ranks = docs_of(spark, rows), scoring.read_ranks()
    found = []
    for size in (scoring.BLOCK_BYTES, 500):
        monkeypatch.setattr(scoring, "BLOCK_BYTES", size)
        got = scoring.score_texts(docs, F.col("doc_id") < 50, ranks, sample_texts=0).collect()
        found.append(sorted([(r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 2)) for r in got]))
    assert len(found[0]) == len(rows)
    for one, many in zip(*found):
        assert one[:4] == many[:4] and one[4] == pytest.approx(many[4], abs=0.02)


# -- empty and odd tables ------------------------------------------------------------
def test_empty_and_odd_tables(spark):
    bench = spark.createDataFrame([(1, None)], "item_id long, text string")
    for rows in ([], ODD):
        docs = docs_of(spark, rows)
        model = language.train(docs)
        for kept in (
            near_copies.drop_near_copies(docs), boilerplate.drop_widespread_lines(docs), mixing.take_mix(docs),
            language.keep_known_languages(docs, model), contamination.drop_leaked(docs, bench), contamination.drop_leaked(docs, bench.limit(0)),
        ):
            assert kept.columns == docs.columns and kept.count() <= 2 * len(rows)
        assert near_copies.near_copies(docs).count() == mixing.mix(docs).count() == len(rows)
        assert contamination.find_leaks(docs, bench.limit(0)).count() == 0
        assert scoring.score_texts(docs, F.lit(True), scoring.read_ranks()).count() == len(rows)
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest(nearest.build_index(none), none).count() == 0
    no_pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extraction.extract(no_pages).count() == 0
    judge = urls.UrlJudge(spark.createDataFrame([], "url string, label int"))
    assert urls.judge_urls(no_pages, [], judge).count() == 0
    assert spark.range(1).select(word_count(F.lit(None).cast("string"))).first()[0] == 0
