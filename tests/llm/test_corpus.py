"""Corpus operators on small made-up documents, against brute force. All texts, names and credentials are invented."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flightlens.llm import (
    fingerprints,
    jaccard_join,
    licenses,
    packing,
    phrase_index,
    rendering,
    repeats,
    secrets,
    token_counts,
    toxicity,
)

LONG = " ".join(f"word{i % 997}" for i in range(30_000))
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "One two three"), (5, "one TWO three"), (5, "one TWO three"), (None, "null key é 漢字"), (6, LONG)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated and very long texts, a null key, and columns that clash with results."""
    rows = [(k, t, 0, "x", -1) for k, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int, spans string, component_id int")


def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer()).encode(text or "", add_special_tokens=False).ids


def test_word_encoder_equals_the_library():
    from flightlens.llm.tokens import encoder

    chance, letters = random.Random(2), " \n\t'sdtmrevl abX19½²,.!é漢　 😀_-~\x1cⅧ"
    texts = ["".join(chance.choice(letters) for _ in range(chance.randint(0, 14))) for _ in range(2000)] + ["a<|endoftext|>b", LONG]
    whole = encoder(tokenizer()).library
    assert [e.tolist() for e in encoder(tokenizer()).encode(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_token_counts_use_and_extend_the_cache(spark, odd, tmp_path):
    cache = str(tmp_path / "counts")
    expected = Counter((k, len((t or "").encode()), len(library(t))) for k, t in ODD)
    for _ in range(2):
        assert Counter(map(tuple, token_counts.count_tokens(odd, tokenizer(), cache).collect())) == expected
    assert spark.read.parquet(cache).select("content").distinct().count() == len({t or "" for _, t in ODD})


def test_packing_is_gapless_and_near_the_bound(spark):
    chance = random.Random(3)
    sizes = [chance.choice([0, 1, 5, 300, 512, 700, 1024, chance.randint(1, 1024)]) for _ in range(3000)]
    pieces = spark.createDataFrame([(i, n, 0) for i, n in enumerate(sizes)] + [(-1, None, 0)], "id int, length int, offset int")
    rows = packing.pack(pieces, pool_rows=200).collect()
    assert sorted((r.id, r.length) for r in rows if r.id >= 0) == list(enumerate(sizes))
    filled = {}
    for r in rows:
        if r.length:
            filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in filled.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert len(filled) <= 1.01 * packing.sequences_needed(np.array(sizes), 1024) + 1


def test_index_finds_all_occurrences():
    chance = random.Random(1)
    for _ in range(100):
        symbols, width = chance.randint(1, 5), 4
        text = [chance.randrange(symbols) for _ in range(chance.randint(1, 60))]
        phrases = [[chance.randrange(symbols) for _ in range(chance.randint(1, width))] for _ in range(8)]
        matrix = np.array([[0] * (width - len(p)) + p for p in phrases])
        found = phrase_index.FMIndex(np.array(text), symbols, 3).search(matrix, np.array([len(p) for p in phrases]))
        assert sorted(zip(*(f.tolist() for f in found))) == sorted(
            (i, s) for i, p in enumerate(phrases) for s in range(len(text) - len(p) + 1) if text[s:s + len(p)] == p)


def test_phrases_give_merged_spans(spark, odd):
    items = spark.createDataFrame([("a", "ONE two three"), ("b", "two"), ("c", None), ("d", "?")], "item_id string, text string")
    rows = {r.doc_id: r for r in phrase_index.find_phrases(odd, items, phrase_bytes=8).collect()}
    assert len(rows) == 7 and rows[1].n_words == rows[3].n_words == 0
    assert rows[4]["items"] == ["a", "b"] and [tuple(s) for s in rows[4].spans] == [(0, 3, 0, 13)]
    assert rows[6].n_words == 30_000 and not rows[6].spans


def linked(rows):
    """Least key reachable by links, by comparing all pairs."""
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    least = {k: k for k in sets}
    for _ in sets:
        before = dict(least)
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    least[a] = min(least[a], least[b])
        if before == least:
            break
    return sorted((k, len(sets[k]), least[k]) for k in sets)


def test_similar_documents_equal_all_pairs(spark, odd):
    chance, rows = random.Random(5), []
    for _ in range(40):
        base = [f"w{chance.randrange(3000)}" for _ in range(chance.choice([3, 6, 12, 20, 40, 80]))]
        for _ in range(chance.randint(1, 6)):
            words = base[:]
            words[chance.randrange(len(words))] = f"x{chance.randrange(50)}"
            rows.append((len(rows), "a line that many of them share " * chance.randint(0, 1) + " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.similar_documents(docs).collect())) == linked(rows)
    found = Counter((r.doc_id, r.component_id) for r in jaccard_join.similar_documents(odd).collect())
    assert found == Counter({(1, 1): 1, (2, 2): 1, (3, 3): 1, (4, 4): 1, (5, 4): 2, (None, None): 1, (6, 6): 1})
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_common_phrases_join_no_candidate_groups(spark):
    # Made-up sets: each has 30 of 60 common elements and 30 of its own; two are near copies.
    chance = random.Random(6)
    common = [chance.randrange(2**64) for _ in range(60)]
    sets = [chance.sample(common, 30) + [chance.randrange(2**64) for _ in range(30)] for _ in range(50)]
    sets.append(sets[7][1:] + [chance.randrange(2**64)])
    rows = [(i, len(s), bytearray(np.sort(np.array(s, np.uint64)).tobytes())) for i, s in enumerate(sets)]
    groups = jaccard_join.candidate_groups(spark.createDataFrame(rows, "node long, size long, elements binary"))
    assert sorted(map(tuple, groups.collect())) == [(7, 60, 7), (50, 60, 7)]


def test_many_candidates_of_one_set_are_counted_exactly():
    # Made-up variants of one set, many of them just above or below the limit.
    chance = random.Random(9)
    base = list(range(60))
    sets = sorted(({*chance.sample(base, 60 - k), *(chance.randrange(1000, 1400) for _ in range(k))} for k in [4, 7, 9, 10, 11] * 12), key=len)
    labels = jaccard_join.link_sets([np.sort(np.array(list(s), np.uint64)) for s in sets], np.arange(len(sets)))
    wanted = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if 4 * len(x & y) >= 3 * len(x | y):
                wanted = [wanted[j] if w == wanted[i] else w for w in wanted]
    assert len(set(zip(labels.tolist(), wanted))) == len(set(wanted)) == len(set(labels.tolist()))


def test_large_candidate_groups_are_searched_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ELEMENTS", 100)
    monkeypatch.setattr(jaccard_join, "LEADERS", 2)
    chance, rows = random.Random(8), []
    words = [f"w{k}" for k in range(40)]
    for _ in range(30):
        if chance.random() < 0.2:
            words = words[:20] + [f"v{chance.randrange(10**6)}" for _ in range(20)]
        words[chance.randrange(40)] = f"x{chance.randrange(10**6)}"
        rows.append((len(rows), " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, jaccard_join.similar_documents(docs).collect())) == linked(rows)


def test_toxicity_ranks_held_out_texts(spark):
    chance = random.Random(4)
    rows = [(i, " ".join(chance.choice(["blue", "green", "stone", "river"]) for _ in range(30)) + " you vile fool" * (i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs.filter("doc_id < 300"), docs.filter("doc_id < 300").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs.filter("doc_id >= 300"), model).collect()}
    assert min(s for i, s in scores.items() if i % 4 == 0) > 0.3 > max(s for i, s in scores.items() if i % 4)


def test_fingerprints_compare_with_the_next_document(spark):
    rows = [(i, " ".join(f"t{(i * 7 + j * j) % 60}" for j in range(40))) for i in range(50)] + [(50, None), (51, "short")]
    found = {r.doc_id: r for r in fingerprints.compare_edits(spark.createDataFrame(rows, "doc_id long, text string"), block_rows=7).collect()}
    texts, ids = dict(rows), sorted(dict(rows))
    import hashlib
    for at, i in enumerate(ids):
        text, after = texts[i] or "", texts[ids[(at + 1) % len(ids)]] or ""
        half = len(text) // 2
        assert found[i].edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
        assert 0 <= found[i].near_edited <= 1 and 0 <= found[i].near_next <= 1


def test_repeats_keep_the_first_occurrence(spark, odd):
    line = "This notice stands in a great many documents."
    docs = spark.createDataFrame([(3, f"C.\n{line}\nend"), (1, f"{line} And more {line}"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert rows[3].kept == "C.\nend" and [tuple(s) for s in rows[3].removed] == [(3, 49)]
    assert rows[1].kept.startswith(line) and rows[2].kept == ""
    assert repeats.remove_repeats(odd).count() == len(ODD)


def test_repeats_of_short_sentences_go_with_their_passage(spark):
    short = "Stop! Go on. Who is it? Nobody. A long sentence stands among these short ones. Yes. No."
    chinese = "这一行文字在许多文件中重复出现，所以只应当保留第一次出现的那一行。"
    docs = spark.createDataFrame([(1, f"First.\n{short}\n{chinese}\nEnd of one."), (2, f"Second.\n{short}\nNew.\n{chinese}\nYes.")], "doc_id long, text string")
    rows = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert rows[1].removed == [] and rows[2].kept == "Second.\nNew.\nYes."
    assert [tuple(s) for s in rows[2].removed] == [(8, 9 + len(short)), (14 + len(short), 15 + len(short) + len(chinese))]


def test_each_removed_sentence_has_an_equal_one_that_stays(spark):
    chance = random.Random(8)
    rows = [(i, " ".join(chance.choice(["A b.", "C.", "D e f!", "One sentence that is long enough."]) for _ in range(chance.randint(1, 12)))) for i in range(60)]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sentences = lambda texts: {s.strip() for t in texts for s in re.findall(r"[^.!]+[.!]", t)}
    assert sentences(r.kept for r in found) == sentences(t for _, t in rows)
    assert sum(len(r.kept) for r in found) < sum(len(t) for _, t in rows) / 2


def test_secrets_are_told_from_other_strings_and_redacted(spark):
    token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"
    docs = spark.createDataFrame([(1, f'token = "{token}" end'), (2, "version example-data-file-12 here"), (3, None)], "doc_id long, text string")
    found = secrets.find_secrets(docs, secrets.train(secrets.example_findings(spark, 600)))
    assert {r.doc_id: r.is_secret for r in found.collect()} == {1: True, 2: False}
    assert {r.doc_id: r.text for r in secrets.redact(docs, found).collect()} == {
        1: 'token = "[SECRET]" end', 2: "version example-data-file-12 here", 3: None}


def test_licences_pass_down_from_the_nearest_folder(spark):
    files = spark.createDataFrame([("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("a/b/c/COPYING", "Licensed under CC BY-NC 4.0."),
                                   ("a/b/c/d/y.py", None), ("z.py", "x\nLicensed under the Apache License, Version 2.0.\n"), (None, "q"), ("e/f", "license")],
                                  "path string, text string")
    found = {r.path: (r.licence, r.inherited_from) for r in licenses.file_licences(files).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/x.py": ("MIT", "a"), "a/b/c/COPYING": ("CC-BY-NC-4.0", None),
                     "a/b/c/d/y.py": ("CC-BY-NC-4.0", "a/b/c"), "z.py": ("Apache-2.0", None), None: (None, None), "e/f": (None, None)}


def test_pages_render_as_seen():
    page = ("<head><title>t</title><body><h1>A</h1><p>one<p>two <b>bold</b><ul><li>x<li>y<ol><li>z</ol></ul><table><tr><th>name<th>n"
            "<tr><td>long name<td>1</table><div style='display:none'>no</div>end&amp;<p>a<br>b")
    assert rendering.render(rendering.parse(page)) == "A\n\none\n\ntwo bold\n\n- x\n- y\n\n1. z\n\nname       n\nlong name  1\n\nend&\n\na\nb"


@pytest.mark.parametrize("page, text", [
    ("<head><title>T</title><p>Hello", "Hello"), ("<html><head>\n<meta charset=utf-8><style>a{}</style>\nHello <b>you</b>", "Hello you"),
    ("<head><title>T</title></head><body>Hello", "Hello"), ("<head><title>T</title><body>Hello", "Hello")])
def test_pages_may_leave_the_head_open(page, text):
    assert rendering.render(rendering.parse(page)) == text


@pytest.mark.parametrize("page, text", [
    ("<table><caption>Prices<tr><td>x<td>1</table>", "Prices\nx  1"), ("<table><td>x</table>", "x"), ("<table><tr><form><td>x</form><td>y</table>z", "x  y\n\nz"),
    ("<table><tr>loose<td>x</table>", "loose\n\nx"), ("<table><tbody><p>above</p><tr><td>x<tfoot><tr><td>sum</table>", "above\n\nx\nsum"),
    ("<form><table><tr><td>a</form><td>b<tr><td><table><td>in</table><td>c</table>", "a   b\nin  c"), ("<table><tr hidden>no<td>no</table>", "")])
def test_tables_keep_all_visible_text(page, text):
    assert rendering.render(rendering.parse(page)) == text


@pytest.mark.parametrize("attributes, seen", [
    ('title="A hidden gem"', True), ("aria-hidden=true", True), ("data-x='display:none'", True), ("class=hidden", True), ('style="color:red"', True),
    ("hidden", False), ("class=a HIDDEN=''", False), ("style='color:red; Display : none'", False), ("style=visibility:hidden", False)])
def test_only_hidden_and_style_hide_an_element(attributes, seen):
    assert rendering.render(rendering.parse(f"<p {attributes}>text</p>")) == ("text" if seen else "")


def test_licences_are_found_in_whole_files_and_wrapped_notices(spark):
    texts = dict(licenses.full_texts())
    wrapped = "# This file is made up for the test.\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions are met\nx = 1"
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 Acme Inc.\n\n{text}", name) for name, text in texts.items()]
    rows += [("a.py", wrapped, "BSD-3-Clause"), ("b.py", "Copyright 2020 Acme Inc. Released under the MIT License.", "MIT"), ("c.py", "MIT License", "MIT"),
             ("d.c", "/*\n" + texts["BSD-2-Clause"] + "*/\nint x;", "BSD-2-Clause"), ("GPL-2.0/e.c", "int x;", "GPL-2.0"), ("f.py", "# A comment on a license\nx = 1", None)]
    found = licenses.file_licences(spark.createDataFrame(rows, "path string, text string, expected string"))
    assert {r.path: r.licence for r in found.collect()} == {path: name for path, _, name in rows}


def test_licence_tags_late_notices_and_folders_with_several_licences(spark):
    """All files are made up for the test."""
    notice = ("# Permission to use, copy, modify, and/or distribute this software for any purpose with or without\n"
              "# fee is hereby granted, provided that the above copyright notice appears in all copies.\n")
    rows = [(f"{name}.py", f"# SPDX-License-Identifier: {name}\nx = 1", name) for name in licenses.TAGGED]
    rows += [("later.c", "// SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"), ("unknown.c", "// SPDX-License-Identifier: Some-Other", None),
             ("late.py", "# A line of a long comment.\n" * 50_000 + notice + "x = 1", "ISC"), ("two/LICENSE-MIT", "MIT License", "MIT"),
             ("two/LICENSE-APACHE", "Licensed under the Apache License, Version 2.0.", "Apache-2.0"), ("two/a/b.rs", "fn main() {}", "Apache-2.0, MIT"),
             ("long.txt", "the version of the licensed code " * 40_000, None)]
    files = spark.createDataFrame(rows, "path string, text string, licence string")
    assert {r.path: r.licence for r in licenses.file_licences(files).collect()} == {path: name for path, _, name in rows}
    assert licenses.file_licences(files.limit(0)).count() == 0


def test_cosines_equal_a_direct_computation(spark):
    chance, weights = random.Random(6), licenses.template_weights()
    vocabulary = sorted({w[2] for w in weights}) + ["other", "words"]
    rows = [(f"f{i}", i, [chance.choice(vocabulary) for _ in range(chance.randint(1, 12))]) for i in range(200)]
    found = Counter((r.path, r.licence, round(r.cosine, 6)) for r in licenses.compare(
        spark.createDataFrame(rows, "path string, id long, terms array<string>"), weights, 0.3).collect())
    idf, expected = {w[2]: w[4] for w in weights}, Counter()
    for path, _, terms in rows:
        vector = {t: n * idf.get(t, max(idf.values())) for t, n in Counter(terms).items()}
        for number, (licence, _) in enumerate(licenses.TEMPLATES):
            cosine = sum(vector.get(w[2], 0) * w[3] for w in weights if w[0] == number) / sum(v * v for v in vector.values()) ** 0.5
            if cosine >= 0.3:
                expected[path, licence, round(cosine, 6)] += 1
    assert found == expected


def test_credentials_of_all_forms_are_redacted_whole(spark):
    """All credentials are made up for the test."""
    hidden = [('password = "S3cr3t!pass"', "S3cr3t!pass"), ("postgres://admin:hunter.Two@db.local/main", "hunter.Two"), ("password: 'qwzxkvjhpl'", "qwzxkvjhpl"),
              ('api_token = "ab12.cd34$ef56gh78.ij90"', "ab12.cd34$ef56gh78.ij90"), ("SECRET_KEY=9f8e7d6c5b4a39281706f5e4d3c2b1a098765432", "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432")]
    plain = ["password: required", "token = os.environ['TOKEN']", "The secret: people change their password here.", "", None]
    rows = [(i, f"é {text} and more, password", "k") for i, (text, _) in enumerate(hidden)] + [(100 + i, text, "k") for i, text in enumerate(plain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").withColumn("__key", F.lit(1)).withColumn("places", F.lit(2))
    found = secrets.find_secrets(docs, secrets.train(secrets.example_findings(spark)))
    clean = secrets.redact(docs, found)
    assert clean.columns == docs.columns
    expected = {i: f"é {text.replace(value, '[SECRET]')} and more, password" for i, (text, value) in enumerate(hidden)}
    assert {r.doc_id: r.text for r in clean.collect()} == expected | {100 + i: text for i, text in enumerate(plain)}
    assert secrets.find_secrets(docs.limit(0), secrets.train(secrets.example_findings(spark, 200))).count() == 0


def test_dictionary_holds_words_of_many_documents(spark):
    docs = spark.createDataFrame([(f"Harbour number{i} xyzzy{'abc'[i % 3]} lantern",) for i in range(6)] + [(None,)], "text string")
    assert secrets.common_words(docs) - set(secrets.DICTIONARY) == {"harbour", "lantern"}


def test_candidates_lie_apart_and_in_order():
    chance, parts = random.Random(9), ["token=", '"', "abc123def456ghi", "://u:", "@", " ", "pw.", "password: ", "'", "\n", "é"]
    for _ in range(3000):
        text = "".join(chance.choice(parts) for _ in range(chance.randint(0, 14)))
        places = [0] + [x for span in secrets.spans(text) for x in span]
        assert places == sorted(places) and all(a < b for a, b in zip(places[1::2], places[2::2]))


@pytest.mark.parametrize("page, text", [
    ("<ul><li><p>one</p><li> <div><p>two</div></ul>", "- one\n\n- two"), ("<textarea>a &amp; b</textarea>", "a & b"),
    ("a <b 'x>y</b> z", "a <b 'x>y z"), ("<p title='a>b'>x", "x"), ("1 <a href=\"x", '1 <a href="x')])
def test_pages_with_blocks_in_lists_and_broken_tags(page, text):
    assert rendering.render(rendering.parse(page)) == text


@pytest.mark.parametrize("piece", ["<a ", "<a", "<a x='", '<a "\' ', "<!", "</a "])
def test_unclosed_tags_take_time_in_proportion(piece):
    """Were each tag searched to the page's end, these pages would take hours."""
    assert isinstance(rendering.render(rendering.parse(piece * 200_000)), str)


def test_empty_and_null_pages_have_empty_text(spark):
    pages = spark.createDataFrame([(1, None, "t"), (2, "", "t"), (2, "", "t"), (3, "<p>x", "t")], "page_id long, html string, text string")
    assert sorted(map(tuple, rendering.page_text(pages).collect())) == [(1, ""), (2, ""), (2, ""), (3, "x")]
    assert rendering.page_text(pages.limit(0)).count() == 0
