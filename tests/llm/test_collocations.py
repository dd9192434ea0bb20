"""Collocations against counts of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from flightlens.llm import collocations


def expected(rows, least, longest, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(found)
            counts[lang].update(tuple(found[i:i + k]) for k in range(1, longest + 1) for i in range(len(found) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in frequent.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    inside[p[i:i + k]] = max(inside[p[i:i + k]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * inside[p] < 100 * a:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for i, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top]):
            yield lang, i + 1, phrase.decode(), -a, left, right, total[lang], -score


@pytest.mark.parametrize(("least", "longest", "top"), [(3, 5, 2000), (2, 3, 7)])
def test_phrases_equal_brute_force(spark, least, longest, top):
    chance = random.Random(6)
    vocabulary = [*"abcdefgh", "É", "漢字", "The", "the", "x y", "\x1c"]
    rows = [(chance.choice(["en", "de", "", None]), "".join(chance.choice(vocabulary) + chance.choice("  \t \n.,!") for _ in range(chance.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " \n "), *[("en", "one of many copies, one of many")] * 9, ("fr", "tout seul " * 20_000)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n int, words string").repartition(5)
    found = collocations.collocations(df, least=least, longest=longest, top=top)
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows, least, longest, top))


def test_no_frequent_phrases(spark):
    for rows in ([], [("en", None)], [("en", "only once")]):
        assert collocations.collocations(spark.createDataFrame(rows, "lang string, text string")).collect() == []
