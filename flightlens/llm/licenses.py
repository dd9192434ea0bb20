"""Licences of files, from notices in their text or from the nearest directory with a licence file.

Texts and templates are sparse TF-IDF vectors, which match when their cosine reaches a
threshold. Whole licence files and comments at the head of files are compared with full
licence texts; lines, and runs of as many words as a notice has, with short notices. A run
without any of a notice's weightiest terms cannot match it, so those terms pick the runs
to compare. All steps are DataFrame operations.
"""

from __future__ import annotations

import json
import math
import re
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.session import stage_table

#: Notices that licences ask to be put in files, and common short forms.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License."),
    *((f"{name}-{version}", f"you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the "
       f"Free Software Foundation; either version {version.removesuffix('.0')} of the License, or (at your option) any later version.")
      for name, kind, version in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0"))),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("MIT", "MIT License"),
)
#: Licences whose machine-readable tags are known: a tag is a notice of its own.
TAGGED = ("0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-NC-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "ISC",
          "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense")
TAGS = tuple((name, f"SPDX-License-Identifier: {name}") for name in TAGGED)
#: Notices with fewer words are titles: they match whole lines only, as running text mentions them too.
LEAST_RUN = 4
#: Words that ordinary text is full of.
COMMON = frozenset("a an and any are as at by can charge either following for form free in is it later may not of option or that the this to under use with work you".split())
TERM = "[a-z0-9.]*[a-z0-9]"
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
#: A comment that a file begins with.
HEADER = r"^\s*+(?:(?:#|//|--|;|%)[^\n]*+\s*+(?:[#/;%-][^\n]*+\s*+)*+|/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\"\"\"(?s:.*?)\"\"\")"
WEIGHTS = "array<struct<term:string,idf:double,weights:array<double>>>"


def full_texts() -> list[tuple[str, str]]:
    """Licences and their full texts."""
    texts = {p.stem: p.read_text() for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))}
    # The Affero licence differs from the general one in little but its name.
    texts["AGPL-3.0"] = re.sub(r"(?i)gnu general", "GNU Affero General", texts["GPL-3.0"])
    return list(texts.items())


def template_weights(templates=TEMPLATES) -> list[tuple[int, str, str, float, float]]:
    """Template number, licence, term, its weight in a unit vector, and its inverse document frequency."""
    terms = [re.findall(TERM, text.lower()) for _, text in templates]
    idf = {t: math.log(1 + len(terms) / sum(t in other for other in terms)) for row in terms for t in row}
    rows = []
    for number, row in enumerate(terms):
        raw = {t: row.count(t) * idf[t] for t in set(row)}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        rows += [(number, templates[number][0], t, w / norm, idf[t]) for t, w in sorted(raw.items())]
    return rows


def deciding_terms(weights: list[tuple], threshold: float) -> list[str]:
    """Terms of which any line that reaches ``threshold`` has at least one: without them too little weight is left.

    Common words come last, the longest of them first; of other terms with equal weight long ones come first.
    """
    chosen: set[str] = set()
    for number in {row[0] for row in weights}:
        left = 1.0
        for _, _, term, weight, _ in sorted((r for r in weights if r[0] == number), key=lambda r: (r[2] in COMMON, r[2] not in COMMON and -round(r[3], 9), -len(r[2]))):
            if left < threshold ** 2 - 1e-9:
                break
            chosen.add(term)
            left -= weight ** 2
    return sorted(chosen)


def least_terms(own: list[tuple], threshold: float) -> int:
    """How many of one template's terms any text that reaches ``threshold`` has at least."""
    need, left = 0, threshold ** 2 - 1e-9
    for weight in sorted((row[3] for row in own), reverse=True):
        if left <= 0:
            break
        need, left = need + 1, left - weight ** 2
    return need


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows made from the templates: few enough to send to every task."""
    names = re.findall(r"[<,](\w+):", schema)
    return F.broadcast(spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps([dict(zip(names, row)) for row in rows])), schema))))


def compare(pieces: DataFrame, weights: list[tuple], threshold: float) -> DataFrame:
    """Matches of pieces (``path``, ``id`` and their ``terms``) with templates: path, ``licence`` and ``cosine``.

    Terms that no template has weigh as much as the rarest that one has. Pieces are dealt to
    tasks whole, so that counting their terms and adding up products needs no other shuffle.
    """
    licences = dict(sorted({(w[0], w[1]) for w in weights}))
    shares: dict[str, dict[int, float]] = {}
    for number, _, term, weight, _ in weights:
        shares.setdefault(term, {})[number] = weight
    idf = {w[2]: w[4] for w in weights}
    table = _table(pieces.sparkSession, [(t, idf[t], [own.get(n, 0.0) for n in licences]) for t, own in sorted(shares.items())], WEIGHTS)
    terms = (pieces.select("path", "id", "terms").repartition("path", "id").select("path", "id", F.explode("terms").alias("term"))
             .groupBy("path", "id", "term").agg(F.count("*").alias("n")).join(table, "term", "left")
             .withColumn("w", F.col("n") * F.coalesce("idf", F.lit(max(idf.values())))))
    dots = [F.struct(F.lit(name).alias("licence"), (F.sum(F.col("w") * F.col("weights")[at]) / F.sqrt(F.sum(F.col("w") * F.col("w")))).alias("cosine"))
            for at, name in enumerate(licences.values())]
    found = terms.groupBy("path", "id").agg(F.array(*dots).alias("found"))
    return found.select("path", F.inline(F.filter("found", lambda m: m.cosine >= threshold)))


def _terms(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"))


def word_runs(files: DataFrame, weights: list[tuple], templates, threshold: float) -> DataFrame:
    """Runs of words that may match a notice: as long as it, and with one of its deciding terms in the same place."""
    places = []
    for number, (_, text) in enumerate(templates):
        words = re.findall(TERM, text.lower())
        own = [w for w in weights if w[0] == number]
        need = least_terms(own, threshold)
        if len(words) >= LEAST_RUN:
            places += [(t, at, len(words), need, sorted(set(words))) for t in deciding_terms(own, threshold) for at, w in enumerate(words) if w == t]
    longest = max((p[2] for p in places), default=1)
    table = _table(files.sparkSession, places, "array<struct<term:string,at:int,size:int,need:int,words:array<string>>>")
    some = sorted({p[0] for p in places})
    hits = F.filter(F.transform("terms", lambda t, i: F.when(t.isin(some), i)), lambda i: i.isNotNull())
    first = lambda i: F.greatest(i - longest, F.lit(0))
    near = F.transform(hits, lambda i: F.struct((i - first(i)).alias("place"), F.slice("terms", first(i) + 1, F.lit(2 * longest)).alias("around")))
    found = files.select("path", _terms("text").alias("terms")).select("path", F.explode(near).alias("near")).select("path", "near.*")
    runs = found.withColumn("term", F.element_at("around", F.col("place") + 1)).join(table, "term").select(
        "path", "need", "words", F.slice("around", F.greatest(F.col("place") - F.col("at"), F.lit(0)) + 1, F.col("size")).alias("terms"))
    return runs.filter(F.size(F.array_intersect("terms", "words")) >= F.col("need")).select("path", F.xxhash64("terms").alias("id"), "terms")


def detect_notices(files: DataFrame, path: str = "path", text: str = "text", threshold: float = 0.8, templates=TEMPLATES) -> DataFrame:
    """The best match of each file with a licence: path, ``licence`` and ``cosine``.

    Full licence texts go before machine-readable tags, and these before short notices, which
    several licences can share. Ties go to the first licence by name. Null and empty texts match
    nothing; texts of any length are read whole.
    """
    weights, full = template_weights(templates), template_weights(full_texts())
    some = "|".join(re.escape(t) for t in deciding_terms(weights, threshold))
    some = f"(^|[^a-z0-9])({some})($|[^a-z0-9])"
    files = files.select(F.col(path).alias("path"), F.col(text).alias("text"))
    likely = files.filter(F.lower("text").rlike(some))
    lines = likely.select("path", F.explode(F.filter(F.split("text", "\n"), lambda s: F.lower(s).rlike(some))).alias("line"))
    own = [[w for w in weights if w[0] == number] for number in range(len(templates))]
    enough = lambda terms: reduce(or_, (F.size(F.array_intersect(terms, F.array(*(F.lit(w[2]) for w in rows)))) >= least_terms(rows, threshold) for rows in own))
    # Filtered within an array, as a filter on the column would take each line apart once for every template.
    lines = lines.select("path", F.xxhash64("line").alias("id"), F.explode(F.filter(F.array(_terms("line")), enough)).alias("terms"))
    runs = word_runs(likely, weights, templates, threshold)
    tags = template_weights(TAGS)
    tagged = word_runs(files.filter(F.lower("text").contains("spdx")), tags, TAGS, threshold)
    blocks = files.select("path", F.when(F.col("path").rlike(LICENCE_FILE), F.col("text")).otherwise(F.regexp_extract("text", HEADER, 0)).alias("text"))
    blocks = blocks.filter(F.col("text").rlike("(?i)licen[sc]e|permission|permitted")).select("path", F.xxhash64("text").alias("id"), _terms("text").alias("terms"))
    kinds = (compare(blocks, full, threshold), compare(tagged, tags, threshold), compare(lines.unionByName(runs), weights, threshold))
    found = reduce(DataFrame.unionByName, (matches.withColumn("kind", F.lit(rank)) for rank, matches in enumerate(kinds)))
    best = F.min_by(F.struct("licence", "cosine"), F.struct("kind", -F.round("cosine", 9), "licence"))
    return found.groupBy("path").agg(best.alias("best")).select(F.col("path").alias(path), "best.licence", "best.cosine")


def file_licences(files: DataFrame, path: str = "path", text: str = "text", threshold: float = 0.8, templates=TEMPLATES) -> DataFrame:
    """The licence of every file: path, ``licence``, ``cosine`` and ``inherited_from``.

    A file without a notice takes the licence of the nearest directory above it that has a
    licence file with one; of several licences there it takes all, joined by commas in order
    of name. Files without either, and null paths, get nulls. Repeated paths count as one file
    and give one row each; an empty table gives no rows. Other columns are not read.
    """
    # Read twice below: by the files themselves and by the folders of licence files.
    own = stage_table(detect_notices(files, path, text, threshold, templates).withColumnsRenamed({path: "__path"}), "notices")
    folder = lambda p: F.regexp_replace(p, "/?[^/]*$", "")
    granted = (own.filter(F.col("__path").rlike(LICENCE_FILE)).groupBy(folder(F.col("__path")).alias("folder"))
               .agg(F.array_join(F.array_sort(F.collect_set("licence")), ", ").alias("granted")))
    folders = files.select(folder(F.col(path)).alias("start")).distinct().filter("start is not null")
    parts = F.split("start", "/")
    above = folders.select("start", F.explode(F.concat(F.array(F.lit("")), F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))).alias("folder")).distinct()
    nearest = above.join(granted, "folder").groupBy("start").agg(
        F.max_by(F.struct("folder", "granted"), F.length("folder")).alias("near"))
    return (files.select(F.col(path), folder(F.col(path)).alias("start"))
            .join(own, F.col(path) == F.col("__path"), "left").join(nearest, "start", "left")
            .select(path, F.coalesce("licence", "near.granted").alias("licence"), "cosine",
                    F.when(F.col("licence").isNull(), F.col("near.folder")).alias("inherited_from")))
