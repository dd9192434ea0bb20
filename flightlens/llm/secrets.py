"""Finding credentials in documents, with a random forest that sorts out false positives.

Candidates are all values assigned to a name that credentials have, all passwords in URLs,
and other long unbroken strings with letters and digits. The forest judges each by its length,
its signs, how usual its character transitions are, how much of it dictionary words cover, the
words beside it and the document's path. It learns from labelled findings;
:func:`example_findings` makes a starting set. :func:`common_words` takes a dictionary from
the documents themselves.
"""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A long string; further parts may follow a dot or another sign, as in signed web tokens.
CANDIDATE = re.compile(r"[A-Za-z0-9_+/=\-]{12,}(?:[.~$][A-Za-z0-9_+/=\-]{4,})*")
#: A value assigned to a credential's name: in quotes, or up to the next white space.
ASSIGNED = re.compile(r"""(?i)(?:passw(?:or)?d|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|auth|credential|private[_-]?key)[\w-]{0,30}["']?\s{0,5}"""
                      r"""(?:=>|:=|={1,3}|:)\s{0,5}(?:(?:bearer|basic)\s)?(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']\S*))""")
#: The password in a URL such as scheme://user:password@host.
URL_PASSWORD = re.compile(r"://[^\s:/@]{0,200}:([^\s/]+)@")
#: What code and manuals write in place of a credential: calls, variables, types and requests to fill it in.
REFERENCE = re.compile(r"(?i)[<$%{(\[*]|[\w.]+[(\[]|(?:your|my|example|none|null|true|false|string|str|text|required|optional|change|enter|xxx)|(?:self|os|env|config|process)\.")
#: Words that stand beside credentials, and words that stand beside other long strings.
SECRET_WORDS = ("token", "secret", "password", "passwd", "api_key", "apikey", "access_key", "auth", "credential", "private")
HARMLESS_WORDS = ("commit", "sha", "checksum", "digest", "version", "uuid", "id", "example", "build", "order", "invoice", "phone")
#: Common English words and parts of names, for coverage and for usual transitions.
DICTIONARY = ("about", "account", "after", "again", "application", "archive", "before", "build", "change", "client", "code", "config",
              "data", "default", "document", "example", "file", "first", "from", "have", "here", "image", "index", "information", "insert",
              "key", "language", "local", "message", "model", "name", "number", "order", "other", "page", "password", "people", "place",
              "public", "report", "result", "secret", "server", "service", "should", "source", "system", "table", "test", "that", "their",
              "there", "thing", "this", "time", "token", "update", "user", "value", "version", "water", "which", "with", "word", "work",
              "world", "would", "write", "year", "your")
USUAL = frozenset(a + b for word in DICTIONARY for a, b in zip(word, word[1:]))
FEATURES = ("length", "digits", "signs", "entropy", "transitions", "coverage", "secret_word", "harmless_word", "assigned", "quoted", "in_url", "reference", "test_path")
SCHEMA = "start int, end int, value string, " + ", ".join(f"{f} double" for f in FEATURES)


def common_words(docs: DataFrame, text: str = "text", size: int = 20_000, least: int = 5, share: float = 1e-4) -> frozenset[str]:
    """A dictionary: the ``size`` words of four to fifteen letters that most documents have.

    Each is in ``least`` documents and in this ``share`` of them or more, so that few others are sorted.
    """
    found = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\b([a-z]{4,15})\b")))).alias("word"))
    ranked = found.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= max(least, share * docs.count())).orderBy(F.desc("n"), "word").limit(size)
    return frozenset(DICTIONARY) | {row.word for row in ranked.collect()}


def covered_share(value: str, words: frozenset[str]) -> float:
    """Share of a lower-case value that lies within dictionary words."""
    covered, end = 0, 0
    for at in range(len(value)):
        reach = next((at + n for n in range(min(15, len(value) - at), 2, -1) if value[at:at + n] in words), 0)
        if reach > end:
            covered += reach - max(at, end)
            end = reach
    return covered / len(value)


def features(value: str, before: str, after: str, path: str, words: frozenset[str] = frozenset(DICTIONARY)) -> tuple[float, ...]:
    """The forest's inputs for a candidate, from the text on both sides and the document's path."""
    low = value.lower()
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    beside = f"{before} {after}".lower()
    near = set(re.findall(r"[a-z_]+", beside))
    return (float(len(value)), sum(c.isdigit() for c in value) / len(value), sum(not c.isalnum() for c in value) / len(value), entropy,
            sum(a + b in USUAL for a, b in zip(low, low[1:])) / max(1, len(low) - 1), covered_share(low, words),
            float(any(w in beside for w in SECRET_WORDS)), float(bool(near & set(HARMLESS_WORDS))),
            float(bool(re.search(r"[=:]\s*[\"']?$", before))), float(before[-1:] in ("'", '"')), float(bool(re.search(r"://[^\s/@]*:$", before))),
            float(bool(REFERENCE.match(value))), float(bool(re.search(r"test|example|sample|fixture", path.lower()))))


def spans(text: str) -> Iterator[tuple[int, int]]:
    """Places of all candidates in a text, in order and apart: named values and URL passwords whole, then other long strings."""
    named = []
    for match in ASSIGNED.finditer(text):
        a, b = match.span(match.lastindex)
        if match.lastindex == 3:
            b = a + len(text[a:b].rstrip("\"',;.)]}"))
        # A URL assigned to such a name holds its password itself.
        if b > a and "://" not in text[a:b]:
            named.append((a, b))
    named += [match.span(1) for match in URL_PASSWORD.finditer(text)]
    long = [m.span() for m in CANDIDATE.finditer(text) if any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])]
    taken, end = [], 0
    for a, b in sorted(named):
        if a >= end:
            taken.append((a, b))
            end = b
    at = 0
    for a, b in long:
        while at < len(taken) and taken[at][1] <= a:
            yield taken[at]
            at += 1
        if at == len(taken) or taken[at][0] >= b:
            yield a, b
    yield from taken[at:]


def candidates(text: str, path: str, words: frozenset[str] = frozenset(DICTIONARY)) -> Iterator[tuple]:
    """Start, end, value and features of each candidate in a text."""
    for a, b in spans(text):
        yield (a, b, text[a:b], *features(text[a:b], text[max(0, a - 24):a], text[b:b + 12], path, words))


def find_candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = None,
                    words: frozenset[str] = frozenset(DICTIONARY)) -> DataFrame:
    """A row for each candidate of every document, with its place, value and features."""
    schema = StructType([docs.schema[key], *StructType.fromDDL(SCHEMA).fields])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *c) for i, (t, p) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
                    for c in candidates(t or "", p or "", words)]
            if rows:
                which, starts, ends, values, *rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(which)), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(values),
                     *(pa.array(c, pa.float64()) for c in rest)], names=schema.names)

    return docs.select(F.col(key), F.col(text).alias("__text"), (F.col(path) if path else F.lit("")).alias("__path")).mapInArrow(find, schema)


def example_findings(spark: SparkSession, n: int = 3_000, seed: int = 11) -> DataFrame:
    """Labelled findings to start with: ``text``, ``path`` and ``secret``. All credentials in it are made up at random."""
    chance = random.Random(seed)
    pick = lambda letters, size: "".join(chance.choice(letters) for _ in range(size))
    rows = []
    for i in range(n):
        path = chance.choice(["src/app.py", "config/prod.env", "docs/readme.md", "tests/example.txt", ""])
        letters = chance.choice([string.hexdigits[:16], string.ascii_letters + string.digits])
        if i % 4 == 1:
            value = pick(string.ascii_letters + string.digits * 2 + "!@#$%^&*.~-" * chance.randint(0, 2), chance.randint(6, 18))
            value = chance.choice([value, value, pick(string.ascii_lowercase, chance.randint(8, 14)),
                                   "".join(chance.choice(DICTIONARY) for _ in range(2)) + chance.choice(["", "!", str(chance.randint(1, 2030))])])
            name = chance.choice(SECRET_WORDS)
            rows.append((chance.choice([f'{name} = "{value}"', f"{name}: '{value}'", f"db://user:{value}@host/data"]), path, 1))
        elif i % 8 == 2:
            value = chance.choice(["None", "required", "string", "your_password", "getpass()", "os.environ['TOKEN']", "${PASSWORD}", "<token>", "true", "self.token",
                                   chance.choice(DICTIONARY), chance.choice(DICTIONARY), str(chance.randint(1, 99))])
            quote = chance.choice(["", '"']) if REFERENCE.match(value) and "'" not in value else ""
            rows.append((f"{chance.choice(SECRET_WORDS)}{chance.choice([': ', ' = ', '='])}{quote}{value}{quote} {chance.choice(DICTIONARY)}", path, 0))
        elif i % 2:
            name = chance.choice(SECRET_WORDS)
            value = pick(letters, chance.choice([20, 24, 32, 40, 40, 64])) + chance.choice(string.digits) + chance.choice("abcdef")
            rows.append((chance.choice([f'{name} = "{value}"', f"{name.upper()}={value}", f"my {name}: {value} ok"]), path, 1))
        else:
            words = "-".join(chance.choice(DICTIONARY) for _ in range(3))
            value = chance.choice([f"{words}-{chance.randint(1, 999)}", f"your_{words}_1", pick(string.hexdigits[:16], 39) + "1a", f"{'x' * 16}1",
                                   "-".join(pick(string.hexdigits[:16], k) for k in (8, 4, 4, 4, 12)) + "a1"])
            name = chance.choice(HARMLESS_WORDS + SECRET_WORDS[:3]) if value.startswith(("your", "xxx", words)) else chance.choice(HARMLESS_WORDS)
            rows.append((f"{name} {value}" if chance.random() < 0.5 else f'{name} = "{value}"', path, 0))
    return spark.createDataFrame(rows, "text string, path string, secret int")


def train(findings: DataFrame, trees: int = 40, depth: int = 8, words: frozenset[str] = frozenset(DICTIONARY)) -> RandomForestClassificationModel:
    """Fits the forest on labelled findings: ``text`` around one candidate, ``path`` and ``secret`` (0 or 1)."""
    rows = find_candidates(findings, key="secret", path="path", words=words)
    forest = RandomForestClassifier(labelCol="secret", featuresCol="features", numTrees=trees, maxDepth=depth, seed=3)
    return forest.fit(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows))


def find_secrets(docs: DataFrame, model: RandomForestClassificationModel, key: str = "doc_id", text: str = "text",
                 path: str | None = None, threshold: float = 0.5, words: frozenset[str] = frozenset(DICTIONARY)) -> DataFrame:
    """Every candidate of every document: key, ``start``, ``end``, ``value``, ``score`` and ``is_secret``.

    ``words`` is the dictionary that the model was trained with. Null and empty texts and empty
    tables have no candidates; long texts are read whole. Other columns are not read. Repeated rows
    repeat their findings.
    """
    found = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(find_candidates(docs, key, text, path, words))
    score = vector_to_array("probability")[1]
    return model.transform(found).select(key, "start", "end", "value", score.alias("score"), (score >= threshold).alias("is_secret"))


def redact(docs: DataFrame, findings: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents, all columns kept, with every value found to be secret replaced by ``mark`` where it stands.

    Where rows with one key have different texts, each text loses the findings that it has.
    """
    found = findings.filter("is_secret").groupBy(F.col(key).alias("key")).agg(F.array_sort(F.collect_set(F.struct("start", "end", "value"))).alias("places"))
    whole = F.col(f"docs.`{text}`")
    part = lambda a, b: F.substr(whole, a + 1, b - a)
    state = lambda done, at: F.struct(done.alias("done"), at.alias("at"))
    step = lambda s, p: F.when((p.start >= s["at"]) & (part(p.start, p.end) == p.value), state(
        F.concat(s.done, part(s["at"], p.start), F.lit(mark)), p.end)).otherwise(s)
    clean = F.aggregate("found.places", state(F.lit(""), F.lit(0)), step, lambda s: F.concat(s.done, F.substr(whole, s["at"] + 1)))
    joined = docs.alias("docs").join(found.alias("found"), F.col(f"docs.`{key}`").eqNullSafe(F.col("found.key")), "left")
    return joined.select(*(F.when(F.col("found.places").isNull(), whole).otherwise(clean).alias(c) if c == text else F.col(f"docs.`{c}`") for c in docs.columns))
