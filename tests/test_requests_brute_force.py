"""Request validation against a plain-Python validator of the same rules, over
every request of the test tables."""

from __future__ import annotations

import json
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from flightlens.plans import models

FIELDS = ["carrier", "day_of_week", "dep_time", "dest", "is_weekend", "month", "origin"]
INTEGER_TEXT = re.compile(r"^ *[+-]?[0-9]+ *\Z")


def _integer(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        if isinstance(v, float) and (math.isnan(v) or math.isinf(v) or v != math.floor(v)):
            return None
        v = int(v)
    elif isinstance(v, str) and INTEGER_TEXT.match(v):
        v = int(v.strip())
    else:
        return None
    return v if -(2 ** 31) <= v < 2 ** 31 else None


def _clock(v):
    if not isinstance(v, str):
        return None
    parts = v.strip().split(":")
    if len(parts) != 2 or not all(INTEGER_TEXT.match(p) for p in parts):
        return None
    h, m = (int(p.strip()) for p in parts)
    return 60 * h + m if 0 <= h <= 23 and 0 <= m <= 59 else None


def _validate(body):
    """``[(position, valid, values)]`` for one request body."""
    try:
        parsed = json.loads(body) if body is not None else None
        ok = body is not None
    except ValueError:
        ok = False
    if not ok or not (isinstance(parsed, dict) or (isinstance(parsed, list) and parsed)):
        return [(0, False, None)]
    items = [parsed] if isinstance(parsed, dict) else parsed
    out = []
    for pos, item in enumerate(items):
        if not isinstance(item, dict) or any(item.get(f) is None for f in FIELDS):
            out.append((pos, False, None))
            continue
        ints = [_integer(item[f]) for f in ("month", "day_of_week", "is_weekend")]
        minutes = _clock(item["dep_time"])
        if None in ints or minutes is None:
            out.append((pos, False, None))
            continue
        codes = [item[f].strip().upper() if isinstance(item[f], str) else None
                 for f in ("origin", "dest", "carrier")]
        out.append((pos, True, (*ints, minutes, *codes)))
    return out


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_validation_matches_plain_python(spark, request, which):
    folder = request.getfixturevalue(which)
    table = pq.read_table(os.path.join(folder, "flight_requests.parquet"),
                          columns=["REQUEST_ID", "BODY"]).to_pylist()
    bodies = {}
    for r in table:
        bodies.setdefault(r["REQUEST_ID"], r["BODY"])
    want = {(rid, pos): (valid, values) for rid, body in bodies.items()
            for pos, valid, values in _validate(body)}
    got = {}
    for r in models.request_validation(spark, folder).collect():
        values = (r["month"], r["day_of_week"], r["is_weekend"], r["dep_minutes"], r["origin"],
                  r["dest"], r["carrier"]) if r["valid"] else None
        got[(r["REQUEST_ID"], r["position"])] = (r["valid"], values)
        assert (r["error"] is None) == r["valid"]
    assert set(got) == set(want)
    diffs = [(k, got[k], want[k]) for k in want
             if got[k][0] != want[k][0]
             or (want[k][0] and any(w is not None and g != w
                                    for g, w in zip(got[k][1], want[k][1])))]
    assert not diffs, diffs[:5]
