"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none calls Python per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Departure time is turned into an angle on the 24-hour clock.
MINUTES_PER_DAY = 1440

# Pattern of a US state inside an ISO 3166-2 region code such as "US-TX".
US_STATE_PATTERN = r"US-([A-Z0-9]{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN marks a missing measure in the landed files; store it as NULL.

    Spark orders NaN above every number, so a NaN left in place would pass
    filters such as ``DEP_DELAY > 10``.
    """
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def round_half_even(c: Column | str, digits: int) -> Column:
    """``rint(x * 10^digits) / 10^digits``: halves go to the even neighbour.

    Adding 0.0 turns a negative zero into a plain zero.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def round1(c: Column | str) -> Column:
    return round_half_even(c, 1)


def round2(c: Column | str) -> Column:
    return round_half_even(c, 2)


def round4(c: Column | str) -> Column:
    return round_half_even(c, 4)


def clock_minutes(c: Column | str) -> Column:
    """HHMM clock value to minutes after midnight: 2055 -> 1255, 2400 -> 1440."""
    v = _col(c)
    return (F.floor(v / 100) * 60 + F.pmod(v, F.lit(100.0))).cast("int")


def time_angle(minutes: Column | str) -> Column:
    """Angle ``2*pi*m/1440`` of a clock minute, evaluated left to right."""
    return F.lit(2.0) * F.lit(math.pi) * _col(minutes) / F.lit(float(MINUTES_PER_DAY))


def full_flight_number(carrier: Column | str = "OP_CARRIER",
                       number: Column | str = "OP_CARRIER_FL_NUM") -> Column:
    """Carrier code followed by the flight number, e.g. ``XY123``; NULL if either is."""
    return F.concat(_col(carrier), _col(number).cast("string"))


def route_label(origin: Column | str = "ORIGIN", dest: Column | str = "DEST") -> Column:
    """``ORIGIN-DEST``; NULL when either end is missing."""
    return F.concat(_col(origin), F.lit("-"), _col(dest))


def origin_state(region: Column | str) -> Column:
    """Two-character US state of an ISO region code, NULL when there is none.

    ``regexp_extract`` yields an empty string on no match, hence the ``nullif``.
    """
    return F.nullif(F.regexp_extract(_col(region), US_STATE_PATTERN, 1), F.lit(""))


def bin_right_closed(value: Column | str, lo: Column | str, hi: Column | str,
                     n_bins: int) -> Column:
    """Index 1..n of equal-width, right-closed bins over ``[lo, hi]``.

    The index is one plus the number of inner edges ``k*((hi-lo)/n) + lo``
    (k = 1..n-1) lying strictly below the value. The edges are the exact
    expressions a histogram with right-closed intervals uses, so values that sit
    on an edge land in the lower bin and ``lo`` lands in bin 1. When every value
    is equal all edges equal ``lo`` and there is one bin.
    """
    v, lo_c, hi_c = _col(value), _col(lo), _col(hi)
    width = (hi_c - lo_c) / F.lit(float(n_bins))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(n_bins - 1)),
        F.lit(1),
        lambda acc, k: acc + F.when(k * width + lo_c < v, 1).otherwise(0),
    )
