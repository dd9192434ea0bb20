"""Column expressions shared by every job: rounding, clock times, codes."""

from flightlens.functions.columns import (
    bin_right_closed,
    clock_minutes,
    full_flight_number,
    nan_to_null,
    origin_state,
    round_half_even,
    round1,
    round2,
    round4,
    route_label,
)

__all__ = [
    "bin_right_closed",
    "clock_minutes",
    "full_flight_number",
    "nan_to_null",
    "origin_state",
    "round_half_even",
    "round1",
    "round2",
    "round4",
    "route_label",
]
