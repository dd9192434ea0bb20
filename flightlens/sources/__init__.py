"""Readers and writers for flights, airports, carriers and scoring requests."""

from flightlens.sources.tables import (
    AIRPORTS_SCHEMA,
    CARRIERS_SCHEMA,
    FLIGHT_COLUMNS,
    FLIGHTS_SCHEMA,
    REQUESTS_SCHEMA,
    clean_flights,
    read_airports,
    read_carriers,
    read_flights,
    read_requests,
)

__all__ = [
    "AIRPORTS_SCHEMA",
    "CARRIERS_SCHEMA",
    "FLIGHT_COLUMNS",
    "FLIGHTS_SCHEMA",
    "REQUESTS_SCHEMA",
    "clean_flights",
    "read_airports",
    "read_carriers",
    "read_flights",
    "read_requests",
]
