"""Dashboard jobs: each reads one data folder and returns a view.

Every function takes ``(spark, folder)`` and returns a lazy DataFrame. Jobs
whose plan reads the active legs in several branches stage them once in the
shared work folder (see :func:`flightlens.session.stage_table`), so the
per-leg de-duplication shuffle runs once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import insights, views
from flightlens.operators.legs import (
    ALL_CARRIERS,
    active_legs,
    enrich_flights,
    with_carrier_name,
    with_day_of_week,
)
from flightlens.plans.tables import FlightTables
from flightlens.session import stage_table
from flightlens.sources.tables import FLIGHT_NAMES

STATE = ("state",)


# National views -------------------------------------------------------------

def active_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Active legs with every flights column, Sunday-first weekday and carrier name."""
    t = FlightTables(spark, folder)
    legs = with_day_of_week(active_legs(t.flights()))
    named = with_carrier_name(legs, t.carriers())
    return named.select(*FLIGHT_NAMES, "FL_DATE_MONTH", "day_of_week", "carrier_name")


def enriched_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Current legs with origin attributes, route, full flight number and state."""
    t = FlightTables(spark, folder)
    out = enrich_flights(t.flights(), t.airports())
    return out.select(*FLIGHT_NAMES, "ORIGIN_NAME", "ORIGIN_MUNICIPALITY", "ORIGIN_LATITUDE",
                      "ORIGIN_LONGITUDE", "ORIGIN_ISO_REGION", "ROUTE", "FULL_FL_NUM",
                      "FL_DATE_MONTH", "CRS_DEP_TIME_MINUTES", "state")


def carrier_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Mean departure delay per airline: the dashboard's carrier ranking."""
    t = FlightTables(spark, folder)
    return views.carrier_delays(t.active(), t.carriers())


def temporal_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Month by weekday heat map of mean delay and delay counts."""
    return views.temporal_delays(FlightTables(spark, folder).active())


def temporal_deviation(spark: SparkSession, folder: str) -> DataFrame:
    """Heat-map cells compared with the average cell."""
    return insights.temporal_deviation(temporal_delays(spark, folder))


def airport_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per departure airport statistics for the map."""
    t = FlightTables(spark, folder)
    return views.airport_stats(t.active(stage=True), t.airports())


def airport_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Departures and mean delay per airport and month."""
    return views.airport_monthly(FlightTables(spark, folder).active())


def airport_monthly_lookup(spark: SparkSession, folder: str, airport: str | None = None) -> DataFrame:
    """One airport's monthly rows; by default the busiest origin's."""
    legs = FlightTables(spark, folder).active(stage=airport is None)
    monthly = views.airport_monthly(legs)
    if airport is None:
        return monthly.join(insights.busiest_origin(legs), "airport_code", "left_semi")
    return monthly.where(F.col("airport_code") == F.lit(airport))


def airport_top_routes(spark: SparkSession, folder: str, k: int = 10, min_flights: int = 100) -> DataFrame:
    """The ``k`` most delayed destinations per airport among routes with enough delays."""
    return views.airport_top_routes(FlightTables(spark, folder).active(), k=k, min_flights=min_flights)


def airport_route_lookup(spark: SparkSession, folder: str, airport: str | None = None) -> DataFrame:
    """One airport's most delayed destinations; by default the busiest origin's.

    Only that airport's legs are ranked.
    """
    legs = FlightTables(spark, folder).active(stage=airport is None)
    if airport is None:
        busiest = insights.busiest_origin(legs).first()
        airport = busiest and busiest["airport_code"]
    return views.airport_top_routes(legs.where(F.col("ORIGIN") == F.lit(airport)))


def delay_causes_lookup(spark: SparkSession, folder: str, carrier: str = ALL_CARRIERS,
                        month: int | None = None) -> DataFrame:
    """Delay causes of one carrier and month; by default of all carriers in the first month."""
    t = FlightTables(spark, folder)
    legs = t.active(stage=month is None)
    if month is None:
        month = legs.agg(F.min(F.month("FL_DATE"))).first()[0]
    causes = views.delay_causes(legs.where(F.month("FL_DATE") == F.lit(month)), t.carriers())
    return insights.delay_causes_lookup(views.delay_causes_long(causes), carrier, month)


def state_index(spark: SparkSession, folder: str) -> DataFrame:
    """The origin states that have state views, in sorted order."""
    t = FlightTables(spark, folder)
    return insights.state_index(t.active(), t.airports())


def airport_views_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly and top-route lists packed into one record per airport."""
    legs = FlightTables(spark, folder).active(stage=True)
    return insights.airport_views_nested(views.airport_monthly(legs),
                                         views.airport_top_routes(legs))


def busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 150 busiest routes with daily flight and late-flight averages."""
    return views.busiest_routes(FlightTables(spark, folder).active(stage=True))


def route_daily_late_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Per route, late days and mean daily distinct late flights."""
    return views.route_daily_late_flights(FlightTables(spark, folder).active())


def daily_late_flights_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per departure airport, late days and sketched mean daily late flights."""
    legs = FlightTables(spark, folder).active().where(F.col("ORIGIN").isNotNull())
    return views.daily_late_flights_approx(legs.withColumnRenamed("ORIGIN", "airport_code"),
                                           ["airport_code"])


def delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Cause volumes and means per carrier and month, plus all carriers."""
    t = FlightTables(spark, folder)
    return views.delay_causes(t.active(), t.carriers())


def delay_causes_long(spark: SparkSession, folder: str) -> DataFrame:
    """The delay-cause view with one row per cause."""
    return views.delay_causes_long(delay_causes(spark, folder))


def departure_time_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay in 50 sine bins and 50 cosine bins of scheduled departure time."""
    return views.departure_time_bins(FlightTables(spark, folder).active())


def hourly_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay and flight count per scheduled departure hour."""
    return views.hourly_delays(FlightTables(spark, folder).active())


def dimension_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values of the dashboard's state, month and carrier filters."""
    t = FlightTables(spark, folder)
    return insights.dimension_values(t.active(), t.airports(), t.carriers())


def route_search(spark: SparkSession, folder: str, origin: str | None = None,
                 dest: str | None = None, sort: str | None = None) -> DataFrame:
    """Route lookup with per-route delay count and mean."""
    stats = views.route_delays(FlightTables(spark, folder).active())
    return insights.route_search(stats, origin, dest, sort)


def _airport_and_routes(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    t = FlightTables(spark, folder)
    legs = t.active(stage=True)
    return views.airport_stats(legs, t.airports()), views.busiest_routes(legs)


def routes_touching_airport(spark: SparkSession, folder: str, airport: str | None = None,
                            n: int = 150) -> DataFrame:
    """Flags busiest routes that start or end at an airport (default: the busiest origin)."""
    legs = FlightTables(spark, folder).active(stage=True)
    if airport is None:
        airport = insights.busiest_origin(legs).first()["airport_code"]
    return insights.routes_touching(views.busiest_routes(legs, limit=n), airport, n)


def route_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Busiest routes with both ends' coordinates, undrawable routes dropped."""
    stats, routes = _airport_and_routes(spark, folder)
    return insights.route_endpoints(routes, stats)


def classify_airports(spark: SparkSession, folder: str) -> DataFrame:
    """Hub and international classes of departure airports."""
    return insights.classify_airports(stage_table(airport_stats(spark, folder), "airport-stats"))


def top_route_pattern(spark: SparkSession, folder: str) -> DataFrame:
    """Summary of the five busiest drawable routes."""
    stats, routes = _airport_and_routes(spark, folder)
    stats = stage_table(stats, "airport-stats")
    return insights.top_route_pattern(insights.route_endpoints(routes, stats),
                                      insights.classify_airports(stats))


def airport_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Top five airports by traffic, delay and daily late flights."""
    return insights.airport_leaderboards(airport_stats(spark, folder))


def leaderboard_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges quoted in the airport summary."""
    stats = airport_stats(spark, folder)
    return insights.leaderboard_ranges(insights.airport_leaderboards(stats), stats)


def airport_disruption_days(spark: SparkSession, folder: str) -> DataFrame:
    """Disrupted departures per airport and day against the level of the 28 days before."""
    return views.airport_disruption_days(FlightTables(spark, folder).current())


# Per origin state ----------------------------------------------------------

def state_carrier_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Mean delay per airline within each origin state."""
    t = FlightTables(spark, folder)
    return views.carrier_delays(t.active(by=STATE), t.carriers(), by=STATE)


def state_temporal_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Month by weekday heat map within each origin state."""
    return views.temporal_delays(FlightTables(spark, folder).active(by=STATE), by=STATE)


def state_airport_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Airport statistics within each origin state."""
    t = FlightTables(spark, folder)
    return views.airport_stats(t.active(by=STATE, stage=True), t.airports(), by=STATE)


def state_busiest_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 busiest routes departing each state."""
    legs = FlightTables(spark, folder).active(by=STATE, stage=True)
    return views.busiest_routes(legs, by=STATE, limit=50)


def state_delay_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Delay-cause view within each origin state."""
    t = FlightTables(spark, folder)
    return views.delay_causes(t.active(by=STATE), t.carriers(), by=STATE)


def state_departure_time_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Sine, cosine and hour bins of departure time within each origin state."""
    return views.departure_time_view(FlightTables(spark, folder).active(by=STATE), by=STATE)
