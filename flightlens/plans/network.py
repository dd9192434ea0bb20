"""Route-network jobs over one data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import features, graph
from flightlens.plans.tables import FlightTables
from flightlens.session import fresh_dir
from flightlens.sources.files import read_edge_list_csv, write_edge_list_csv


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    legs = FlightTables(spark, folder).current().select("ORIGIN", "DEST")
    return graph.route_edges(legs)


def route_graph_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the weighted edge list, store it as CSV and read it back typed."""
    path = fresh_dir(spark, "route-edges")
    write_edge_list_csv(_edges(spark, folder), path)
    return read_edge_list_csv(spark, path)


def airport_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted airport vocabulary over every flights row."""
    return graph.airport_codes(FlightTables(spark, folder).flights())


def airport_degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Out- and in-degree of every airport."""
    return graph.airport_degrees(_edges(spark, folder))


def graph_size(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of airports and routes."""
    return graph.graph_size(_edges(spark, folder))


def airport_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted and weighted in- and out-strength of every airport."""
    return graph.airport_strength(_edges(spark, folder))


def airport_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of the unweighted route graph."""
    return graph.airport_pagerank(_edges(spark, folder), weighted=False)


def origin_pagerank_features(spark: SparkSession, folder: str) -> DataFrame:
    """Classifier rows with the PageRank of their origin in the unweighted route
    graph, the graph feature of the late-departure models.

    Rows whose origin is not a vertex (no route with both ends) are dropped, as
    an inner join does. The rank table has one row per airport; the planner
    broadcasts it when it is small and shuffles otherwise.
    """
    ranks = graph.airport_pagerank(_edges(spark, folder), weighted=False)
    rows = features.late_training_rows(FlightTables(spark, folder).current())
    return features.with_origin_pagerank(rows, ranks).select(*rows.columns, "pagerank")


def airport_pagerank_weighted(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank with routes weighted by their flights."""
    return graph.airport_pagerank(_edges(spark, folder), weighted=True)
