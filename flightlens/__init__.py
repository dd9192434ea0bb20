"""flightlens: airline on-time analytics as Spark DataFrame jobs.

The package turns landed flight records into a clean flights table, a model
feature table, dashboard delay views (national and per origin state), route
graph measures, trained delay models and scored flight requests. Every job is a
composition of DataFrame operations so that Catalyst plans it and the same code
runs on a laptop or a cluster.
"""

__version__ = "0.1.0"
