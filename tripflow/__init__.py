"""tripflow: trip-flow analytics for station-based bike share on Apache Spark.

The package turns a raw ride feed into clean trips, demand series, station
flow panels, hourly origin-destination graphs with centrality and community
measures, demand forecasts, station-level boosted-tree models with per-feature
attributions, and map-ready tables. Every operator is a ``DataFrame ->
DataFrame`` function built from Spark SQL and MLlib, so Catalyst plans the work
and the same code runs on a laptop or a large cluster.

Layout:

* ``tripflow.functions``  column expressions (time parsing, calendar parts,
  name cleaning, coordinate text, marker colours, error metrics)
* ``tripflow.sources``    readers and writers (ride feed, CSV trip folders,
  station mapping files, train/test splits, metrics, models)
* ``tripflow.operators``  relational, graph, time-series, model and
  explanation operators over DataFrames
* ``tripflow.plans``      end-to-end jobs that read a data folder and return a
  result DataFrame
* ``tripflow.streaming``  Structured Streaming versions of the ingest and the
  flow aggregates
"""

__version__ = "0.1.0"

CUTOFF = "2024-05-01 00:00:00"
"""Analysis cutoff: trips that start on or after it are outside the analyses."""
