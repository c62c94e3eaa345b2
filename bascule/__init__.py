"""bascule: vessel telemetry to bridge-opening forecasts, as Spark DataFrame jobs.

The package turns raw AIS message landings and a bridge state feed into a
15-minute feature table, trains and scores a classifier on it, and profiles
and monitors the data along the way.  Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst can prune, push down and plan the work at any scale.

Layout:
    functions/  column expressions (time parsing, geometry, flags)
    sources/    table readers and writers (parquet, CSV archive, keyed upsert)
    operators/  DataFrame transformations (decode, merge, resample, buckets, ...)
    streaming/  Structured Streaming collector and progress counters
    ml/         MLlib training, tuning, scoring and the model registry
    plans/      named end-to-end queries over a folder of tables, and jobs
"""

__version__ = "0.1.0"
