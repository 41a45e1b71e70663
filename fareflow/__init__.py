"""fareflow: Spark-native preparation and analysis of taxi-trip records.

The package is organised in layers:

* ``fareflow.sources``   readers, writers, database loads and store helpers;
* ``fareflow.functions`` column expressions (time features, statistics helpers);
* ``fareflow.operators`` generic DataFrame operators (cleaning, encoding,
  profiling, joins, chart data) that know nothing about taxis;
* ``fareflow.plans``     the taxi jobs built from those operators: the green
  and yellow cleaning pipelines, their business questions and reports;
* ``fareflow.streaming`` Structured Streaming versions of ingest and counts.

Every operator takes and returns DataFrames; statistics are computed by Spark
aggregates and fed back to the rows as literals or through size-checked joins,
so no trip row ever passes through Python.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
