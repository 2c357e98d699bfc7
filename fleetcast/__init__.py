"""fleetcast: sensor telemetry ingest, forecasting and alerting on Spark.

The package turns raw robot tag readings (XML files, a message topic, a wide
CSV history) into clean per-robot time series, trains and applies a small
recurrent next-step forecaster, and raises alerts when a forecast leaves its
safe band. Every step is a DataFrame or Structured Streaming operator.

Subpackages:

* ``functions``  column expressions and channel definitions
* ``sources``    readers and writers (tables, XML, CSV, topic, checkpoints)
* ``operators``  DataFrame -> DataFrame building blocks
* ``streaming``  stateful stream monitor and its sinks
* ``plans``      end-to-end jobs over the stored tables
"""

__version__ = "0.1.0"
