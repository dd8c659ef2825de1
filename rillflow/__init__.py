"""rillflow: click-stream analytics on Apache Spark.

The library is a set of plain functions from DataFrames to DataFrames, grouped as

* ``rillflow.sources``   - readers for the shop tables, text lines, CSV click tables and Kafka topics;
* ``rillflow.functions`` - column expressions and registered SQL functions (UDF, UDTF, UDAF);
* ``rillflow.operators`` - windows, rankings, joins, keyed running state, event-sequence detection, lateness;
* ``rillflow.streaming`` - Structured Streaming jobs with checkpoints and idempotent sinks;
* ``rillflow.plans``     - ready-made jobs over the shop tables, each a function of ``(spark, tables_dir)``.

Every operator works on batch DataFrames; the ones that make sense on unbounded input also accept
streaming DataFrames.  Work stays on the JVM side wherever Spark has a built-in operator for it.
"""

__version__ = "0.1.0"
