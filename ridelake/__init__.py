"""ridelake: taxi-trip lake, warehouse models, data tests and ride streams on Spark.

Sub-packages:

* ``functions``  column expressions (time parsing, ids, codes, keys)
* ``sources``    readers: CSV, Parquet lake, JDBC, catalog tables
* ``sinks``      writers: Parquet, gzip CSV, tables, partitioned layouts
* ``operators``  reusable DataFrame operators (dedupe, zone joins, top-k, checks)
* ``plans``      the jobs: staging and core models, revenue mart, analyses,
                 ingest pipelines and the data-test report
* ``streaming``  ride-message codecs and Structured Streaming jobs
"""
