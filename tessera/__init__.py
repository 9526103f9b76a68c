"""tessera: sales, log, feed and versioned-catalog analytics as Spark DataFrame jobs.

Every job is a function from DataFrames to a DataFrame built from built-in Spark
expressions, so Catalyst plans all of the work: filters and projections reach the
Parquet scan, aggregates run partially before each shuffle, and no table rows pass
through Python.

Subpackages:

* ``sources``   - reading the raw tables, CSV and JSON landing, feed and log files,
                  and the versioned change table.
* ``functions`` - column expressions shared by the jobs (tokens, fields, safe
                  parsing and exact arithmetic).
* ``operators`` - reusable DataFrame operators: salted skew join, range-bucketed
                  lag, top-N per group, split moving windows, exploded labels.
* ``plans``     - the analyses themselves, grouped by domain.
* ``streaming`` - the continuous log job.
"""

__version__ = "0.1.0"
