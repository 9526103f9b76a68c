"""The analyses, by domain.

* ``sales``    - counts, revenue, quota, seller standings, moving averages,
                 quarterly totals and the salted join over the sales star schema.
* ``patterns`` - rises over a series, running totals, threshold groups, rolling
                 averages and top earners.
* ``logs``     - access-log lines to typed error records, and summaries of them.
* ``feeds``    - audit and load of enveloped, pipe-delimited feed files.
* ``catalog``  - the versioned product catalog built from change batches, and the
                 bronze-layer program.

Each module pairs DataFrame-to-DataFrame functions with ``run_*`` functions that
read a folder of raw tables, and SQL statements of the same results used by the
tests.
"""
