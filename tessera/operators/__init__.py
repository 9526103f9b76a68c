"""Reusable DataFrame operators, each a composition of built-in Spark operations.

* ``skew``       - ``salted_join`` (spread hot keys over buckets), ``hot_keys``
                   (keys above a share of the rows, a bounded list).
* ``lag``        - ``lag_across_buckets``: previous value over an ordered series,
                   computed per range of the order with a small carry table.
* ``moving``     - ``moving_mean``: ROWS-frame moving mean split the same way.
* ``ranking``    - ``dense_top_n`` (top-N with ties, map-side group limit),
                   ``top_n_values`` (top-N distinct values of a whole table),
                   ``dense_ranks`` with ``magnitude_buckets`` (ranks per value bucket).
* ``cumulative`` - ``running_total_by_value``: RANGE-frame running sums on
                   per-value sums, joined back.
* ``labels``     - ``explode_labels``: one row per rule that holds.
* ``keys``       - ``null_safe_join`` and ``encode_keys`` (NULL-aware keys as plain
                   columns, so joins can reuse an earlier partitioning).
"""
