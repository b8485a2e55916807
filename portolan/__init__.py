"""Batch and streaming analytics for vessel position logs and categorised text collections.

Every operator is a DataFrame transformation built from Spark's own column functions, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans partial aggregation.

Sub-packages:

* ``functions`` - column expressions (report day, tokens, guarded ratios).
* ``sources``   - readers for the position log and the three text line tables, and sinks.
* ``operators`` - reusable relational building blocks (top-k, set coverage, bounded joins,
  connected components).
* ``plans``     - the analyses: traffic questions, feed quality, category-term association,
  collection audits, sketches, classification and the whole-program jobs.
* ``streaming`` - incremental versions over Structured Streaming and table merges.
"""
