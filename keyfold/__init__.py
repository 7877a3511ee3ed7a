"""keyfold: keyed batch and streaming analytics over text, delimited records and tables, on Spark.

Layers:

* ``keyfold.functions`` — Column expressions: strict number parsing, tokenizers, UTC time
  helpers and the text layouts of the job outputs.
* ``keyfold.sources`` — readers (text lines, comma-separated records, Parquet tables) and
  text sinks with save modes and quarantine output.
* ``keyfold.operators`` — reusable DataFrame operators: keyed counts, sums, means, arg-min,
  ordered list collection, outer co-grouping, tokenizing, sketches, ordered-sequence
  operators that survive hot keys, ranking and PageRank.
* ``keyfold.plans`` — the analytics jobs, each a ``DataFrame -> DataFrame`` function, their
  bindings to a folder of Parquet tables and file-to-file runners.
* ``keyfold.streaming`` — Structured Streaming versions of the counting, dedup, enrichment
  and upsert jobs.
"""

__version__ = "0.1.0"
