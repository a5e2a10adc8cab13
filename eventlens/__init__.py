"""eventlens: keyed event-stream analytics on Spark.

Plain functions from DataFrame to DataFrame that express tumbling time
windows, count windows, interval joins, watermarks and late-data handling,
rising-value alerts, running totals, event-line parsing and word counts with
Spark's DataFrame API, for batch tables and Structured Streaming alike.

Modules:

- ``eventlens.sources``: table loaders with declared schemas, text, collection,
  sequence and side-input sources.
- ``eventlens.sinks``: text, console, lifecycle (open / process / close) and
  result-table sinks.
- ``eventlens.functions``: column expressions (conversion, parsing, tokens,
  time arithmetic).
- ``eventlens.operators``: windows, joins, event time, ordered scans,
  stateful operators, approximate aggregates.
- ``eventlens.streaming``: stream runners, tables versioned by micro-batch and
  the streaming forms of the jobs.
- ``eventlens.plans``: the end-to-end jobs, each a function of
  ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
