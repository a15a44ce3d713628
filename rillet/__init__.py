"""rillet: stream and batch record jobs as Spark DataFrame transformations.

The package turns raw text feeds (queue records, landed line files, side
files) into typed tables and runs word counts, keyed reductions, broadcast
lookups, event-time windows with watermarks, two-stream session joins,
running totals with changelogs, text-overlap scoring and key-routed sinks.

Layout:

- ``functions``: column expressions (splitting, number parsing, time text).
- ``sources``: table, queue, text-file and side-file readers.
- ``operators``: reusable DataFrame -> DataFrame building blocks.
- ``plans``: complete batch jobs that read a data folder and return a result.
- ``streaming``: Structured Streaming jobs, including custom stateful operators.
- ``sinks``: key-routed and line text output, topic messages, key-value hashes.
- ``run``: a spark-submit entry point that runs one batch job.
"""

__version__ = "0.1.0"
