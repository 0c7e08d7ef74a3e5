"""tidemark: event analytics as composable Spark DataFrame operators.

The library turns raw event feeds (behaviour streams, click logs, login and
order events, payment receipts, sensor and equipment text lines, customer JSON
messages) into analytics results: trending rankings, traffic counts, click
capping, event-sequence detection, interval joins, rule enrichment, sensor
alerts and late-data routing.

Layout:

- ``tidemark.sources``   readers with declared schemas, parsers of raw lines, rule snapshots and hashes
- ``tidemark.operators`` reusable ``DataFrame -> DataFrame`` building blocks
- ``tidemark.functions`` column expressions (hashes, time helpers)
- ``tidemark.plans``     the analytics jobs, one function per result table
- ``tidemark.sinks``     file sinks: text archives in minute folders with rolling part files
- ``tidemark.streaming`` checkpointed live forms of the jobs (keyed state, watermarks, exactly-once sinks)
- ``tidemark.cli``       every job as its own entry point, with restart-safe outputs
"""

__version__ = "0.1.0"
