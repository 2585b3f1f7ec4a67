"""brook: event-stream analytics as composable Spark DataFrame functions.

Keyed running aggregates and top-k, tumbling / sliding / session / count
windows, late-data routing, window / interval / as-of joins, feed cleaning,
timers, expiring state and resumable sources and sinks, all declared with the
DataFrame API so Catalyst and Structured Streaming plan the execution.

Subpackages:

* ``functions``  column expressions (decoding, splitting, parsing, time).
* ``sources``    table, text, message-log and file-tail readers.
* ``sinks``      text, per-task writer and key-value upsert sinks.
* ``operators``  batch operators: running aggregates, windows, joins, routing.
* ``streaming``  streaming forms with checkpoints and keyed state.
* ``plans``      the named jobs over the platform's tables.
"""

__version__ = "0.1.0"
