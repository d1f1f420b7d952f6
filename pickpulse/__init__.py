"""pickpulse: warehouse pick-activity analytics on Spark.

Workers log in, confirm picks and log out on handheld devices; every action is a
JSON event on a message bus.  This package turns those events into each worker's
picks-per-minute rate, keeps an event archive, current and historical rate tables
and a keyed dashboard feed, and carries the small text and JSON utilities that sit
around that job.

Every operator is a plain function from DataFrame to DataFrame, so the same code
answers questions about stored tables (batch) and live streams (Structured
Streaming).  Sub-packages:

* ``sources``   – reading the bus, shard streams, archives and text.
* ``functions`` – column expressions: JSON validation, rates, tokenising.
* ``operators`` – relational building blocks (state replay, joins, counts).
* ``sinks``     – idempotent table and message writers.
* ``streaming`` – the long-running streaming jobs.
* ``plans``     – named end-to-end jobs over a folder of tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
