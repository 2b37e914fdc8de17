"""chatlake: live-stream chat analytics on Spark.

The package turns raw chat-socket frames and relay-topic records into a
date-partitioned chat table, answers the dashboard queries over it (windowed
message counts, channel, nickname and text search), produces activity and
data-quality reports, and maintains a channel catalog that it splits into
follower-balanced collector shards.

Layout:

- ``functions``: column expressions (time bucketing, case folding, JSON helpers).
- ``sources``: readers with declared schemas (tables, JSON channel lists, topics).
- ``sinks``: writers (date-partitioned chat table, versioned JSON, text, topics).
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``streaming``: Structured Streaming jobs built from the same operators.
- ``plans``: runnable jobs that read a folder of tables and return a DataFrame.
- ``cli``: ``python -m chatlake list`` / ``run`` for any job of ``plans``.
"""

__version__ = "0.1.0"
