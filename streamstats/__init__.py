"""Keyed numeric event analytics on Spark DataFrames and Structured Streaming.

The library decodes and validates delimited offer messages, finds frequent keys
per time window with mergeable summaries, keeps an exponentially decayed score
per key, and trains, saves and applies a ridge regression over a scaled number
and a one-hot category.

Sub-packages:

- ``functions``: column expressions (record splitting, number grammar, UTC buckets).
- ``sources``: table, CSV, text-file and Kafka readers, sinks and run folders.
- ``operators``: DataFrame-to-DataFrame building blocks.
- ``streaming``: the same operators as Structured Streaming jobs.
- ``plans``: named jobs that read a folder of tables and return a DataFrame.
"""

__version__ = "0.1.0"
