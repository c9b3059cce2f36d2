"""Text, citation-graph and web-log analytics as Spark DataFrame jobs.

The package is organised by role:

* ``quarry.functions`` - column expressions (tokenizers, the access-log
  grammar, the Java string hash used for shard numbers, edge parsing).
* ``quarry.sources`` - readers for line tables and text files, and the
  text / sharded / sequence-file sinks.
* ``quarry.operators`` - ``DataFrame -> DataFrame`` operators that compose
  with ``DataFrame.transform``.
* ``quarry.plans`` - complete queries over a folder of input tables, and the
  path-to-path batch jobs that write their results.
* ``quarry.streaming`` - Structured Streaming versions of the counting jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
