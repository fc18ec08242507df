"""linkrank: wiki link graphs on Spark.

Link extraction from MediaWiki dumps, a PageRank variant over the link graph,
and checkpointed streams over arriving rank files, all as DataFrame plans.

Subpackages: ``functions`` (column expressions), ``sources`` (readers and
writers), ``operators`` (DataFrame transforms), ``plans`` (jobs and ready-made
queries), ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
