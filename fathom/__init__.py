"""fathom: table-level analytics on Spark.

Cohort statistics, series smoothing, replayed set logs, serial ledger settlement, PageRank,
minimum spanning forests of road graphs, matrix products and static-file request resolution,
each written as DataFrame and Structured Streaming jobs that Spark plans and distributes.
"""

__version__ = "0.1.0"
