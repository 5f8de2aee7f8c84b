"""Portfolio snapshot analytics on Spark.

Conform position files of differing layouts into one typed holdings table, keep one
replaceable snapshot per fund and date, and compare snapshots: what was added, removed
and changed, by how much, and what moved most. Every operator is a function from
DataFrames to a DataFrame, so the work runs as ordinary Spark plans over many funds,
files and dates at once.
"""

__all__ = ["session", "schema"]
