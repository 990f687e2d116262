"""fleetgauge: fleet fuel, meter, repair and warehouse analytics on Spark.

Every report is a function that takes input DataFrames (or a folder of Parquet
tables) and returns a lazy DataFrame built from Spark's own relational
operators, so Catalyst prunes columns, pushes filters into the scan and picks
join strategies, and the work runs distributed on the cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "sinks"]
