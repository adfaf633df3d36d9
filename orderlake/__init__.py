"""orderlake: a Spark-native store-order lake.

Decodes order messages, lands them in a time-partitioned raw zone, curates
them into partitioned Parquet, refreshes a serving table, and reports revenue
and demand by store, drink, sales channel and hour.  See README.md.
"""

__version__ = "0.1.0"
