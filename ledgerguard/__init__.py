"""ledgerguard: payment-fraud analytics on Spark.

Point-in-time features over transaction tables and event streams, time-ordered
training sets that respect late labels, rule / tree / sequence scorers,
cost-based allow / review / block decisions with explanations, and drift
measurement that decides when to retrain.  Everything is expressed with
DataFrames, Spark SQL, MLlib and Structured Streaming so that it partitions
across a cluster.
"""

__version__ = "0.1.0"
