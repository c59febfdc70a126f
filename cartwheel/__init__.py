"""cartwheel: e-commerce clickstream ingestion and analytics on Apache Spark.

Messages are decoded, validated and stored in a partitioned JSON lake or a
quarantine; the lake feeds staging views, four incremental fact tables and
five reports, all expressed with the DataFrame API so that Catalyst plans
the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
