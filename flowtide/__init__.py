"""flowtide: network-flow analytics on Spark.

Reads collector spool lines, packets, payload samples and decoded DNS/TLS
records; validates, normalises and geo-enriches flows into a flow table; meters
packets into flows; classifies payloads by rule; deduplicates DNS and TLS
observations; and scores flows for anomalies. Every job is a DataFrame plan, in
batch or with Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
