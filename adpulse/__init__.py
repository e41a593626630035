"""adpulse: click and impression analytics on Spark.

Counts clicks in event-time windows (with late data), ranks ads, estimates
unique reach from mergeable HyperLogLog sketches, spreads hot keys, combines
batch history with live counts into totals and click-through rates, and keeps
the numbers trustworthy with signatures, impression matching, deduplication
and reconciliation. Everything is built from DataFrame and Structured
Streaming operations so that Catalyst plans it and the cluster scales it.
"""

__version__ = "0.1.0"
