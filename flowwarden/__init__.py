"""Network-flow intrusion detection on Spark, from raw captures to a monitored detector."""

__version__ = "0.1.0"
