"""Opinion-poll and election-programme analytics on Spark, for many contests at once."""

__version__ = "0.1.0"
