"""Cost, serving, quality, SQL workload and security monitoring of an AI platform, on Spark."""

__version__ = "0.1.0"
