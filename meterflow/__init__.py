"""meterflow: batch and streaming analytics for electricity-meter readings on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
operators), ``sources`` (tables, files and the live topic), ``streaming`` (stream
jobs and their state) and ``plans`` (the jobs, one function per query).
"""

__version__ = "0.1.0"
