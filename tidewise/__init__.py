"""tidewise: Spark-native batch and streaming jobs for six small data workloads.

Bike-rental analysis, sensor monitoring with running statistics and alerts,
free-text cleaning with dead-letter routing, per-station weather averages,
click counting with a published running total, and a validated sales
pipeline from raw files to revenue reports.  Every transformation is a
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code serves batch tables and Structured Streaming sources.
"""

__version__ = "0.1.0"
