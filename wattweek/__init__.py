"""wattweek: endurance-training analytics on Apache Spark.

Incremental ingest of activity records and sensor time series, and weekly
energy and time-in-zone reports for one athlete or many, in batch or with
Structured Streaming. See :mod:`wattweek.plans.jobs` for runnable reports,
:mod:`wattweek.plans.stages` for the daily pipeline and
:mod:`wattweek.streaming.jobs` for the streaming jobs.
"""

__version__ = "0.1.0"
