"""stridelog: activity-log analytics on Spark.

Workout snapshots and landed activity-feed pages go in; cleaned activity
tables, yearly and career reports, streaks, records, gear usage and refreshed
snapshots come out.  Every operator is a ``DataFrame -> DataFrame`` function
built from native Spark expressions, computed for all athletes at once.
"""

__version__ = "0.1.0"
