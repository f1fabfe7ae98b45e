"""floorwatch: production-floor status analytics on Spark.

Production lines report START, ON and STOP events.  The package validates raw
status logs, quarantines bad rows, loads the rest incrementally into a star
schema (a fact of events, a line dimension and a status dimension) and computes
production cycles, uptime and downtime per line and for the whole floor.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst plans it and the work runs on the executors.
"""

__all__ = ["model"]
