"""Built-in queries: functions that take a session and a source data directory and return a report.

Queries use the default thresholds quoted in their docstrings, unless the session overrides them
in ``spark.tallyward.settings``. Queries that persist data write to a new directory under
``spark.checkpoint.dir``; to choose the location, call the underlying job directly.
"""
