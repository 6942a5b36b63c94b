"""Appointment analytics and state maintenance for a medical booking service, on Spark.

The package is organised by role:

* ``sources``   - declared schemas, typed loading, versioned snapshots and id assignment.
* ``functions`` - reusable column expressions (slot times, text keys, rendering, JSON checks).
* ``operators`` - pure DataFrame-to-DataFrame jobs (views, sweeps, state, integrity, analytics).
* ``plans``     - runnable jobs that read a folder of tables and call the operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs, with upsert targets.
"""

DEFAULT_AS_OF = "2025-09-01 11:00:00"
