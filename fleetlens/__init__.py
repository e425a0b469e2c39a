"""fleetlens: Spark jobs that turn database-fleet telemetry into reports.

The package is organised by role:

* ``sources``   -- declared schemas and readers for the exported telemetry tables.
* ``functions`` -- Column-expression helpers (packed dates, durations, text slicing).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (latest poll,
  consecutive-poll pairing, per-group top-k, graph closure, profiling).
* ``plans``     -- the reports themselves, one module per subject area; each report
  is a DataFrame function plus a ``run_*`` wrapper that reads its tables from a folder.
* ``streaming`` -- Structured Streaming twins of the batch reports.
"""

__version__ = "0.1.0"
