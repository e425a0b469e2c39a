"""The reports, one module per subject; each is a DataFrame function, most with a ``run_<report>(spark, folder)`` wrapper."""
