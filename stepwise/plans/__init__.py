"""End-to-end jobs, one module per table family; each job takes
``(spark, base_dir)`` and returns a DataFrame."""
