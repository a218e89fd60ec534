"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the input tables it needs from ``data_dir``
and returns a DataFrame; jobs that save a table write it under a new folder of the shared checkpoint
folder and return the saved copy."""
