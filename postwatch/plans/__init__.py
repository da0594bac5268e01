"""The jobs: each ``(spark, sf_dir)`` function reads the landed tables under ``sf_dir``,
runs one job or one of its steps over every row, and returns the result DataFrame."""
