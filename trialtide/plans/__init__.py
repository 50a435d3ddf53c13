"""Spark jobs. Each takes a SparkSession and an input data directory and returns a DataFrame.

Jobs that also write files accept an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. The `*_sql` modules contain reference SQL implementations for the tests.
"""
