"""Ready-made jobs: each reads the CI tables of one folder and runs one report.

Every job is a function ``(spark, folder, **parameters) -> DataFrame`` whose
parameters have defaults suited to a routine run.  Where the result can be
stated in plain SQL, the SQL sits beside the job as a constant named after
what it computes; the tests run it on DuckDB over the same Parquet files and
compare.
"""
