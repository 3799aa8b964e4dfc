"""ETL jobs, with one package per subject area.

Each module has three kinds of function:

- transformations, which take DataFrames and return a DataFrame;
- jobs, which take DataFrames, a `Warehouse` and run parameters, and write their result;
- entry points, which take `(spark, sf_dir)`, run a job end to end on the raw tables in the source
  directory `sf_dir` with a fresh warehouse, and return the result.

`duckdb_sql.py` in each package holds the reference SQL that tests compare those results against.
"""
