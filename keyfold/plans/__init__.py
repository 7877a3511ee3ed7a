"""The analytics jobs.

Each module holds jobs of one domain as ``DataFrame -> DataFrame`` functions over inputs in the
layout of the raw tables, plus, where a query's result can be stated in SQL, that SQL as a
constant (DuckDB dialect over views named like the tables) used by the test suite.
``keyfold.plans.tables`` binds every job to a folder of Parquet tables and
``keyfold.plans.runners`` runs the jobs file to file with their text layouts.
"""
