"""The batch jobs on job postings.

A job takes a session and a data folder, and returns its main result. Jobs that write results also take ``output_dir``;
without it they use a new folder in the cluster's shared storage. The ``*_sql`` modules state the same results in plain
SQL, which the tests run on DuckDB.
"""
