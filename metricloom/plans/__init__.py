"""Analysis pipelines, one module per subject.

Each module starts with its cleaning steps and reports, written as DataFrame transformations. An
optional ``run_study`` then runs the full pipeline from input paths to an output directory. Last
come the individual report jobs, which take ``(spark, data_dir)`` and read a directory of tables.

``<subject>_sql`` has reference DuckDB queries for those jobs, and the tests compare the results.
"""
