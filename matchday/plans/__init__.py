"""The jobs: one function per job taking (spark, folder of landing tables).

``*_sql`` modules hold reference SQL (DuckDB dialect) that states what a job
returns; the tests compare each job with it.
"""
