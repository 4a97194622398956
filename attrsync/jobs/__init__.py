"""Built-in jobs that run on the input tables.

Every job is a function ``(spark, data, **settings) -> DataFrame`` in the ``queries`` module of its area. If its
result can be expressed in SQL, an adjacent ``.sql`` file named after the job contains the DuckDB reference query.
"""
