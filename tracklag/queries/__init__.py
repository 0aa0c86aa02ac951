"""Predefined queries. Each takes a session and a folder of input tables, and returns a DataFrame.

Queries that also write take an `output` folder, which defaults to a new folder under
`spark.checkpoint.dir`. Queries expressible in plain SQL have an equivalent statement in `sql/`.
"""
