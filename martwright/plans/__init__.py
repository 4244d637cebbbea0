"""Warehouse subject areas, one package each.

Within a package, models are DataFrame transformations, ``jobs`` write models to a warehouse,
``queries`` run a job or model against a directory of raw tables, and ``expected_sql`` defines the
expected query results in DuckDB SQL.
"""
