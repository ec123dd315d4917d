"""DuckDB SQL stating what queries return, over the input tables as views of the same names."""

from starloom.oracles.sql import all_sql

__all__ = ["all_sql"]
