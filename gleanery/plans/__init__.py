"""Jobs and reports, organized as one package per domain.

Each package contains DataFrame transformations, entry points that read and write the given paths,
a ``queries`` module with predefined runs over a data directory, and a ``sql`` module with equivalent
DuckDB queries that the tests use as a reference.
"""
