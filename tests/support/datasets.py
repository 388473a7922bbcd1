"""Helpers for writing Parquet test datasets and reading them with plain Python or DuckDB."""

from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from gleanery.sources import tables
from gleanery.sources.tables import Table

ALL_TABLES = [value for value in vars(tables).values() if isinstance(value, Table)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, table: Table, rows: list[tuple]) -> str:
    """Write rows to a single Parquet file using the table's schema and return its path."""
    columns = (column.split() for column in table.schema.split(","))
    schema = pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )
    return str(path)


class Dataset:
    def __init__(self, folder: Path):
        self.path = str(folder)
        self._duckdb = duckdb.connect()
        for table in ALL_TABLES:
            self._duckdb.read_parquet(table.path_in(self.path)).create(table.name)

    @classmethod
    def of(cls, folder: Path, rows_by_table: dict[Table, list[tuple]]) -> "Dataset":
        """Create a dataset in ``folder`` from the given rows. Omitted tables are written empty."""
        for table in ALL_TABLES:
            write_rows(
                Path(table.path_in(str(folder))), table, rows_by_table.get(table, [])
            )
        return cls(folder)

    def rows(self, table: Table) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(table.path_in(self.path)).to_pylist()
        ]

    def sql(self, query: str) -> duckdb.DuckDBPyRelation:
        return self._duckdb.sql(query)
