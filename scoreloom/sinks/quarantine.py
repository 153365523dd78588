"""Quarantine tables, which retain rejected rows along with the rejection reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.sinks.keyed_table import KeyedTable


def quarantine_rows(df: DataFrame, folder: str, key: Sequence[str]) -> KeyedTable:
    """Insert rows into the table in ``folder``, deduplicating by ``key`` within the input and across runs."""
    schema = ", ".join(f"{name} {data_type}" for name, data_type in df.dtypes)
    table = KeyedTable(df.sparkSession, folder, schema, key)
    table.merge(df.dropDuplicates(list(key)))
    return table
