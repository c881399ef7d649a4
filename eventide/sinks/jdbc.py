"""Database sinks: JDBC appends and parallel upserts, one transaction per partition.

``jdbc_append`` uses Spark's JDBC writer from the executors. ``partition_upserter``
builds a ``foreachPartition`` function for statements Spark's writer cannot
express, such as ``INSERT ... ON CONFLICT ... DO UPDATE``: each partition opens
one connection, binds the listed columns in order, sends the statements in
batches and commits once; on any error it rolls the partition back and raises,
so the Spark task fails and is retried or fails the job. Other partitions may
already be committed, so the statement itself must be idempotent (an upsert).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import islice

from pyspark.sql import DataFrame, Row

# Rows sent per executemany call.
DEFAULT_BATCH_ROWS = 1000


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table; a replayed batch is written again (at-least-once)."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})


def partition_upserter(
    connect: Callable[[], object],
    statement: str,
    columns: Sequence[str],
    batch_rows: int = DEFAULT_BATCH_ROWS,
) -> Callable[[Iterable[Row]], None]:
    """A ``foreachPartition`` function applying ``statement`` to every row of a partition in one transaction.

    ``connect`` returns a DB-API connection (it runs on the executor, so it
    must be importable there). Empty partitions open no connection.
    """

    def upsert_partition(rows: Iterable[Row]) -> None:
        it = iter(rows)
        chunk = [tuple(r[c] for c in columns) for r in islice(it, batch_rows)]
        if not chunk:
            return
        conn = connect()
        try:
            cursor = conn.cursor()
            try:
                while chunk:
                    cursor.executemany(statement, chunk)
                    chunk = [tuple(r[c] for c in columns) for r in islice(it, batch_rows)]
                conn.commit()
            except Exception:
                conn.rollback()
                raise
            finally:
                cursor.close()
        finally:
            conn.close()

    return upsert_partition


def upsert_statement(table: str, columns: Sequence[str], keys: Sequence[str],
                     update_columns: Sequence[str]) -> str:
    """An ``INSERT ... ON CONFLICT (keys) DO UPDATE`` statement with one placeholder per column.

    Only ``update_columns`` change for an existing key, set from the incoming
    row. Placeholders use the ``%s`` parameter style.
    """
    cols = ", ".join(columns)
    marks = ", ".join(["%s"] * len(columns))
    sets = ", ".join(f"{c} = EXCLUDED.{c}" for c in update_columns)
    return f"INSERT INTO {table} ({cols}) VALUES ({marks}) ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {sets}"


def upsert_in_parallel(df: DataFrame, connect: Callable[[], object], statement: str,
                       columns: Sequence[str], batch_rows: int = DEFAULT_BATCH_ROWS) -> None:
    """Run the partition upserter over every partition of ``df``."""
    df.foreachPartition(partition_upserter(connect, statement, columns, batch_rows))
