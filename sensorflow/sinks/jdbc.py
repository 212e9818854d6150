"""Database sinks: appending rows, and upserting a keyed table through a staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_rows(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 3, max_connections: int = 8) -> None:
    """Append rows to a table, flushing every ``batch_size`` rows, with at most ``max_connections`` writers.

    The rows are shuffled to the writers, so what computes them keeps its own parallelism.
    """
    (
        df.repartition(max_connections).write.format("jdbc")
        .option("url", url).option("dbtable", table).option("batchsize", batch_size)
        .options(**(properties or {})).mode("append").save()
    )


def append_batches(url: str, table: str, properties: dict[str, str] | None = None, batch_size: int = 3):
    """A ``foreachBatch`` function appending each micro-batch to a table (at least once)."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        append_rows(batch, url, table, properties, batch_size)

    return write


def merge_statement(target: str, staging: str, key: str, columns: list[str], version: str | None = None) -> str:
    """Standard SQL MERGE replacing whole rows by key, only by a higher ``version`` if one is named."""
    others = [c for c in columns if c != key]
    sets = ", ".join(f"{c} = s.{c}" for c in others)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    newer = f" AND s.{version} > t.{version}" if version else ""
    return (
        f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED{newer} THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def mysql_upsert_statement(target: str, staging: str, key: str, columns: list[str], version: str | None = None) -> str:
    """The same for MySQL, which has no MERGE.  Assignments run in order, so the version is set last."""
    others = sorted((c for c in columns if c != key), key=lambda c: c == version)
    value = "IF(s.{v} > {t}.{v}, s.{c}, {t}.{c})" if version else "s.{c}"
    sets = ", ".join(f"{target}.{c} = {value.format(c=c, v=version, t=target)}" for c in others)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return f"INSERT INTO {target} ({cols}) SELECT {vals} FROM {staging} s ON DUPLICATE KEY UPDATE {sets}"


def upsert_rows(df: DataFrame, url: str, table: str, key: str, properties: dict[str, str] | None = None,
                version: str | None = None) -> None:
    """Upsert a batch that holds at most one row per key: stage it, then merge in one statement.

    With ``version``, a row only replaces one of a lower version, so an old
    batch that is delivered again changes nothing.

    The batch is written to ``<table>_staging`` in parallel; the single MERGE
    runs on the database.
    """
    staging = f"{table}_staging"
    props = properties or {}
    df.write.format("jdbc").option("url", url).option("dbtable", staging).options(**props).mode(
        "overwrite"
    ).option("truncate", "true").save()
    jvm = df.sparkSession.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, props.get("user"), props.get("password"))
    try:
        stmt = conn.createStatement()
        statement = mysql_upsert_statement if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else merge_statement
        stmt.executeUpdate(statement(table, staging, key, df.columns, version))
        stmt.close()
    finally:
        conn.close()
