"""Reading and writing tables.

Tables are read by name from a folder of Parquet files (``<folder>/<name>.parquet``)
or from the session catalog, always with the declared schema when one is known.
Writers replace a location whole and hand back a DataFrame that reads the
written files, which also cuts the lineage of long jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lmframe.sources.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str | None, name: str) -> DataFrame:
    """Full scan of table ``name``.

    With a folder, reads ``<folder>/<name>.parquet`` with its declared schema.
    Without one, reads ``name`` from the session catalog (qualified or in the
    current namespace).  Filters and column selections applied afterwards reach
    the Parquet scan.
    """
    if folder is None:
        return spark.read.table(name)
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Create or wholly replace the Parquet table at ``path``; return a reader of it.

    Never point ``path`` at a table that ``df`` itself reads: Spark refuses to
    overwrite a location it is reading.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def save_table(df: DataFrame, name: str) -> None:
    """Create or wholly replace catalog table ``name`` (nested columns included)."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)


def write_json_lines(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write one text line per row from the string column ``column``.

    Nothing is collected: each task writes its own part file.  Returns a
    reader of the written lines (column ``value``).
    """
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
    return df.sparkSession.read.text(path)


def generate_records(spark: SparkSession, n: int, templates: dict[str, str],
                     key: str = "id") -> DataFrame:
    """Rows with ids 1..n and string columns formatted from the id.

    ``templates`` maps a column name to a ``format_string`` pattern with one
    ``%d`` (or ``%s``) for the id, e.g. ``{"to_email": "user%d@example.com"}``.
    Rows are generated on the executors by ``spark.range``.
    """
    rows = spark.range(1, n + 1).withColumnRenamed("id", key)
    return rows.select(key, *[F.format_string(pattern, F.col(key)).alias(name)
                              for name, pattern in templates.items()])


def project_columns(df: DataFrame, exprs: dict[str, object] | None = None,
                    renames: dict[str, str] | None = None,
                    keep: list[str] | None = None) -> DataFrame:
    """Select, append and rename columns in one projection.

    ``keep`` selects existing columns (all when omitted), ``exprs`` appends or
    replaces columns from Column expressions or SQL strings, and ``renames``
    renames the result.  Unknown columns fail before any job starts.
    """
    out = df.select(*keep) if keep else df
    if exprs:
        out = out.withColumns({name: F.expr(e) if isinstance(e, str) else e
                               for name, e in exprs.items()})
    if renames:
        missing = set(renames) - set(out.columns)
        if missing:
            raise ValueError(f"cannot rename unknown columns {sorted(missing)}")
        out = out.withColumnsRenamed(renames)
    return out
