"""Vector column checks, kept as JVM expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bad_element(vector: Column) -> Column:
    """True when some element is null, NaN or infinite."""
    return F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def vector_error(vector: Column, dimension: int) -> Column:
    """The first failing check of a vector, or null when it is good.

    Checks, in order: 'null_vector', 'wrong_dimension' (empty included),
    'bad_element' (null, NaN or infinite element).
    """
    return (F.when(vector.isNull(), F.lit("null_vector"))
            .when(F.size(vector) != dimension, F.lit("wrong_dimension"))
            .when(bad_element(vector), F.lit("bad_element")))


def is_zero(vector: Column) -> Column:
    """True when every element is zero."""
    return F.forall(vector, lambda x: x == 0)


def conform_schema(df, schema, vector_column: str | None = None, dimension: int | None = None,
                   key: str | None = None):
    """Fit rows to a declared schema and mark the rows that do not fit.

    Every declared field is cast with ``try_cast``; a value that cannot be
    cast becomes null and the row gets ``error`` 'bad_<field>'.  A ``key``
    must be non-null ('null_key') and the vector column, when given, must
    pass ``vector_error``.  The first failing check wins; ``error`` is null
    for a row that fits.  Columns missing from ``df`` fail before any job.
    """
    from pyspark.sql.types import StructType

    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")
    casts = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema.fields}
    error = F.lit(None).cast("string")
    checks = []
    if key is not None:
        checks.append((F.col(key).isNull(), "null_key"))
    for f in schema.fields:
        lost = F.col(f.name).isNotNull() & casts[f.name].isNull()
        checks.append((lost, f"bad_{f.name}"))
    for cond, reason in reversed(checks):
        error = F.when(cond, F.lit(reason)).otherwise(error)
    if vector_column is not None and dimension is not None:
        error = F.coalesce(error, vector_error(casts[vector_column], dimension))
    return df.select(*[casts[f.name].alias(f.name) for f in schema.fields],
                     error.alias("error"))
