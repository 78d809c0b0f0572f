"""Typed, projected reads of a tenant's tables and schema conformance."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from readerscope import schemas


def table_path(root: str, name: str) -> str:
    """Location of one stored table under a tenant root."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str, columns: Iterable[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema, optionally projected.

    The schema is given, never inferred; the projection and any later filter reach
    the Parquet scan (``ReadSchema`` and ``PushedFilters`` in the plan).
    """
    reader = spark.read.schema(schemas.SCHEMAS[name])
    if fmt == "parquet":
        df = reader.parquet(table_path(root, name))
    elif fmt == "csv":
        df = reader.option("header", "true").csv(f"{root.rstrip('/')}/{name}.csv")
    elif fmt == "json":
        df = reader.json(f"{root.rstrip('/')}/{name}.json")
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return df.select(*columns) if columns else df


class Tables:
    """Lazy access to a tenant's tables; each attribute is a fresh typed scan."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.SCHEMAS:
            return scan_table(self.spark, self.root, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)


#: Column that lists, per row, the columns whose value could not be read as the declared type.
MALFORMED = "_malformed"


def conform_schema(df: DataFrame, table: str, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Cast to the declared types and order; absent columns and nulls become their default, if there is one.

    A default is a value, or a column over the given rows, such as a key made from other values. A value that can't be read as the declared type becomes null, so it does not fail the load; its column is
    named in ``MALFORMED``, by which the constraint checks reject the row. That column is there only if a type differs.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols, read = [], {}
    for name, typ in schemas.column_types(table).items():
        default = F.lit(defaults.get(name)).cast(typ)
        if name in present:
            read[name] = F.col(name).try_cast(typ)
            cols.append((F.when(F.col(name).isNull(), default).otherwise(read[name]) if name in defaults else read[name])
                        .alias(name))
        else:
            cols.append(default.alias(name))
    given, declared = dict(df.dtypes), dict(df.select(*cols).dtypes)
    failed = [F.when(F.col(name).isNotNull() & value.isNull(), F.lit(name))
              for name, value in read.items() if given[name] != declared[name]]
    if failed:
        cols.append(F.array_compact(F.array(*failed)).alias(MALFORMED))
    return df.select(*cols)
