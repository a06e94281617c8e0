"""Generic transforms of nested columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def free_name(wanted: str, taken: Collection[str]) -> str:
    """``wanted``, or its first free variant with ``_1``, ``_2``, ... when it is taken."""
    name, n = wanted, 0
    while name in taken:
        n += 1
        name = f"{wanted}_{n}"
    return name


def unpack_struct(df: DataFrame, struct: str, *, without: Collection[str] = (), names: Mapping[str, str] | None = None) -> DataFrame:
    """The table with the fields of column ``struct`` as columns at its end, and without ``struct``.

    ``without`` leaves fields out and ``names`` renames others; both go by the
    fields' own names. A column name that is in use, ``struct`` itself
    included, gets a number (``free_name``). A NULL struct gives NULLs. A
    column that does not exist, or is no struct, changes nothing. It is one
    projection made from the schema, so it costs no pass over the data.
    """
    kind = df.schema[struct].dataType if struct in df.columns else None
    if not isinstance(kind, StructType):
        return df
    columns = {name: F.col(f"`{name}`") for name in df.columns}
    for field in kind.names:
        if field not in without:
            name = free_name((names or {}).get(field, field), columns)
            columns[name] = F.col(f"`{struct}`").getField(field).alias(name)
    del columns[struct]
    return df.select(*columns.values())
