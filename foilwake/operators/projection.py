"""Projections that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, when


def with_columns_once(
    df: DataFrame, columns: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Add new columns that are evaluated once per row, optionally filtering rows by ``where``.

    Spark pushes a downstream filter below an ordinary projection by inlining the expressions it
    references, so a filter on six parsed fields would parse the text six more times. Filters on
    generator output are not pushed down.
    """
    struct_array = array(
        struct(*(column.alias(name) for name, column in columns.items()))
    )
    return df.select(
        "*", inline(struct_array if where is None else when(where, struct_array))
    )
