"""Type conversion for schema fields read from JSON members or CSV cells."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import transform

from foilwake.functions.parsing import parse_number, parse_time
from foilwake.operators.projection import with_columns_once
from foilwake.schema import NUMERIC, TEXT, TIME, Field, get_fields

# Fields of the same kind are converted as one array. A small loop runs faster than 47 separate
# expressions, whose generated method would be too large for the JVM to compile.
_CONVERSIONS: dict[str, Callable[[Column], Column]] = {
    NUMERIC: lambda raw_values: transform(raw_values, parse_number),
    TIME: lambda raw_values: transform(raw_values, parse_time),
    TEXT: lambda raw_values: raw_values,
}


def group_fields_by_kind(columns: Iterable[str]) -> dict[str, list[Field]]:
    """Return the schema fields for the given typed columns, grouped by kind."""
    groups: dict[str, list[Field]] = {}
    for field in get_fields(columns):
        groups.setdefault(field.kind, []).append(field)
    return groups


def with_typed_fields(
    df: DataFrame,
    groups: Mapping[str, list[Field]],
    raw_values: Mapping[str, Column],
    where: Column | None = None,
) -> DataFrame:
    """Add a typed column per field; ``raw_values`` maps each kind to an array of its fields' raw strings."""
    typed_arrays = {f"_{kind}": _CONVERSIONS[kind](raw_values[kind]) for kind in groups}
    field_exprs = [
        f"_{kind}[{index}] AS `{field.column}`"
        for kind, fields in groups.items()
        for index, field in enumerate(fields)
    ]
    return (
        with_columns_once(df, typed_arrays, where)
        .selectExpr("*", *field_exprs)
        .drop(*typed_arrays)
    )
