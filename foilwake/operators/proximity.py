"""Grid-based spatial self-join that finds nearby positions without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, floor, sequence, struct

from foilwake.functions.geo import to_ecef, haversine_metres
from foilwake.session import materialize

_AXIS_COLUMNS = ("_x", "_y", "_z")

# Grid cell size in search radii. At this size, each position probes 3.4 cells on average.
_GRID_CELL_RADII = 4


def find_pairs_within_distance(
    positions_df: DataFrame, max_metres: float, same: Sequence[str], party: str
) -> DataFrame:
    """Return pairs of rows that match on ``same``, differ in ``party`` and are at most ``max_metres`` apart.

    The input needs ``latitude`` and ``longitude`` columns. Each pair has the ``same`` columns, the two rows
    as structs ``a`` and ``b`` (``a`` has the smaller ``party`` value), and their great-circle distance ``metres``.

    Positions are bucketed into a 3D grid, which works across the date line and at the poles. Each row is
    first joined to the other distinct parties in nearby cells and then only to their rows, so a dense
    cluster of rows from one party is never compared with itself.
    """
    cell_size = _GRID_CELL_RADII * max_metres
    # A chord is never longer than its arc; the extra millimetre covers floating-point error.
    search_radius = max_metres + 0.001
    ecef_columns = dict(zip(_AXIS_COLUMNS, to_ecef("latitude", "longitude")))
    ecef_df = materialize(positions_df.withColumns(ecef_columns))
    row_struct = struct(*positions_df.columns)
    cell_keys = [*same, *_AXIS_COLUMNS]

    cell_indices = [floor(col(axis) / cell_size).alias(axis) for axis in _AXIS_COLUMNS]
    indexed_df = ecef_df.select(
        *same, *cell_indices, col(party).alias("_other"), row_struct.alias("b")
    )
    probe_df = ecef_df.select(*cell_keys, row_struct.alias("a"))
    for axis in _AXIS_COLUMNS:
        nearby_cells = sequence(
            floor((col(axis) - search_radius) / cell_size),
            floor((col(axis) + search_radius) / cell_size),
        )
        probe_df = probe_df.withColumn(axis, explode(nearby_cells))

    distance = haversine_metres(
        "a.latitude", "a.longitude", "b.latitude", "b.longitude"
    )
    return (
        probe_df.join(indexed_df.select(*cell_keys, "_other").distinct(), cell_keys)
        .filter(col("a")[party] < col("_other"))
        .join(indexed_df, [*cell_keys, "_other"])
        .select(*same, "a", "b", distance.alias("metres"))
        .filter(col("metres") <= max_metres)
    )
