"""Colour thresholds and display labels for dashboard values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    map_from_arrays,
    rint,
    try_element_at,
    when,
)

from foilwake.functions.columns import ColumnOrName, as_column

# Labels for leg codes and foiling flags, spelled exactly as they appear on the dashboards.
LEG_LABELS = {
    -1: "Unknow",
    0: "prestart",
    1: "Upwind 1",
    2: "Downwind 1",
    3: "Upwind 2",
    4: "Downwind 2",
    5: "Upwind 3",
    6: "Downwind 3",
    7: "Upwind 4",
    8: "Downwind 4",
    10: "Post race",
}
FOILING_LABELS = {0: "Displacement", 1: "Foiling"}


@dataclass(frozen=True)
class ColourThresholds:
    """Gauge colours: ``steps`` maps inclusive lower bounds to colours, and ``base`` applies below the lowest."""

    base: str
    steps: Mapping[float, str]

    @classmethod
    def in_percent(
        cls, base: str, steps: Mapping[float, str], full_scale: float
    ) -> ColourThresholds:
        """Create thresholds from percentages of the gauge's full scale."""
        return cls(
            base,
            {percent * full_scale / 100: colour for percent, colour in steps.items()},
        )

    def of(self, col: ColumnOrName) -> Column:
        """Return the colour for the value, or null if the value is null."""
        col = as_column(col)
        colour = when(col.isNull(), None)
        for threshold in sorted(self.steps, reverse=True):
            colour = colour.when(col >= threshold, self.steps[threshold])
        return colour.otherwise(self.base)


def map_lookup(key: ColumnOrName, mapping: Mapping) -> Column:
    """Look up the key in a small literal map, returning null if it is missing."""
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


def label_or_null(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Return the label for a code stored as a double, or null if the code is unmapped."""
    return map_lookup(code, {float(key): label for key, label in labels.items()})


def label_or_number(code: ColumnOrName, labels: Mapping[int, str]) -> Column:
    """Return the label for a code. Unmapped integers are formatted as strings; fractional codes return null."""
    code = as_column(code)
    return coalesce(
        label_or_null(code, labels),
        when(code == rint(code), format_string("%.0f", code)),
    )
