"""Reader for the boats' recorded CSV logs.

Spark's CSV reader applies one header to all files, but exports differ in their columns and column
order. The logs are therefore read as numbered lines, and each line is joined to its own file's
header. The number of Spark jobs does not depend on the number of files, and large files are split.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
)

from foilwake.functions.columns import ColumnOrName, string_array_literal
from foilwake.functions.parsing import split_csv_line
from foilwake.operators.lookup import Lookup
from foilwake.operators.projection import with_columns_once
from foilwake.schema import COLUMNS, FIELDS, TEXT
from foilwake.session import materialize
from foilwake.sources import files
from foilwake.sources.fields import group_fields_by_kind, with_typed_fields


def file_boat() -> Column:
    """Extract the boat name from the log's file name."""
    return regexp_replace(substring_index("file_path", "/", -1), r"\.csv\z", "")


def header_columns() -> Column:
    """Return a header's distinct column names, each with the zero-based index (``place``) of its first occurrence."""
    return transform(
        array_distinct("names"),
        lambda name: struct(name.alias("name"), _header_index(name).alias("place")),
    )


def column_index(name: str) -> Column:
    """Return the column's zero-based index in the header, or -1 (which matches no cell) if it is missing."""
    return _header_index(lit(name))


def _header_index(name: Column) -> Column:
    return (array_position("names", name) - 1).cast("int")


def cell_at(place: ColumnOrName) -> Column:
    """Return the cell at index ``place``, or null if it is empty or missing."""
    cell = get("cells", place)
    return when(cell != "", cell)


class BoatLogs:
    """Log files, represented as a DataFrame of ``file_path``, ``line_no`` and ``line_text``.

    ``sizes`` lists the files with their actual ``size_bytes``; if omitted, sizes are computed assuming
    a one-byte line terminator.
    """

    def __init__(self, lines: DataFrame, sizes: DataFrame | None = None) -> None:
        self.lines = lines
        self._sizes = sizes

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, boats: Sequence[str] | None = None
    ) -> BoatLogs:
        """Read a folder's CSV files recursively, keyed by relative path and optionally filtered to ``boats``."""
        if not files.is_folder(spark, folder):
            raise FileNotFoundError(f"The log folder {folder} does not exist")
        text_df = spark.read.text(
            folder, recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        input_files = text_df.inputFiles()
        if not input_files:
            raise FileNotFoundError(f"The log folder {folder} holds no CSV file")

        root = files.absolute_path(spark, folder).rstrip("/")
        boat_filter = lit(True) if boats is None else file_boat().isin(*boats)
        with_path_df = text_df.select(
            "value", "_metadata", _relative_path(root, "_metadata.file_path")
        )
        lines, sizes = _assign_line_numbers(with_path_df.filter(boat_filter))
        # Zero-byte files yield no lines but must still appear in reports.
        files_df = (
            spark.createDataFrame(pa.table({"uri": input_files}))
            .select(_relative_path(root, "uri"))
            .filter(boat_filter)
        )
        return cls(
            lines, files_df.join(sizes, "file_path", "left").fillna({"size_bytes": 0})
        )

    def of_boats(self, *boats: str) -> BoatLogs:
        """Filter the logs to the given boats by file name."""
        boat_filter = file_boat().isin(*boats)
        return BoatLogs(
            self.lines.filter(boat_filter),
            None if self._sizes is None else self._sizes.filter(boat_filter),
        )

    @cached_property
    def _headers(self) -> Lookup:
        non_empty_line_no = when(col("line_text") != "", col("line_no"))
        file_stats = self.lines.groupBy("file_path").agg(
            F.min(non_empty_line_no).alias("header_line"),
            min_by("line_text", non_empty_line_no).alias("header"),
            F.sum(octet_length("line_text") + 1).alias("size_bytes"),
            count(non_empty_line_no).alias("filled_lines"),
        )
        if self._sizes is not None:
            file_stats = self._sizes.join(
                file_stats.drop("size_bytes"), "file_path", "left"
            )
        names = coalesce(split_csv_line("header"), array()).alias("names")
        total_rows = greatest(col("filled_lines") - 1, lit(0)).alias("total_rows")
        return Lookup(
            file_stats.select(
                "file_path", "size_bytes", total_rows, "header_line", names
            ),
            ["file_path"],
        )

    @property
    def files(self) -> DataFrame:
        """Per-file metadata: ``size_bytes``, ``total_rows``, ``header_line`` and column ``names``.

        The header is the file's first non-empty line.
        """
        return self._headers.table

    def with_header(self, lines: DataFrame, *header_exprs: ColumnOrName) -> DataFrame:
        """Evaluate ``header_exprs`` once per file against ``files`` and join the results to each line."""
        return self._headers.attach(lines, *header_exprs, spread_by="line_no")

    def data_lines(self, *header_exprs: Column) -> DataFrame:
        """Return the non-empty lines after each file's header, with ``header_exprs`` added."""
        lines = self.lines.filter(col("line_text") != "")
        joined_df = self.with_header(lines, "header_line", *header_exprs)
        return joined_df.filter(col("line_no") > col("header_line")).drop("header_line")

    def rows(self, *header_exprs: Column) -> DataFrame:
        """Return the data lines, each split into a ``cells`` array."""
        return with_columns_once(
            self.data_lines(*header_exprs), {"cells": split_csv_line("line_text")}
        )

    def typed(self, columns: Iterable[str] = COLUMNS) -> DataFrame:
        """Return rows with ``file_boat``, the requested typed columns and a ``bad_cells`` count of parse failures."""
        groups = group_fields_by_kind(columns)
        indices = {
            f"{kind}_places": transform(
                string_array_literal(field.wire_name for field in fields), _header_index
            )
            for kind, fields in groups.items()
        }
        lines = self.data_lines(
            file_boat().alias("file_boat"),
            *(expr.alias(name) for name, expr in indices.items()),
        )
        raw_values = {kind: transform(f"{kind}_places", cell_at) for kind in groups}
        typed_df = with_typed_fields(
            lines.withColumn("cells", split_csv_line("line_text")), groups, raw_values
        )

        bad_cells = lit(0).cast("bigint")
        for kind in sorted(groups.keys() - {TEXT}):
            parsed_values = F.expr(
                "array({})".format(", ".join(field.column for field in groups[kind]))
            )
            bad_cells += size(array_compact(raw_values[kind])) - size(
                array_compact(parsed_values)
            )
        return typed_df.withColumn("bad_cells", bad_cells).drop("cells", *indices)

    def lacking(self, *required: str) -> DataFrame:
        """Return the files whose header lacks required columns, listing those columns in ``missing``."""
        missing = array_except(string_array_literal(required), "names").alias("missing")
        return self.files.select("file_path", missing).filter(size("missing") > 0)

    def header_differences(self) -> DataFrame:
        """Return one row per difference between a file's header and the declared schema.

        A column can be ``missing``, ``undeclared`` or ``repeated``; ``reordered`` applies to the whole header.
        """
        declared = string_array_literal(field.wire_name for field in FIELDS)
        is_reordered = array_intersect("names", declared) != array_intersect(
            declared, "names"
        )
        diffs = {
            "missing": array_except(declared, "names"),
            "undeclared": array_except("names", declared),
            "repeated": array_distinct(
                F.filter("names", lambda name, place: place > _header_index(name))
            ),
            "reordered": when(is_reordered, array(lit(None).cast("string"))),
        }
        unpivoted_df = self.files.withColumns(diffs).unpivot(
            "file_path", list(diffs), "difference", "columns"
        )
        return unpivoted_df.select(
            "file_path", "difference", explode("columns").alias("column_name")
        )


def _assign_line_numbers(text_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines, numbered within each file, and the file sizes.

    Line counts per input split provide offsets, so each line can be numbered within its own partition. The scan
    is materialized because a rescan might see files that have grown or, with other executors, different splits.
    """
    split_keys = ["file_path", "split_start"]
    scanned_df = materialize(
        text_df.select(
            "file_path",
            col("_metadata.file_block_start").alias("split_start"),
            col("_metadata.file_size").alias("size_bytes"),
            monotonically_increasing_id().alias("scan_id"),
            col("value").alias("line_text"),
        )
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - col("lines")
    split_offsets = Lookup(
        scanned_df.groupBy(*split_keys, "size_bytes")
        .agg(F.min("scan_id").alias("first_id"), count("*").alias("lines"))
        .select(
            *split_keys,
            "size_bytes",
            (lines_before - col("first_id") + 1).alias("shift"),
        ),
        split_keys,
    )
    lines = split_offsets.attach(scanned_df, "shift", spread_by="scan_id").select(
        "file_path", (col("scan_id") + col("shift")).alias("line_no"), "line_text"
    )
    return lines, split_offsets.table.select("file_path", "size_bytes").distinct()


def _relative_path(root: str, uri_col: str) -> Column:
    """Convert a file URI to a URL-decoded path relative to ``root``."""
    encoded_path = regexp_replace(uri_col, r"^[^:/]+:(?://[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    return substr(path, lit(len(root) + 2)).alias("file_path")
