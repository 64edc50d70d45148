"""Profile log files: size, column types, legs and value distributions.

Column types are inferred per file from all of its rows. Statistics cover only the racing rows, since
waiting before the start and drifting after the finish would distort them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_repeat,
    asc_nulls_last,
    bit_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    get,
    inline,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from foilwake.functions.columns import finite_or_null
from foilwake.functions.display import map_lookup
from foilwake.functions.parsing import INTEGER_PATTERN, NUMBER_PATTERN
from foilwake.functions.sailing import is_racing
from foilwake.operators.lookup import Lookup
from foilwake.operators.statistics import describe
from foilwake.schema import FIELDS
from foilwake.session import write_out
from foilwake.sources.logs import BoatLogs, cell_at, header_columns, column_index
from foilwake.sources.reports import Reports

_COLUMN_NAME_KEY = ("file_path", "column_name")

# Group and sort cells by this numeric key, then join the names back onto the much smaller result.
_COLUMN_ID_KEY = ("file_id", "place")

# Bit flags for the types a cell can be parsed as. A column's bitmask is the bitwise AND over its cells.
_INTEGER, _FLOAT, _BOOLEAN = 1, 2, 4


class LogProfile:
    """Profiles for a set of log files. Lines are split once, and all statistics are derived from value counts."""

    def __init__(self, logs: BoatLogs) -> None:
        self._logs = logs

    def file_report(self) -> DataFrame:
        """Return each file's size and racing/excluded row counts. A file is ``ok`` if it has rows and a ``leg`` column."""
        is_ok = col("ok")
        excluded_count = when(is_ok, col("total_rows") - col("racing_rows"))
        return self._files.table.select(
            "file_path",
            "size_bytes",
            (col("size_bytes") / 2**20).alias("size_mb"),
            "column_count",
            "total_rows",
            is_ok,
            when(is_ok, col("racing_rows")).alias("racing_rows"),
            excluded_count.alias("excluded_rows"),
            try_divide(100 * excluded_count, "total_rows").alias("excluded_pct"),
        )

    def summary(self) -> DataFrame:
        """Return the counts of found, analysed and failed files."""
        return self._logs.files.agg(
            count("*").alias("files_found"),
            count_if(_is_analysable()).alias("files_analysed"),
            count_if(~_is_analysable()).alias("files_failed"),
        )

    def column_kinds(self, only_ok: bool = False) -> DataFrame:
        """Return each column's inferred type (integer, float, boolean or text) and its declared type."""
        declared_type = map_lookup("column_name", dict(FIELDS))
        position = (col("place") + 1).cast("bigint")
        columns = self._columns().filter("ok") if only_ok else self._columns()
        return columns.select(
            *_COLUMN_NAME_KEY,
            position.alias("position"),
            "kind",
            declared_type.alias("declared"),
        )

    def leg_distribution(self) -> DataFrame:
        """Return each file's racing row count per leg, ranked by descending frequency."""
        frequency_window = Window.partitionBy("file_path").orderBy(
            desc("row_count"), "leg"
        )
        legs = self._racing_values(lambda column: column["name"] == "leg")
        leg_counts = self._named(legs).select(
            "file_path", col("value").alias("leg"), col("times").alias("row_count")
        )
        return leg_counts.withColumn(
            "position", row_number().over(frequency_window).cast("bigint")
        )

    def numeric_profile(self) -> DataFrame:
        """Return the counts, min, max, mean, exact median and standard deviation of each numeric column."""
        value_counts = self._racing_values(
            lambda column: column["kind"].isin("integer", "float")
        )
        value = finite_or_null(col("value").try_cast("double"))
        return self._named(
            describe(
                value_counts,
                _COLUMN_ID_KEY,
                value,
                {"median_value": 0.5},
                times="times",
            )
        ).select(
            *_COLUMN_NAME_KEY,
            "value_count",
            "null_count",
            "min_value",
            "max_value",
            "mean_value",
            "median_value",
            "std_value",
        )

    def text_profile(self, top_n: int = 5) -> DataFrame:
        """Return each text column's most frequent values, with its distinct and null counts. Null counts as a value."""
        value_counts = self._racing_values(
            lambda column: column["kind"] == "text"
        ).withColumnRenamed("times", "value_count")
        totals = value_counts.groupBy(*_COLUMN_ID_KEY).agg(
            count("*").alias("distinct_values"),
            F.sum(when(isnull("value"), col("value_count")).otherwise(0)).alias(
                "null_count"
            ),
        )
        # Spark applies the top-N limit in each task before the shuffle, so no single task receives all of a column's values.
        position = row_number().over(
            Window.partitionBy(*_COLUMN_ID_KEY).orderBy(
                desc("value_count"), asc_nulls_last("value")
            )
        )
        top_values = value_counts.withColumn("position", position).filter(
            col("position") <= top_n
        )
        return self._named(top_values.join(totals, list(_COLUMN_ID_KEY))).select(
            *_COLUMN_NAME_KEY,
            col("position").cast("bigint"),
            "value",
            "value_count",
            "distinct_values",
            "null_count",
        )

    def boolean_profile(self) -> DataFrame:
        """Return the true, false and null counts of each boolean column."""
        null_count = col("racing_rows") - col("true_count") - col("false_count")
        boolean_columns = self._columns().filter(
            (col("kind") == "boolean") & (col("racing_rows") > 0)
        )
        return boolean_columns.select(
            *_COLUMN_NAME_KEY,
            "true_count",
            "false_count",
            null_count.alias("null_count"),
        )

    def write(self, reports: Reports) -> DataFrame:
        """Write the file report, the summary and all profiles of ``ok`` files, and return the file report."""
        # Files that are not ok have no racing rows, so only column_kinds needs to filter them out explicitly.
        return reports.write_all(
            files=self.file_report().orderBy("file_path"),
            summary=self.summary(),
            column_kinds=self.column_kinds(only_ok=True),
            leg_distribution=self.leg_distribution(),
            numeric_profile=self.numeric_profile(),
            text_profile=self.text_profile(),
            boolean_profile=self.boolean_profile(),
        )["files"]

    @cached_property
    def _values(self) -> DataFrame:
        """Candidate ``types`` and racing row count (``times``) per file, column index (``place``) and ``value``.

        Cells from non-racing rows only affect type inference, so they are grouped under null and not counted.
        """
        rows = self._logs.rows(
            column_index("leg").alias("leg"), size("names").alias("width")
        )
        is_racing_row = col("racing")
        cell = col("cell")
        padding = array_repeat(lit(""), col("width") - size("cells"))
        return write_out(
            rows.withColumn("leg", cell_at("leg"))
            .select(
                "file_path",
                is_racing().alias("racing"),
                concat("cells", padding).alias("cells"),
                "width",
            )
            .select(
                "file_path",
                "racing",
                posexplode(F.slice("cells", 1, col("width"))).alias("place", "cell"),
            )
            .groupBy(
                "file_path",
                "place",
                when(is_racing_row & (cell != ""), cell).alias("value"),
            )
            .agg(
                count_if(is_racing_row).alias("times"),
                bit_and(when(~is_racing_row, _infer_candidate_types(cell))).alias(
                    "types"
                ),
            )
            .withColumn(
                "types",
                when(isnull("value"), col("types")).otherwise(
                    _infer_candidate_types(col("value"))
                ),
            )
        )

    @cached_property
    def _files(self) -> Lookup:
        """Per-file lookup of size, row counts and ``columns`` (each column's inferred type and true/false counts)."""

        def count_boolean_literal(literal: str) -> Column:
            is_match = (octet_length("value") == len(literal)) & (
                lower("value") == literal
            )
            return F.sum(when(is_match, col("times")).otherwise(0)).alias(
                f"{literal}_count"
            )

        column_stats = self._values.groupBy("file_path", "place").agg(
            F.sum("times").alias("racing_cells"),
            bit_and("types").alias("types"),
            count_boolean_literal("true"),
            count_boolean_literal("false"),
        )
        # Rows are padded or truncated to the header width, so the list has one entry per header column.
        file_stats = column_stats.groupBy("file_path").agg(
            F.max("racing_cells").alias("racing_rows"),
            sort_array(
                collect_list(struct("place", "types", "true_count", "false_count"))
            ).alias("places"),
        )
        files = self._logs.files.join(file_stats, "file_path", "left").select(
            "file_path",
            monotonically_increasing_id().alias("file_id"),
            "size_bytes",
            size("names").cast("bigint").alias("column_count"),
            "total_rows",
            _is_analysable().alias("ok"),
            coalesce("racing_rows", lit(0)).alias("racing_rows"),
            transform(header_columns(), _describe_column).alias("columns"),
        )
        return Lookup(files, ["file_path"])

    def _columns(self) -> DataFrame:
        columns = self._files.table.select(
            "file_path", "file_id", "ok", "racing_rows", inline("columns")
        )
        return columns.withColumnRenamed("name", "column_name")

    def _named(self, results: DataFrame) -> DataFrame:
        return results.join(
            self._columns().select(*_COLUMN_ID_KEY, *_COLUMN_NAME_KEY),
            list(_COLUMN_ID_KEY),
        )

    def _racing_values(self, column_predicate: Callable[[Column], Column]) -> DataFrame:
        """Return value counts (``times``) over the racing rows for columns matching ``column_predicate``."""
        column_indices = F.filter("columns", column_predicate)["place"].alias("places")
        value_counts = self._files.attach(
            self._values.filter(col("times") > 0),
            "file_id",
            column_indices,
            spread_by="value",
        )
        return value_counts.filter(array_contains("places", col("place"))).select(
            *_COLUMN_ID_KEY, "value", "times"
        )


def _is_analysable() -> Column:
    return array_contains("names", "leg") & (col("total_rows") > 0)


def _infer_candidate_types(cell: Column) -> Column:
    """Return a bitmask of the types a cell can be parsed as, or null for an empty cell, which fits any type."""
    is_integer = (
        ~cell.contains(".")
        & cell.rlike(INTEGER_PATTERN)
        & cell.try_cast("bigint").isNotNull()
    )
    # Cheap first-character and length checks short-circuit the regex matches for most text values.
    return (
        when(cell == "", None)
        .when(
            (cell < "A") & cell.rlike(NUMBER_PATTERN),
            when(is_integer, _INTEGER | _FLOAT).otherwise(_FLOAT),
        )
        .when(cell == "NaN", _FLOAT)
        .when((octet_length(cell) <= 5) & cell.rlike(r"^(?i:true|false)\z"), _BOOLEAN)
        .otherwise(0)
    )


def _describe_column(column: Column) -> Column:
    column_stats = get("places", column["place"])
    inferred_type = map_lookup(
        column_stats["types"],
        {_INTEGER | _FLOAT: "integer", _FLOAT: "float", _BOOLEAN: "boolean"},
    )
    return struct(
        column["name"].alias("name"),
        column["place"].alias("place"),
        coalesce(inferred_type, lit("text")).alias("kind"),
        column_stats["true_count"].alias("true_count"),
        column_stats["false_count"].alias("false_count"),
    )
