"""Readers for a corpus directory with the Parquet tables ``documents``, ``labels``, ``benchmark`` and ``pages``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

NUM_FOLDS = 5


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in ``folder``. Each table may be a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Read the input documents: ``doc_id``, ``text`` and any other columns."""
        return self._read("documents")

    def training_labels(self) -> DataFrame:
        """Read the labels (``doc_id``, ``quality``, ``toxic``), excluding held-out documents."""
        return self._read("labels").filter(~held_out())

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training: ``item_id`` and ``text``."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read the raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(
            f"{str(self.folder).rstrip('/')}/{table}.parquet"
        )


def held_out() -> Column:
    """Return whether the document is in the 20% holdout whose labels are never trained on. False for a null id."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return coalesce(fold == 0, lit(False)).alias("held_out")
