"""Streaming job that ingests CSV files from a landing directory."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from lendscope.functions.values import any_null
from lendscope.operators.scoring import score
from lendscope.rules import DEFAULT_RULES, Rules
from lendscope.schema import LOAN_SCHEMA
from lendscope.session import create_small_dataframe
from lendscope.sources.csv_files import CsvOptions, UnclosedQuoteCounter, read_csv
from lendscope.sources.paths import escape_glob
from lendscope.sources.versions import VersionedTable
from lendscope.streaming.runtime import StreamSettings

logger = logging.getLogger(__name__)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


@dataclass(frozen=True)
class CsvInbox:
    """Validates and scores each new file in a directory, and appends its records to a table exactly once.

    Move only fully written files into the directory: each file is read once and later writes are ignored. The table
    contains the loan columns plus any other required fields. ``multi_line`` allows line breaks in quoted fields.
    """

    spark: SparkSession
    inbox_path: str
    table_path: str
    rules: Rules = DEFAULT_RULES
    multi_line: bool = False

    def start(self, settings: StreamSettings) -> StreamingQuery:
        """Start the query. Only file paths are streamed, so each file can be parsed using its own header."""
        files_df = settings.reader(self.spark).load(
            escape_glob(self.inbox_path), "binaryFile", _BINARY_FILE_SCHEMA
        )
        return settings.for_each_batch(files_df.select("path"), self._process)

    def read(self) -> DataFrame:
        """Return the scored records from all committed batches, including ``file_name`` and ``is_complete``."""
        return self._table().rows()

    def _process(self, files_df: DataFrame, batch_id: int) -> None:
        paths = [escape_glob(row.path) for row in files_df.collect()]
        if not paths:
            return
        table = self._table()
        quote_counter = UnclosedQuoteCounter(self.spark)
        options = CsvOptions(self._columns(), multi_line=self.multi_line)
        table.append(
            batch_id,
            self._scored(
                read_csv(
                    self.spark,
                    paths,
                    options,
                    with_file_name=True,
                    quotes=quote_counter,
                )
            ),
        )
        quote_counter.report(f"Batch {batch_id} of {self.inbox_path}")
        incomplete_counts_df = (
            table.increment(batch_id)
            .filter(~F.col("is_complete"))
            .groupBy("file_name")
            .count()
        )
        for file_name, n_records in sorted(incomplete_counts_df.collect()):
            logger.warning(
                "%s has %d record(s) with a null in a required field",
                file_name,
                n_records,
            )

    def _columns(self) -> StructType:
        extra_fields = {
            name.lower(): name
            for name in self.rules.required_fields
            if name.lower() not in LOAN_SCHEMA.names
        }
        return StructType(
            [
                *LOAN_SCHEMA,
                *(StructField(name, StringType()) for name in extra_fields.values()),
            ]
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        return score(df, self.rules).withColumn(
            "is_complete", ~any_null(self.rules.required_fields)
        )

    def _table(self) -> VersionedTable:
        empty_df = create_small_dataframe(
            self.spark,
            [],
            StructType([StructField("file_name", StringType()), *self._columns()]),
        )
        return VersionedTable(
            self.spark, self.table_path, self._scored(empty_df).schema
        )
