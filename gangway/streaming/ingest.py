"""Streaming ingestion of raw CSV files into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from gangway.operators.csv_records import CsvSchema
from gangway.streaming.runtime import StreamJob, build_append_writer

_ERROR_COLUMNS = {
    "line_text": "string",
    "field_count": "int",
    "reason": "string",
    "bad_column": "string",
}


class CsvIngest(StreamJob):
    """Appends records from `stream_csv_files` to a table, ingesting each file exactly once.

    Malformed records are written to a separate partition in the same commit.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: CsvSchema):
        super().__init__(spark, folder)
        self.schema = schema

    def records(self) -> DataFrame:
        """Return the valid records ingested so far, with their `source_file`."""
        return (
            self._table()
            .filter("well_formed")
            .select("source_file", *self.schema.columns)
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed lines ingested so far, with their rejection reasons."""
        return (
            self._table()
            .filter("NOT well_formed")
            .select("source_file", *_ERROR_COLUMNS)
        )

    def _writer(self, source_df: DataFrame) -> DataStreamWriter:
        is_valid = F.col("reason").isNull().alias("well_formed")
        flattened_df = source_df.select(
            "source_file", "record.*", *_ERROR_COLUMNS, is_valid
        )
        return build_append_writer(
            flattened_df, f"{self.folder}/records", "well_formed"
        )

    def _table(self) -> DataFrame:
        field_types = {field.column: field.type_name for field in self.schema.fields}
        column_types = {
            "source_file": "string",
            **field_types,
            **_ERROR_COLUMNS,
            "well_formed": "boolean",
        }
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in column_types.items()
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/records")
