"""CSV and JSON export formats that round-trip their data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from earshot import schemas


@dataclass(frozen=True)
class CsvFormat:
    """RFC 4180 CSV with a header: quotes are doubled, arrays are JSON-encoded, null and '' are empty fields."""

    compression: str = "none"

    # A fixed line separator keeps CRLF inside a quoted field from being normalised.
    DIALECT = {
        "header": True,
        "encoding": "UTF-8",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    # Multiline CSV files are not splittable across tasks, so cap their size.
    RECORDS_PER_FILE = 1_000_000

    def write(self, df: DataFrame, path: str) -> None:
        encoded_df = df.withColumns(
            {name: F.to_json(name) for name in _get_array_columns(df.schema)}
        )
        writer = encoded_df.write.options(
            **self.DIALECT, emptyValue="", maxRecordsPerFile=self.RECORDS_PER_FILE
        )
        writer.csv(path, compression=self.compression)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read CSV with ``schema``, failing on any header or value that does not match it."""
        array_columns = _get_array_columns(schema)
        csv_schema = schemas.columns(
            **{
                f.name: schemas.TEXT if f.name in array_columns else f.dataType
                for f in schema
            }
        )
        reader = spark.read.options(
            **self.DIALECT, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        # Left unset, this option defaults to NUL, which the parser then drops from quoted fields.
        reader = reader.option("charToEscapeQuoteEscaping", '"')
        decoded_columns = {
            name: F.from_json(name, data_type, {"mode": "FAILFAST"})
            for name, data_type in array_columns.items()
        }
        return reader.schema(csv_schema).csv(path).withColumns(decoded_columns)


class JsonLinesFormat:
    """One UTF-8 JSON object per line, with null fields written out."""

    def write(self, df: DataFrame, path: str) -> None:
        df.write.option("ignoreNullFields", False).json(path)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read JSON Lines with ``schema``, failing on any record that does not match it."""
        return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def _get_array_columns(schema: StructType) -> dict[str, ArrayType]:
    return {
        field.name: field.dataType
        for field in schema
        if isinstance(field.dataType, ArrayType)
    }


Format = CsvFormat | JsonLinesFormat
CSV = CsvFormat()
JSON = JsonLinesFormat()
