"""Readers and writers for the supported file formats."""

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

# These CSV options round-trip any string and distinguish null from the empty string: an unquoted
# empty field is always null, and `nullValue` is a Unicode noncharacter that matches no real text.
_CSV_OPTIONS = {"header": "true", "escape": '"'}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "parquet": {"compression": "zstd"},
}
_READ_OPTIONS = {
    "csv": {
        **_CSV_OPTIONS,
        "lineSep": "\n",
        "multiLine": "true",
        "nullValue": chr(0xFFFF),
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
}


def build_reader(
    spark: SparkSession, file_format: str, schema: StructType | str
) -> DataFrameReader:
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**_READ_OPTIONS.get(file_format, {}))
    )


def writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    return rows.write.format(file_format).options(**_WRITE_OPTIONS.get(file_format, {}))
