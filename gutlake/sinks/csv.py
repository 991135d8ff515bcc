"""Read and write RFC 4180 CSV files. Values round-trip, except that empty strings become null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fields can contain line breaks, so files are not splittable and must stay small.
ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str) -> None:
    options = CSV_OPTIONS | {"emptyValue": "", "maxRecordsPerFile": ROWS_PER_FILE}
    df.write.mode("overwrite").options(**options).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    options = CSV_OPTIONS | {"multiLine": True, "mode": "FAILFAST"}
    return spark.read.schema(schema).options(**options).csv(path)
