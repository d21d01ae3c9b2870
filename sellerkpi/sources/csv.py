"""Headed CSV exports with explicit types.

Fields holding commas, quotes or line breaks are quoted with doubled quotes; an
empty unquoted field is NULL; timestamps are ISO-8601 text. The text ``NA`` is
kept as the region code, never read as missing, and surrounding spaces are kept
(the writer would otherwise trim them). ``multiLine`` is required for
embedded line breaks and makes each file one read task, so large exports should
arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
# A text that never occurs in the data. Used as the reader's NULL marker, it leaves
# the parser's own rule in force: an unquoted empty field is NULL and a quoted ""
# is an empty string.
NO_NULL_MARKER = "\u0000"


def csv_options() -> dict[str, str]:
    """Reader options of the export dialect."""
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "nullValue": NO_NULL_MARKER,
        "timestampFormat": ISO_TIMESTAMP,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    }


def csv_scan(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV at ``path`` (file, folder or glob) with a declared schema."""
    return spark.read.options(**csv_options()).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV in the same dialect :func:`csv_scan` reads."""
    opts = csv_options()
    (df.write.mode("overwrite")
       .option("header", "true").option("quote", '"').option("escape", '"')
       .option("nullValue", "").option("emptyValue", '""')
       .option("timestampFormat", opts["timestampFormat"])
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
