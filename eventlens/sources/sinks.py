"""Result sinks.

A result table is a folder of versions.  Each run writes its rows with Spark's
own writers into a new subfolder, and only when that is complete does one
small file under ``versions/`` make it the current one.  A run that stops
halfway, or runs again, therefore never disturbs the version that readers use.
Old versions stay until whoever owns the folder deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',          # quotes inside values are doubled, as in RFC 4180
    "multiLine": "true",    # values may hold line breaks
    "ignoreLeadingWhiteSpace": "false",     # ' view' keeps its space
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "nullValue": "",        # null is an empty field; empty text is written as ""
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "dateFormat": "yyyy-MM-dd",
}

# Reading back: an unquoted empty field is null by itself; a null marker that
# text never holds (the NUL character) keeps a quoted "" as empty text.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


VERSION_SCHEMA = "number long, folder string"


def _latest_version(spark: SparkSession, path: str) -> Row | None:
    try:
        versions = spark.read.schema(VERSION_SCHEMA).json(f"{path}/versions")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.orderBy(F.desc("number"), F.desc("folder")).first()


def write_table(df: DataFrame, path: str, fmt: str = "csv", skip_empty: bool = False,
                partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as the new current version of the table at ``path``.

    With ``skip_empty`` nothing is written when the result has no rows (one
    cheap ``isEmpty`` probe), except that rows of an earlier run are replaced
    by an empty table; returns whether rows were written.
    """
    spark = df.sparkSession
    empty = skip_empty and df.isEmpty()
    if empty and _latest_version(spark, path) is None:
        return False
    folder = f"run-{uuid.uuid4().hex}"
    writer = df.write.options(**CSV_OPTIONS) if fmt == "csv" else df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(f"{path}/{folder}")
    latest = _latest_version(spark, path)   # read late: the run that ends last wins
    version = spark.createDataFrame([(latest["number"] + 1 if latest else 1, folder)], VERSION_SCHEMA)
    version.coalesce(1).write.mode("append").json(f"{path}/versions")
    return not empty


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the current version of a table, for other tools to read."""
    latest = _latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no finished result at {path}")
    return f"{path}/{latest['folder']}"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The current version of a table written by :func:`write_table`.  The
    returned rows stay the same when a later run adds a version."""
    return spark.read.format(fmt).load(current_folder(spark, path))


def read_csv_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current version of a CSV table written by :func:`write_table`, with its schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(current_folder(spark, path))
