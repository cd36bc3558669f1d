"""CSV folders and catalog tables.

CSV is written so that reading it back with the same column types gives the
same rows: text keeps its case, line breaks and surrounding spaces and tabs, null
is an empty field and empty text a pair of quotes, NaN stays NaN, doubles keep
every digit and timestamps keep microseconds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# Options shared by the CSV writer and reader, so a folder reads back exactly.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nanValue": "NaN",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# A file is read in one piece, since text may hold line breaks; so files are kept small.
WRITE_OPTIONS = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""', "maxRecordsPerFile": "1000000"}
# `nullValue` stands for an empty field while parsing, so it must differ from every text.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\x01null\x01", "emptyValue": "", "multiLine": "true"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as a new CSV folder with a header. An existing folder is
    never overwritten or deleted: writing to it again fails, so the folder
    always holds exactly one copy."""
    df.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header; with no schema, types are inferred.

    A missing path raises. With a schema, a value that does not fit its
    column fails the read instead of turning into null.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema).option("mode", "FAILFAST").option("enforceSchema", "false")
    return reader.csv(path)


def point_table(spark: SparkSession, name: str, path: str, schema: T.StructType | None = None,
                partition_by: str | None = None, source: str = "parquet",
                options: dict[str, str] | None = None) -> DataFrame:
    """Make the catalog table `name` read the data at `path`, Parquet files unless
    `source` names another format. Data partitioned by a column needs its schema
    and that column's name.

    An existing external table is re-registered (dropping an external table
    removes only its catalog entry, never its files). A managed table, whose
    files would go with it, is renamed to `<name>_before_<id>` and kept.
    """
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if (table.tableType or "").upper() != "EXTERNAL":
            spark.sql(f"ALTER TABLE {name} RENAME TO {name}_before_{uuid.uuid4().hex[:12]}")
        else:
            spark.sql(f"DROP TABLE {name}")
    if partition_by:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        place = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (`{partition_by}`) LOCATION '{place}'")
        spark.catalog.recoverPartitions(name)
    else:
        spark.catalog.createTable(name, path=path, source=source, schema=schema, **(options or {}))
    return spark.table(name)


def replace_csv(df: DataFrame, name: str, location: str) -> DataFrame:
    """Write `df` as CSV with a header to a new folder under `location` and make
    the catalog table `name` read it in place of what it read before. Returns the
    table, which holds the same rows."""
    path = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    write_csv(df, path)
    return point_table(df.sparkSession, name, path, df.schema, source="csv",
                       options=READ_OPTIONS | {"mode": "FAILFAST", "enforceSchema": "false"})


def replace_table(df: DataFrame, name: str, location: str) -> DataFrame:
    """Replace the catalog table `name` with the rows of `df`, whether or not it
    existed. The rows go to a new folder under `location`, and the table is
    pointed at it; earlier versions stay where they are, so nothing is
    deleted and readers of the old version are not cut off. Returns the
    table."""
    spark = df.sparkSession
    path = f"{location.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return point_table(spark, name, path)


def stored_at(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table lies at `path`; one that cannot be read raises."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def ensure_table(spark: SparkSession, name: str, path: str, load) -> DataFrame:
    """Create table `name` at `path` from `load()` only when it does not exist.

    A table already in the catalog, or already stored at `path` by an earlier
    session, is left as it is (the stored one is registered again).
    `load` is called only when the table is created.
    """
    if spark.catalog.tableExists(name):
        return spark.table(name)
    if stored_at(spark, path):
        spark.catalog.createTable(name, path=path, source="parquet")
        return spark.table(name)
    load().write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)
