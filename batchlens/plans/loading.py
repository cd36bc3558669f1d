"""Loading jobs: CSV exports, catalog tables, CSV output, current state,
validation and the merge of exports into the batch table.

Jobs that write take a fresh folder under the output root for each run and
return what they wrote, read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchlens.operators.merge import merge_exports
from batchlens.operators.validation import (CODES, POSITIVE, RANGES, distinct_versions,
                                            with_issues)
from batchlens.operators.versions import CURRENT_BATCHES_SQL, current_batches
from batchlens.plans.reference_sql import with_current
from batchlens.schema import BATCH_COLUMNS, BATCH_VERSION_COLUMNS, DOUBLE_COLUMNS
from batchlens.sources import csv_exports, files
from batchlens.sources.tables import read_batches, read_exports, table_path
from batchlens.storage import fresh_location, output_root

# The statement `sql_query` runs when none is given: defects per machine.
DEFAULT_SQL = (
    "SELECT machine_id, SUM(defect_flag) AS total_defects "
    "FROM production GROUP BY machine_id ORDER BY total_defects DESC"
)


def _run_name(base: str) -> str:
    return f"{base}_{uuid.uuid4().hex[:12]}"


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed batch rows of the export lines that load, fixed 18-column schema."""
    return csv_exports.scan_exports(read_exports(spark, data_dir))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines read with column types inferred from their values."""
    return csv_exports.scan_exports(read_exports(spark, data_dir), schema=None)


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines that cannot be read as batch rows, with the reason,
    written to a quarantine table."""
    parsed = csv_exports.parse_exports(read_exports(spark, data_dir))
    location = fresh_location(spark, "csv_quarantine")
    return files.replace_table(csv_exports.quarantined_lines(parsed),
                               "export_quarantine", location)


def _stored(df: DataFrame, path: str) -> DataFrame:
    """`df` written to the new folder `path` and read back, to be used several times."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def load_exports(spark: SparkSession, exports: DataFrame, table: str, location: str) -> DataFrame:
    """Parse export lines once, write rejected lines to `<table>_quarantine` and
    replace `table` with the loaded rows. Returns the production table."""
    parsed = _stored(csv_exports.parse_exports(exports), f"{location}/parsed-{uuid.uuid4().hex}")
    files.replace_table(csv_exports.quarantined_lines(parsed), f"{table}_quarantine",
                        f"{location}/quarantine")
    return files.replace_table(csv_exports.loaded_rows(parsed), table, f"{location}/table")


def load_batches_csv(spark: SparkSession, data_dir: str, table: str = "production_batches") -> DataFrame:
    """Load the CSV exports into the production table `table`, replacing what it
    held, and quarantine bad lines."""
    return load_exports(spark, read_exports(spark, data_dir), table,
                        fresh_location(spark, "load_batches_csv"))


def ensure_production_table(spark: SparkSession, exports_path: str, table: str,
                            location: str) -> DataFrame:
    """Create `table` from the CSV exports at `exports_path` only when absent.

    Fails when the exports are missing or hold no lines, even if the table
    exists.
    """
    exports = spark.read.parquet(exports_path)
    if exports.isEmpty():
        raise FileNotFoundError(f"CSV exports at {exports_path} hold no lines")

    def load() -> DataFrame:
        return csv_exports.scan_exports(exports)

    return files.ensure_table(spark, table, location, load)


def table_ensure(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Create the production table `table` from the exports when it does not
    exist (a new table without a name)."""
    return ensure_production_table(spark, table_path(data_dir, "batch_exports"),
                                   table or _run_name("production"),
                                   fresh_location(spark, "table_ensure"))


def table_replace(spark: SparkSession, data_dir: str, table: str = "batch_versions") -> DataFrame:
    """Load all batch versions into the table `table`, replacing earlier content."""
    return files.replace_table(read_batches(spark, data_dir), table,
                               fresh_location(spark, "table_replace"))


def csv_write(spark: SparkSession, data_dir: str, table: str = "batch_versions_csv") -> DataFrame:
    """Write all batch versions as CSV with a header, in place of what the table
    `table` read before, and read them back."""
    return files.replace_csv(read_batches(spark, data_dir), table, f"{output_root(spark)}/csv_write")


def batch_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of the feed: one row per batch, its latest version."""
    return current_batches(read_batches(spark, data_dir))


def write_validation(batches: DataFrame, location: str, prefix: str) -> DataFrame:
    """Check each distinct version and write all of them once, partitioned by
    validity: the valid part is the table `<prefix>_clean` (19 columns), the
    invalid part with its issues the table `<prefix>_quarantine`. Returns
    batch_id, recorded_at, is_valid, issues over both."""
    spark = batches.sparkSession
    checked = with_issues(distinct_versions(batches)).select(
        *BATCH_VERSION_COLUMNS, "issues", "is_valid")
    checked.write.mode("errorifexists").partitionBy("is_valid").parquet(f"{location}/checked")
    for name, part, columns in [
        (f"{prefix}_clean", "is_valid=true", BATCH_VERSION_COLUMNS),
        (f"{prefix}_quarantine", "is_valid=false", [*BATCH_VERSION_COLUMNS, "issues"]),
    ]:
        side = f"{location}/checked/{part}"
        if not files.stored_at(spark, side):
            # A side without rows has no folder; give it an empty one.
            side = f"{location}/empty/{part}"
            checked.select(*columns).limit(0).write.mode("errorifexists").parquet(side)
        files.point_table(spark, name, side)
    stored = spark.read.parquet(f"{location}/checked")
    return stored.select("batch_id", "recorded_at", F.col("is_valid").cast("boolean").alias("is_valid"),
                         "issues")


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed into clean versions and a quarantine with reasons."""
    return write_validation(read_batches(spark, data_dir), fresh_location(spark, "validate_batches"),
                            "batch_versions")


def batch_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge rows loaded from the CSV exports into current batches by batch_id,
    exports winning; writes the quarantine and the merged table."""
    location = fresh_location(spark, "batch_upsert")
    parsed = _stored(csv_exports.parse_exports(read_exports(spark, data_dir)), f"{location}/parsed")
    files.replace_table(csv_exports.quarantined_lines(parsed), "upsert_quarantine",
                        f"{location}/quarantine")
    loaded = parsed.where(F.col("reason").isNull())
    merged = merge_exports(read_batches(spark, data_dir), loaded)
    return files.replace_table(merged, "batches_merged", f"{location}/merged")


def run_sql(spark: SparkSession, current: DataFrame, sql: str, args: dict | None = None,
            view: str = "production") -> DataFrame:
    """Run `sql` with `current` registered as the temporary view `view`."""
    current.createOrReplaceTempView(view)
    return spark.sql(sql, args=args)


def sql_query(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL,
              args: dict | None = None) -> DataFrame:
    """Run a SQL statement against the production table (current batches).

    The view ranks versions instead of aggregating them, so the scan reads only
    the columns that the statement names, the key and the arrival time."""
    newest_first = Window.partitionBy("batch_id").orderBy(F.desc("recorded_at"))
    current = read_batches(spark, data_dir).withColumn("version", F.row_number().over(newest_first)).where(
        "version = 1").select(*BATCH_COLUMNS)
    return run_sql(spark, current, sql, args)


# Reference SQL (DuckDB) over the view `batches`.
LATEST_VERSIONS_SQL = CURRENT_BATCHES_SQL

ALL_BATCH_VERSIONS_SQL = "SELECT * FROM batches"

DEFECTS_BY_MACHINE_STATEMENT_SQL = with_current(
    "SELECT machine_id, CAST(sum(defect_flag) AS BIGINT) AS total_defects "
    "FROM current GROUP BY machine_id ORDER BY total_defects DESC")


def _issue_cases() -> str:
    cases = [f"CASE WHEN {c} IS NULL THEN 'null:{c}' END" for c in BATCH_COLUMNS]
    cases += [f"CASE WHEN isnan({c}) THEN 'nan:{c}' END" for c in DOUBLE_COLUMNS]
    cases += [f"CASE WHEN NOT isnan({c}) AND ({c} < {lo!r}e0 OR {c} > {hi!r}e0) THEN 'range:{c}' END"
              for c, (lo, hi) in RANGES.items()]
    for c in POSITIVE:
        guard = f"NOT isnan({c}) AND " if c in DOUBLE_COLUMNS else ""
        cases.append(f"CASE WHEN {guard}{c} <= 0 THEN 'range:{c}' END")
    for c, codes in CODES.items():
        listed = ", ".join(repr(v) for v in codes)
        cases.append(f"CASE WHEN {c} NOT IN ({listed}) THEN 'value:{c}' END")
    return ", ".join(cases)


VALIDATE_BATCHES_SQL = (
    "WITH versions AS (SELECT * FROM batches QUALIFY row_number() OVER "
    "(PARTITION BY batch_id, recorded_at ORDER BY batch_id) = 1), "
    f"checked AS (SELECT batch_id, recorded_at, list_sort(list_distinct([{_issue_cases()}])) "
    "AS issues FROM versions) "
    "SELECT batch_id, recorded_at, len(issues) = 0 AS is_valid, issues FROM checked"
)
