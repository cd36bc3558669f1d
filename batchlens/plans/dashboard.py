"""Dashboard jobs over the batch feed in a data folder.

Every job reads `batches.parquet` from `data_dir`, reduces it to current
batches carrying only the columns the analysis reads (so the one big shuffle,
on batch_id, moves as few bytes as possible) and runs the analysis.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators import reports, summary
from batchlens.operators.longform import to_long
from batchlens.operators.versions import CURRENT_BATCHES_SQL, current_batches
from batchlens.plans.reference_sql import half_up, no_nan, with_current
from batchlens.schema import NUMERIC_COLUMNS
from batchlens.sources.files import replace_table
from batchlens.sources.tables import read_batches
from batchlens.storage import fresh_location


def _current(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return current_batches(read_batches(spark, data_dir), ["batch_id", *reports.NEEDS[name]])


def avg_output_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean produced units per machine, highest first."""
    return reports.avg_output_by_machine(_current(spark, data_dir, "avg_output_by_machine"))


def total_defects_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defective batches per machine, highest first; machines without any at 0."""
    return reports.total_defects_by_machine(_current(spark, data_dir, "total_defects_by_machine"))


def defect_rate_by_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of defective batches per operator shift."""
    return reports.defect_rate_by_shift(_current(spark, data_dir, "defect_rate_by_shift"))


def units_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total produced units per plant, highest first."""
    return reports.units_by_plant(_current(spark, data_dir, "units_by_plant"))


def defective_avg_temp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean furnace temperature of defective batches."""
    return reports.defective_avg_temp(_current(spark, data_dir, "defective_avg_temp"))


def defective_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean process conditions of defective batches."""
    return reports.defective_conditions(_current(spark, data_dir, "defective_conditions"))


def production_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of batches, of defective batches, and mean produced units."""
    return reports.production_kpis(_current(spark, data_dir, "production_kpis"))


def top_defect_machine(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """The machine with the most defective batches."""
    return reports.top_defect_machine(_current(spark, data_dir, "top_defect_machine"), k)


def defective_batches_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Ten defective batches with machine, plant, main conditions and output."""
    return reports.defective_batches_sample(
        _current(spark, data_dir, "defective_batches_sample"), n)


def preview(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n current batches in batch_id order, all columns.

    Every batch in the feed has a current version, so the n lowest current
    batch ids are the n lowest distinct ids of the feed. Those are found on
    the id column alone; the full rows are then reduced only for ids up to
    the n-th one, instead of shuffling every column of the whole feed.
    """
    batches = read_batches(spark, data_dir)
    lowest = batches.select("batch_id").distinct().orderBy("batch_id").limit(n)
    cutoff = lowest.agg(F.max("batch_id")).scalar()
    return reports.preview(current_batches(batches.where(F.col("batch_id") <= cutoff)), n)


def defect_rate_by_plant_and_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of defective batches per plant and operator shift."""
    return reports.defect_rate_by_plant_and_shift(
        _current(spark, data_dir, "defect_rate_by_plant_and_shift"))


def late_arrivals_by_plant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of batch versions per plant that reached the store more than a
    day after their production day."""
    return reports.late_arrivals_by_plant(read_batches(spark, data_dir))


def round_float_columns(spark: SparkSession, data_dir: str, scale: int = 4) -> DataFrame:
    """All batch versions with every double rounded half up to `scale` places."""
    return reports.round_float_columns(read_batches(spark, data_dir), scale)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sd, min, exact quartiles and max of every numeric column
    of current batches."""
    current = current_batches(read_batches(spark, data_dir), ["batch_id", *NUMERIC_COLUMNS])
    return summary.numeric_summary(current, NUMERIC_COLUMNS, exact=True)


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric summary with approximate quartiles (bounded memory)."""
    current = current_batches(read_batches(spark, data_dir), ["batch_id", *NUMERIC_COLUMNS])
    return summary.numeric_summary(current, NUMERIC_COLUMNS, exact=False)


def numeric_profile_by_machine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric profile of current batches per machine, with approximate
    quartiles, to compare machines' process conditions."""
    current = current_batches(read_batches(spark, data_dir),
                              ["batch_id", "machine_id", *NUMERIC_COLUMNS[1:]])
    return summary.numeric_profile_by_group(current, "machine_id", NUMERIC_COLUMNS[1:])


# The five menu analyses and the three KPIs, as written by dashboard_reports.
DASHBOARD_REPORTS = [
    "avg_output_by_machine",
    "total_defects_by_machine",
    "defect_rate_by_shift",
    "units_by_plant",
    "defective_conditions",
    "production_kpis",
]


def write_dashboard_reports(current: DataFrame, location: str,
                            table_prefix: str = "dashboard_") -> DataFrame:
    """Compute each dashboard report from `current`, write each as its own
    catalog table under `location`, and return all of them in long form:
    report, row_no, column_name, num_value, text_value."""
    longs = []
    for name in DASHBOARD_REPORTS:
        result = reports.ANALYSES[name](current)
        table = f"{table_prefix}{name}"
        written = replace_table(result, table, f"{location}/{name}")
        longs.append(to_long(written, reports.order_columns(name))
                     .select(F.lit(name).alias("report"), "*"))
    out = longs[0]
    for part in longs[1:]:
        out = out.unionByName(part)
    return out


def dashboard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five menu analyses and the KPIs over current batches, in one run.

    Current batches are reduced once, with the union of the columns the
    reports read, and written to storage; all reports then read that table
    instead of each reducing the feed again.
    """
    location = fresh_location(spark, "dashboard_reports")
    needs = sorted({c for name in DASHBOARD_REPORTS for c in reports.NEEDS[name]})
    current = current_batches(read_batches(spark, data_dir), ["batch_id", *needs])
    current.write.mode("errorifexists").parquet(f"{location}/current_batches")
    current = spark.read.parquet(f"{location}/current_batches")
    return write_dashboard_reports(current, location)


# Reference SQL (DuckDB) of each analysis over the view `batches`: the
# statement over current batches, its stated order and its row limit.
ANALYSIS_SQL: dict[str, tuple[str, str, int | None]] = {
    "avg_output_by_machine": (
        f"SELECT machine_id, {half_up('avg(produced_units)', 2)} AS avg_output "
        "FROM current GROUP BY machine_id",
        "avg_output DESC NULLS LAST, machine_id ASC NULLS LAST", None),
    "total_defects_by_machine": (
        "SELECT machine_id, CAST(coalesce(sum(defect_flag), 0) AS BIGINT) AS total_defects "
        "FROM current GROUP BY machine_id",
        "total_defects DESC NULLS LAST, machine_id ASC NULLS LAST", None),
    "defect_rate_by_shift": (
        f"SELECT operator_shift, {half_up('avg(defect_flag)', 4)} AS defect_rate "
        "FROM current GROUP BY operator_shift",
        "operator_shift ASC NULLS LAST", None),
    "units_by_plant": (
        "SELECT plant_id, CAST(sum(produced_units) AS BIGINT) AS total_units "
        "FROM current GROUP BY plant_id",
        "total_units DESC NULLS LAST, plant_id ASC NULLS LAST", None),
    "defective_avg_temp": (
        f"SELECT {half_up('avg(' + no_nan('furnace_temperature_c') + ')', 2)} AS avg_temp "
        "FROM current WHERE defect_flag = 1", "", None),
    "defective_conditions": (
        f"SELECT {half_up('avg(' + no_nan('furnace_temperature_c') + ')', 2)} AS avg_temp, "
        f"{half_up('avg(' + no_nan('pressure_bar') + ')', 2)} AS avg_pressure, "
        f"{half_up('avg(' + no_nan('raw_material_quality') + ')', 2)} AS avg_quality, "
        f"{half_up('avg(' + no_nan('line_speed_mps') + ')', 2)} AS avg_line_speed "
        "FROM current WHERE defect_flag = 1", "", None),
    "production_kpis": (
        "SELECT CAST(count(*) AS BIGINT) AS total_batches, "
        "CAST(coalesce(sum(defect_flag), 0) AS BIGINT) AS total_defects, "
        f"{half_up('avg(produced_units)', 2)} AS avg_produced_units FROM current", "", None),
    "top_defect_machine": (
        "SELECT machine_id, CAST(coalesce(sum(defect_flag), 0) AS BIGINT) AS total_defects "
        "FROM current GROUP BY machine_id",
        "total_defects DESC NULLS LAST, machine_id ASC NULLS LAST", 1),
    "defective_batches_sample": (
        "SELECT batch_id, machine_id, plant_id, "
        f"{half_up(no_nan('furnace_temperature_c'), 2)} AS furnace_temperature_c, "
        f"{half_up(no_nan('pressure_bar'), 2)} AS pressure_bar, "
        f"{half_up(no_nan('raw_material_quality'), 2)} AS raw_material_quality, "
        "produced_units FROM current WHERE defect_flag = 1", "batch_id ASC", 10),
}

# Columns of each analysis result, with True for text and False for numbers.
ANALYSIS_COLUMNS: dict[str, list[tuple[str, bool]]] = {
    "avg_output_by_machine": [("machine_id", True), ("avg_output", False)],
    "total_defects_by_machine": [("machine_id", True), ("total_defects", False)],
    "defect_rate_by_shift": [("operator_shift", True), ("defect_rate", False)],
    "units_by_plant": [("plant_id", True), ("total_units", False)],
    "defective_avg_temp": [("avg_temp", False)],
    "defective_conditions": [("avg_temp", False), ("avg_pressure", False),
                             ("avg_quality", False), ("avg_line_speed", False)],
    "production_kpis": [("total_batches", False), ("total_defects", False),
                        ("avg_produced_units", False)],
    "top_defect_machine": [("machine_id", True), ("total_defects", False)],
    "defective_batches_sample": [("batch_id", False), ("machine_id", True), ("plant_id", True),
                                 ("furnace_temperature_c", False), ("pressure_bar", False),
                                 ("raw_material_quality", False), ("produced_units", False)],
}


def analysis_sql(name: str) -> str:
    body, order, limit = ANALYSIS_SQL[name]
    text = body + (f" ORDER BY {order}" if order else "") + (f" LIMIT {limit}" if limit else "")
    return with_current(text)


def long_form_sql(names: list[str], tag: str, num_scale: int | None = None) -> str:
    """Cells of the analyses in `names` as (tag, row_no, column_name,
    num_value, text_value), over a CTE `current`."""
    ctes, cells = [], []
    for name in names:
        body, order, limit = ANALYSIS_SQL[name]
        over = f"ORDER BY {order}" if order else ""
        inner = body + (f" ORDER BY {order}" if order else "") + (f" LIMIT {limit}" if limit else "")
        ctes.append(f"n_{name} AS (SELECT *, CAST(row_number() OVER ({over}) AS INTEGER) AS row_no "
                    f"FROM ({inner}))")
        for col, is_text in ANALYSIS_COLUMNS[name]:
            num = "CAST(NULL AS DOUBLE)" if is_text else (
                half_up(f"CAST({col} AS DOUBLE)", num_scale) if num_scale is not None
                else f"CAST({col} AS DOUBLE)")
            text = f"CAST({col} AS VARCHAR)" if is_text else "CAST(NULL AS VARCHAR)"
            cells.append(f"SELECT '{name}' AS {tag}, row_no, '{col}' AS column_name, "
                         f"{num} AS num_value, {text} AS text_value FROM n_{name}")
    return ", ".join(ctes), " UNION ALL ".join(cells)


AVG_OUTPUT_BY_MACHINE_SQL = analysis_sql("avg_output_by_machine")
TOTAL_DEFECTS_BY_MACHINE_SQL = analysis_sql("total_defects_by_machine")
DEFECT_RATE_BY_SHIFT_SQL = analysis_sql("defect_rate_by_shift")
UNITS_BY_PLANT_SQL = analysis_sql("units_by_plant")
DEFECTIVE_AVG_TEMP_SQL = analysis_sql("defective_avg_temp")
DEFECTIVE_CONDITIONS_SQL = analysis_sql("defective_conditions")
PRODUCTION_KPIS_SQL = analysis_sql("production_kpis")
TOP_DEFECT_MACHINE_SQL = analysis_sql("top_defect_machine")
DEFECTIVE_BATCHES_SAMPLE_SQL = analysis_sql("defective_batches_sample")
PREVIEW_SQL = with_current("SELECT * FROM current ORDER BY batch_id LIMIT 20")

DEFECT_RATE_BY_PLANT_AND_SHIFT_SQL = with_current(
    "SELECT plant_id, operator_shift, CAST(count(*) AS BIGINT) AS batches, "
    f"{half_up('avg(defect_flag)', 4)} AS defect_rate FROM current "
    "GROUP BY plant_id, operator_shift ORDER BY plant_id NULLS LAST, operator_shift NULLS LAST")

LATE_ARRIVALS_BY_PLANT_SQL = (
    "WITH v AS (SELECT DISTINCT batch_id, recorded_at, plant_id, production_date FROM batches), "
    "d AS (SELECT plant_id, date_diff('day', production_date, CAST(recorded_at AS DATE)) AS delay FROM v), "
    "g AS (SELECT plant_id, CAST(count(*) AS BIGINT) AS versions, "
    "CAST(sum(CASE WHEN delay > 1 THEN 1 ELSE 0 END) AS BIGINT) AS late_versions, "
    "CAST(max(delay) AS BIGINT) AS max_delay_days FROM d GROUP BY plant_id) "
    f"SELECT plant_id, versions, late_versions, "
    f"{half_up('CAST(late_versions AS DOUBLE) / CAST(versions AS DOUBLE)', 4)} AS late_share, "
    "max_delay_days FROM g ORDER BY late_share DESC NULLS LAST, plant_id NULLS LAST")

_DASHBOARD_CTES, _DASHBOARD_CELLS = long_form_sql(DASHBOARD_REPORTS, "report")
DASHBOARD_REPORTS_SQL = (f"WITH current AS ({CURRENT_BATCHES_SQL}), {_DASHBOARD_CTES}, "
                         f"cells AS ({_DASHBOARD_CELLS}) SELECT * FROM cells")


def _round_keep_nan(col: str, scale: int) -> str:
    return f"CASE WHEN isnan({col}) THEN {col} ELSE {half_up(col, scale)} END AS {col}"


ROUND_FLOAT_COLUMNS_SQL = (
    "SELECT batch_id, production_date, plant_id, machine_id, glass_type, "
    + ", ".join(_round_keep_nan(c, 4) for c in [
        "thickness_mm", "furnace_temperature_c", "cooling_time_sec", "pressure_bar",
        "line_speed_mps", "raw_material_quality"])
    + ", operator_shift, " + _round_keep_nan("energy_consumption_kwh", 4)
    + ", produced_units, " + _round_keep_nan("defect_rate", 4)
    + ", defect_flag, " + _round_keep_nan("packing_delay_min", 4)
    + ", shipment_status, recorded_at FROM batches")
