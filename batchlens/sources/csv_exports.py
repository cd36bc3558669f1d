"""Parse CSV export files held as a table of lines.

`batch_exports` holds one row per line of each export file (export_id,
line_no, line). Parsing follows the export format:

* a leading byte-order mark and a trailing carriage return are dropped;
* blank lines and lines equal to the header are skipped;
* the rest split on commas, double quotes protect commas and `""` is a quote;
* a line loads when it has exactly 18 fields and every non-empty field
  converts to its column's type: whole numbers, decimals, dates as
  YYYY-MM-DD, text as is (spaces kept); empty fields are null.

Other lines go to a quarantine with the reason `field_count` or `bad_value`.
Parsing is one projection over the lines (Spark's own CSV tokenizer through
`from_csv`, and casts), so it runs on every executor with
no Python in the loop and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchlens.schema import BATCH_COLUMNS, BATCH_SCHEMA

HEADER = ",".join(BATCH_COLUMNS)
N_FIELDS = len(BATCH_COLUMNS)

# Spellings each type accepts.
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "columnNameOfCorruptRecord": "misfit",
}

# The tokenizer puts a line there that has fewer or more fields than the record.
_TOKENS = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(N_FIELDS)]
                       + [T.StructField("misfit", T.StringType())])


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark or trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, r"^\x{FEFF}", ""), r"\r$", "")


def _convert(token: Column, dtype: T.DataType) -> Column:
    """Typed value of one token; null when empty, missing or not convertible."""
    if isinstance(dtype, T.LongType):
        value = F.when(token.rlike(WHOLE_NUMBER), token.try_cast("bigint"))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(token.rlike(DECIMAL), token.try_cast("double"))
    elif isinstance(dtype, T.DateType):
        value = F.when(token.rlike(ISO_DATE), F.try_to_date(token, "yyyy-MM-dd"))
    else:
        value = token.cast(dtype)
    # An empty field, quoted or not, is null.
    return F.when(token != F.lit(""), value)


def tokenize(exports: DataFrame) -> DataFrame:
    """Non-blank, non-header lines with `text`, the tokens f0..f17 (null
    where a line has fewer fields) and `misfit`, null if the line has 18.

    The parsed struct is expanded by a generator, so each line is parsed once
    however many of its fields later expressions read.
    """
    text = clean_line(F.col("line"))
    kept = (exports.withColumn("text", text)
            .where((F.col("text") != F.lit("")) & (F.col("text") != F.lit(HEADER))))
    parsed = F.from_csv(F.col("text"), _TOKENS.simpleString(), _CSV_OPTIONS)
    return kept.select("export_id", "line_no", "line", "text",
                       F.inline(F.array(parsed)))


def parse_exports(exports: DataFrame, schema: T.StructType = BATCH_SCHEMA) -> DataFrame:
    """Every non-blank, non-header line with its typed fields and `reason`
    (null when the line loads).

    Conversion and the verdict are two projections: the first types each
    token, the second compares typed values with their tokens, so neither
    grows past the size Spark compiles into one method.
    """
    tokens = tokenize(exports)
    names = schema.fieldNames()
    typed = tokens.select(
        "export_id", "line_no", "line", "misfit",
        *[F.col(f"f{i}").alias(f"_t{i}") for i in range(len(names))],
        *[_convert(F.col(f"f{i}"), f.dataType).alias(f.name)
          for i, f in enumerate(schema.fields)],
    )
    # A non-empty token whose typed value is null did not convert.
    failed = F.array(*[
        F.col(f"_t{i}").isNotNull() & (F.col(f"_t{i}") != F.lit("")) & F.col(name).isNull()
        for i, name in enumerate(names)
    ])
    reason = (F.when(F.col("misfit").isNotNull(), F.lit("field_count"))
              .when(F.array_contains(failed, True), F.lit("bad_value")))
    return typed.select("export_id", "line_no", "line", *names, reason.alias("reason"))


def loaded_rows(parsed: DataFrame, schema: T.StructType = BATCH_SCHEMA) -> DataFrame:
    """Rows of lines that load, with the batch columns only."""
    return parsed.where(F.col("reason").isNull()).select(*schema.fieldNames())


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Lines that do not load: export_id, line_no, line, reason."""
    return parsed.where(F.col("reason").isNotNull()).select("export_id", "line_no", "line", "reason")


def infer_schema(exports: DataFrame, names: list[str] = BATCH_COLUMNS) -> T.StructType:
    """Types inferred from the values of lines with the right field count:
    bigint if every non-empty value is a whole number, else double if every
    one is a decimal, else date if every one is an ISO date, else string."""
    tokens = tokenize(exports).where(F.col("misfit").isNull())
    checks = []
    for i, _ in enumerate(names):
        t = F.col(f"f{i}")
        present = t.isNotNull() & (t != F.lit(""))
        for kind, pattern in (("int", WHOLE_NUMBER), ("dec", DECIMAL), ("date", ISO_DATE)):
            checks.append(F.bool_and(~present | t.rlike(pattern)).alias(f"{kind}{i}"))
    row = tokens.agg(*checks).first()
    fields = []
    for i, name in enumerate(names):
        if row[f"int{i}"] is not False:
            dtype: T.DataType = T.LongType()
        elif row[f"dec{i}"]:
            dtype = T.DoubleType()
        elif row[f"date{i}"]:
            dtype = T.DateType()
        else:
            dtype = T.StringType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


def scan_exports(exports: DataFrame, schema: T.StructType | None = BATCH_SCHEMA) -> DataFrame:
    """Typed batch rows of the lines that load; with `schema=None` the types
    are inferred from the values first."""
    if schema is None:
        schema = infer_schema(exports)
    return loaded_rows(parse_exports(exports, schema), schema)
