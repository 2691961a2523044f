"""Parse and validate raw CSV files of dated observations.

Files are read as lines and cast field by field, so a malformed field becomes null and leaves the rest of its
record intact. Casting is stricter than Spark's, which would accept "12d" as a number. The same expressions
work on batch files, file streams and tables of archived lines.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    FractionalType,
    IntegralType,
    StructField,
    StructType,
)

from tricurve.functions.scalars import finite_or_null
from tricurve.runtime import estimate_shuffle_tasks

# Standard quoting: a quote inside a quoted field is doubled, and a backslash is an ordinary character.
CSV_QUOTE_OPTIONS = {"quote": '"', "escape": '"'}

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN)\z"
)
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'

# Roughly matches Spark's 4 MB per-file open cost, so a read task gets no more lines than it would with plain text.
_COMPRESSED_PART_LINES = 100_000


@dataclass(frozen=True)
class RecordLayout:
    """The record layout of a file type: a name, a date and a value, followed by any optional numeric fields."""

    schema: str
    date_format: str
    header: str | None = None

    @property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema)


# Layouts of the source price and view files.
PRICE_LAYOUT = RecordLayout(
    "stock string, trade_date date, price double, volume double", "MM/dd/yyyy"
)
VIEW_LAYOUT = RecordLayout(
    "article string, view_day date, views int",
    "yyyyMMddHH",
    header="article,timestamp,views",
)


def text_options(compress: bool) -> dict[str, str | int]:
    """Return writer options for plain or gzipped text. Gzip is not splittable, so rows per gzip file are capped."""
    gzip_options = {
        "compression": "gzip",
        "zlib.compress.level": "BEST_SPEED",
        "maxRecordsPerFile": _COMPRESSED_PART_LINES,
    }
    return gzip_options if compress else {}


def write_line_files(lines: DataFrame, path: str, compress: bool = False) -> None:
    """Write archived lines ``(line_id, file_name, raw_line)`` to text files, in ``line_id`` order.

    Each file becomes a ``file_name=...`` partition of ordered part files, so large files can be processed in parallel.
    ``compress`` gzips the part files.
    """
    sort_columns = ["file_name", "line_id"]
    num_partitions = estimate_shuffle_tasks(lines.sparkSession, lines.count())
    sorted_lines = (
        lines.repartitionByRange(num_partitions, *sort_columns).sortWithinPartitions(
            *sort_columns
        )
        if num_partitions
        else lines.orderBy(*sort_columns)
    )
    sorted_lines.select("file_name", "raw_line").write.options(
        **text_options(compress)
    ).partitionBy("file_name").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(file_name, raw_line)`` rows from plain text files or from the output of ``write_line_files``."""
    text_df = spark.read.text(path)
    if "file_name" in text_df.columns:
        return (
            spark.read.schema("value string, file_name string")
            .text(path)
            .selectExpr("file_name", "value raw_line")
        )
    return text_df.selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS raw_line",
    )


def _is_data_line(layout: RecordLayout) -> Column:
    """Return a predicate that excludes empty lines and headers, including those in the middle of concatenated files."""
    return ~F.col("raw_line").isin("", layout.header or "")


def _cast_field(field: StructField, date_format: str) -> Column:
    raw_value = F.col(f"text.{field.name}")
    if isinstance(field.dataType, DateType):
        date_pattern = re.sub(
            "[yMdHms]", "[0-9]", re.escape(date_format).replace("yyyy", "(?!0000)yyyy")
        )
        return F.when(
            raw_value.rlike(rf"\A{date_pattern}\z"),
            F.try_to_date(raw_value, date_format),
        )
    if isinstance(field.dataType, IntegralType | FractionalType):
        pattern = (
            _INTEGER_PATTERN
            if isinstance(field.dataType, IntegralType)
            else _DECIMAL_PATTERN
        )
        return F.when(raw_value.rlike(pattern), raw_value.try_cast(field.dataType))
    return raw_value.try_cast(field.dataType)


def _with_parsed_fields(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add a ``text`` struct of raw string fields, plus a typed column for each field.

    Both use single-row generators to block predicate pushdown, which would otherwise reparse each line for every
    filter condition.
    """
    fields = layout.fields
    raw_record = F.from_csv(
        "raw_line",
        ", ".join(f"{name} string" for name in fields.names),
        CSV_QUOTE_OPTIONS,
    )
    typed_record = F.struct(
        *[_cast_field(field, layout.date_format).alias(field.name) for field in fields]
    )
    return lines.withColumn("text", F.explode(F.array(raw_record))).select(
        "*", F.inline(F.array(typed_record))
    )


def parse_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Replace ``raw_line`` with the typed columns of the layout.

    Empty lines and headers are skipped, extra fields are ignored, and empty, missing or unparsable fields become null.
    """
    return _with_parsed_fields(lines.filter(_is_data_line(layout)), layout).drop(
        "raw_line", "text"
    )


def read_price_csv(
    spark: SparkSession, path: str, layout: RecordLayout = PRICE_LAYOUT
) -> DataFrame:
    """Read price files into typed records, each with its ``file_name``."""
    return parse_lines(read_lines(spark, path), layout)


def read_view_csv(
    spark: SparkSession, path: str, layout: RecordLayout = VIEW_LAYOUT
) -> DataFrame:
    """Read view files into typed records, each with its ``file_name``. Timestamp hours are validated, then dropped."""
    return parse_lines(read_lines(spark, path), layout)


def validate_lines(lines: DataFrame, layout: RecordLayout) -> DataFrame:
    """Add typed columns and an ``outcome`` to every line: "skipped", "loaded" or "quarantined".

    A quarantined line has the first ``reason`` that applies: "field_count" (which covers an unclosed quote),
    "name", "date", "value", or the name of an optional numeric field that is present but invalid.
    """
    name_column, date_column, value_column, *optional_columns = layout.fields.names
    reason = (
        F.when(
            ~F.col("raw_line").rlike(
                rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{2 + len(optional_columns)}}}\z"
            ),
            "field_count",
        )
        .when(F.isnull(name_column), "name")
        .when(F.isnull(date_column), "date")
        .when(finite_or_null(F.col(value_column)).isNull(), "value")
    )
    for column in optional_columns:
        reason = reason.when(
            F.isnotnull(f"text.{column}") & finite_or_null(F.col(column)).isNull(),
            column,
        )
    outcome = (
        F.when(~_is_data_line(layout), "skipped")
        .when(F.isnull("reason"), "loaded")
        .otherwise("quarantined")
    )
    validated_lines = _with_parsed_fields(lines, layout).withColumn(
        "reason", F.when(_is_data_line(layout), reason)
    )
    return validated_lines.withColumn("outcome", outcome).drop("text")


def load_with_quarantine(
    lines: DataFrame, layout: RecordLayout, path: str
) -> tuple[DataFrame, DataFrame]:
    """Write lines to the partitions ``outcome=loaded``, ``outcome=quarantined`` and ``outcome=skipped`` in one pass.

    Returns the stored typed records and quarantined lines. Raises if the stored and input row counts differ.
    """
    validated_lines = validate_lines(lines, layout).withColumn(
        "raw_line", F.expr("IF(outcome = 'loaded', NULL, raw_line)")
    )
    validated_lines.write.partitionBy("outcome").parquet(path)
    stored_lines = lines.sparkSession.read.schema(validated_lines.schema).parquet(path)
    outcome_counts = dict(stored_lines.groupBy("outcome").count().collect())
    expected_count = lines.count()
    if sum(outcome_counts.values()) != expected_count:
        raise RuntimeError(
            f"{path} accounts for {outcome_counts}, but {expected_count} lines came in"
        )
    valid_records = stored_lines.filter("outcome = 'loaded'").select(
        *layout.fields.names
    )
    return valid_records, stored_lines.filter("outcome = 'quarantined'").select(
        *lines.columns, "reason"
    )
