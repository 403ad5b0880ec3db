"""Legacy CSV exports of the move table, as files or as (file_name, line_no, line_text) rows.

Spark's CSV parser is permissive: it pads short lines, trims numbers and accepts `NaN`. The exports
stored as rows are known to contain corrupt records, so they are validated strictly.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.numbers import (
    DECIMAL,
    INTEGER,
    finite_or_null,
    matches_pattern,
    try_parse,
)
from plyworks.sources.csv_files import read_csv, write_csv
from plyworks.sources.tables import literal_table, write_table


class Field(NamedTuple):
    header_name: str
    column: str
    data_type: str


# The fields of an exported line, in order.
FIELDS = (
    Field("ID", "game_id", "string"),
    Field("MarkAsDeleted", "is_deleted", "boolean"),
    Field("White", "white", "string"),
    Field("Black", "black", "string"),
    Field("Result", "result", "string"),
    Field("WhiteElo", "white_elo", "int"),
    Field("BlackElo", "black_elo", "int"),
    Field("Type", "speed", "string"),
    Field("StartingTime", "base_s", "int"),
    Field("Increment", "increment_s", "int"),
    Field("ThinkingTime", "thinking_s", "int"),
    Field("TimePressure", "clock_s", "int"),
    Field("MoveNumber", "move_number", "int"),
    Field("Move", "san", "string"),
    Field("MoveColor", "color", "string"),
    Field("Centipawns", "eval", "float"),
    Field("CentipawnsGain", "eval_gain", "float"),
)

# Value classes used for type inference, narrowest first.
VALUE_CLASSES = ("empty", "boolean", "int", "bigint", "double", "string")

_BOOLEAN = "(?i:true|false)"
_ANY_FIELD = r'(?:"[^"]*+"|[^",]*+)'
_FIELD_PATTERNS = {
    data_type: f'(?:{pattern}|"(?:{pattern})?")?+'
    for data_type, pattern in {
        "boolean": _BOOLEAN,
        "int": INTEGER,
        "float": DECIMAL,
    }.items()
}
_WELL_FORMED_LINE = ",".join(_ANY_FIELD for _ in FIELDS)
_WELL_TYPED_LINE = ",".join(
    _FIELD_PATTERNS.get(field.data_type, _ANY_FIELD) for field in FIELDS
)
_CONTENT_BEFORE_COMMA = r'\G"?+((?<=")[^"]*+|[^",]*+)"?,'


def read_export_fields(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a well-formed export as is, keeping its original header names."""
    schema = ", ".join(f"{field.header_name} {field.data_type}" for field in FIELDS)
    return read_csv(spark, path, schema, multiline)


def read_export(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read a well-formed export as a move table, excluding soft-deleted moves."""
    moves = read_export_fields(spark, path, multiline).toDF(
        *(field.column for field in FIELDS)
    )
    return moves.filter("is_deleted IS NOT TRUE").drop("is_deleted")


def write_export(moves: DataFrame, path: str) -> None:
    """Write the move table in the legacy format, overwriting any existing export.

    The format has no nulls: null strings are written as empty, and null or non-finite numbers as 0.
    """

    def to_export_column(field: Field) -> Column:
        value = F.col(field.column)
        default = F.lit("" if field.data_type == "string" else 0).cast(field.data_type)
        filled = F.coalesce(
            finite_or_null(value) if field.data_type == "float" else value, default
        )
        return filled.alias(field.header_name)

    write_csv(
        moves.withColumn("is_deleted", F.lit(False)).select(
            *map(to_export_column, FIELDS)
        ),
        path,
    )


def _split_lines(lines: DataFrame, pattern: str) -> DataFrame:
    """Split non-empty data lines into unquoted `fields`; null if a line fails to match `pattern`."""
    text = F.col("line_text")
    unquoted = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_CONTENT_BEFORE_COMMA), 1
    )
    fields = F.when(text.contains('"'), unquoted).otherwise(F.split(text, ","))
    data_lines = lines.filter((F.col("line_no") != 1) & (text != ""))
    return data_lines.withColumn(
        "fields", F.when(matches_pattern(text, pattern), fields)
    )


def _cast_field(text: Column, data_type: str) -> Column:
    """Cast a field to `data_type`, returning null if it is empty or out of range."""
    value = F.when(text != "", text.try_cast(data_type))
    return finite_or_null(value) if data_type == "float" else value


def load_moves(lines: DataFrame, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse, validate and write the lines; return (accepted moves, quarantined lines).

    A single write puts every data line in one of three partitions: `status=accepted`,
    `status=quarantined` (with the raw text) or `status=deleted` (soft-deleted in the export).
    """
    typed_cols = {
        f.column: _cast_field(F.get("fields", i), f.data_type)
        for i, f in enumerate(FIELDS)
    }
    typed_df = _split_lines(lines, _WELL_TYPED_LINE).withColumns(typed_cols)

    parsed_count = sum(F.col(column).isNotNull().cast("int") for column in typed_cols)
    is_valid = F.array_size(F.array_remove("fields", "")).eqNullSafe(parsed_count)
    status = (
        F.when(~is_valid, "quarantined")
        .when(F.col("is_deleted"), "deleted")
        .otherwise("accepted")
    )
    is_quarantined = F.col("status") == "quarantined"
    classified_df = (
        typed_df.withColumn("status", status)
        .withColumn("line_text", F.when(is_quarantined, F.col("line_text")))
        .drop("fields", "is_deleted")
    )
    stored_df = write_table(classified_df, output_dir, partition_by="status")
    return (
        stored_df.filter(F.col("status") == "accepted").drop("status", "line_text"),
        stored_df.filter(is_quarantined).select("file_name", "line_no", "line_text"),
    )


def _classify_value(text: Column) -> Column:
    integer = try_parse(text, INTEGER, "long")
    return (
        F.when(text == "", "empty")
        .when(integer.between(-(2**31), 2**31 - 1), "int")
        .when(
            matches_pattern(text, DECIMAL),
            F.when(integer.isNull(), "double").otherwise("bigint"),
        )
        .when(matches_pattern(text, _BOOLEAN), "boolean")
        .otherwise("string")
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each field's values, and count the values per class."""
    # Most values repeat, so aggregate first and classify each distinct value only once.
    value_counts = (
        _split_lines(lines, _WELL_FORMED_LINE)
        .select(F.posexplode_outer("fields").alias("index", "text"))
        .groupBy((F.col("index") + 1).alias("field_no"), "text")
        .count()
        .withColumn("value_class", _classify_value(F.col("text")))
    )
    class_counts = (
        value_counts.groupBy("field_no")
        .pivot("value_class", list(VALUE_CLASSES))
        .sum("count")
    )

    field_rows = [
        (field_no, field.header_name) for field_no, field in enumerate(FIELDS, 1)
    ]
    fields_df = literal_table(
        lines.sparkSession, field_rows, "field_no int, field_name string"
    )
    has_class = {name: F.col(name).isNotNull() for name in VALUE_CLASSES}
    widest_numeric = F.coalesce(
        *(F.when(has_class[name], name) for name in ("double", "bigint", "int"))
    )
    inferred_type = (
        F.when(has_class["string"], "string")
        .when(
            has_class["boolean"],
            F.when(widest_numeric.isNull(), "boolean").otherwise("string"),
        )
        .otherwise(F.coalesce(widest_numeric, F.lit("string")))
    )
    return fields_df.join(class_counts, "field_no", "left").select(
        "field_no",
        "field_name",
        inferred_type.alias("inferred_type"),
        *(F.coalesce(name, F.lit(0)).alias(f"n_{name}") for name in VALUE_CLASSES),
    )
