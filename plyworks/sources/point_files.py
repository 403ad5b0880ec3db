"""Read and write clustering output directories: CSV part files of scaled points or centres.

A part file's name contains `part`, ends in `.csv` and does not start with a dot, which excludes
checksum, temporary and in-progress files. Columns are resolved from each file's own header, because
their order can vary between files and Spark's CSV reader maps them by position. Missing or
malformed values become null and the row is kept.
"""

import io
from collections.abc import Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.numbers import DECIMAL, INTEGER, finite_or_null, try_parse
from plyworks.operators.lineage import as_lookup, materialize
from plyworks.sources import folders
from plyworks.sources.csv_files import write_csv
from plyworks.sources.tables import literal_table, source_file_name

# Mappings from DataFrame column name to CSV header name. Centre values are also scaled, even
# though their header names have no `scaled_` prefix.
POINT_HEADER = {
    "scaled_white_elo": "scaled_WhiteElo",
    "scaled_eval": "scaled_Centipawns",
    "scaled_thinking_s": "scaled_ThinkingTime",
    "cluster_no": "prediction",
}
CENTRE_HEADER = {
    "cluster_no": "cluster",
    "scaled_white_elo": "WhiteElo",
    "scaled_eval": "Centipawns",
    "scaled_thinking_s": "ThinkingTime",
}

_PART_FILES = "*part*.csv"
_SPLIT_BYTES = 32 * 1024 * 1024


def _field_indexes(header: Column, layout: Mapping[str, str]) -> Column:
    """Return a struct of each column's zero-based index in the header, or -1 if it is missing."""
    header_names = F.split(header, ",")
    indexes = (
        (F.array_position(header_names, header_name) - 1).cast("int").alias(col_name)
        for col_name, header_name in layout.items()
    )
    return F.struct(*indexes).alias("indexes")


def _parse_lines(lines: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Parse (file_name, indexes, line) rows into typed columns. Expects no header lines."""

    def parse_field(col_name: str) -> Column:
        raw_value = F.get("fields", F.col("indexes")[col_name])
        if col_name == "cluster_no":
            return try_parse(raw_value, INTEGER, "long")
        return finite_or_null(try_parse(raw_value, DECIMAL, "double"))

    fields_df = lines.filter(F.col("line") != "").withColumn(
        "fields", F.split("line", ",")
    )
    return fields_df.select(
        "file_name", *(parse_field(name).alias(name) for name in layout)
    )


def parse_points(files_df: DataFrame) -> DataFrame:
    """Parse the part files in a (file_name, file_text) DataFrame into one row per point.

    Lines are rebalanced before parsing so that one large file does not cause a straggler task.
    """
    name = F.col("file_name")
    lines_df = (
        files_df.filter(
            name.contains("part") & name.endswith(".csv") & ~name.startswith(".")
        )
        .select(name, F.split("file_text", r"\r?\n").alias("lines"))
        .select(name, _field_indexes(F.get("lines", 0), POINT_HEADER), "lines")
        .select(
            name,
            "indexes",
            F.explode(F.slice("lines", 2, F.size("lines"))).alias("line"),
        )
    )
    return _parse_lines(lines_df.hint("rebalance"), POINT_HEADER)


def _strip_line_ending(col_name: str) -> Column:
    return F.regexp_replace(F.col(col_name).cast("string"), r"\r?\n?\z", "")


def _read_visible_lines(
    spark: SparkSession, folder: str, layout: Mapping[str, str]
) -> DataFrame:
    """Read non-hidden part files, materializing line positions to find headers in a single scan."""
    position = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines_df = materialize(
        spark.read.text(folder, lineSep="\n", pathGlobFilter=_PART_FILES).select(
            "_metadata.file_path",
            source_file_name().alias("file_name"),
            position.alias("position"),
            _strip_line_ending("value").alias("line"),
        )
    ).filter(~F.col("file_name").startswith("_"))
    headers_df = lines_df.groupBy("file_path").agg(
        F.min("position").alias("first"),
        _field_indexes(F.min_by("line", "position"), layout),
    )
    joined_df = lines_df.join(as_lookup(headers_df), "file_path")
    return joined_df.filter("position > first").select("file_name", "indexes", "line")


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each split's file header and the lines that begin in its (start, end] byte range."""
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = pyarrow.fs.FileSystem.from_uri(split["address"])
        with io.BufferedReader(fs.open_input_file(path)) as file:
            header = file.readline()
            file.seek(split["start"])
            remaining = split["size"] - len(file.readline())
            lines = (
                (file.read(remaining) + file.readline()).split(b"\n")
                if remaining >= 0
                else []
            )
        columns = [split["name"]], [header], pa.array([lines], pa.list_(pa.binary()))
        yield pa.record_batch(list(columns), names=["file_name", "header", "lines"])


def _read_hidden_lines(
    spark: SparkSession,
    folder: str,
    sizes: Mapping[str, int],
    layout: Mapping[str, str],
) -> DataFrame:
    """Read `_`-prefixed files with PyArrow on the executors, since Spark's readers skip them."""
    base_uri = folders.address(spark, folder)
    splits = [
        (name, f"{base_uri}/{quote(name)}", start, _SPLIT_BYTES)
        for name, size in sizes.items()
        for start in range(0, size, _SPLIT_BYTES)
    ]
    return (
        literal_table(
            spark, splits, "name string, address string, start long, size long"
        )
        .repartition(len(splits))
        .mapInArrow(
            _read_splits, "file_name string, header binary, lines array<binary>"
        )
        .select(
            "file_name", _field_indexes(_strip_line_ending("header"), layout), "lines"
        )
        .select("file_name", "indexes", F.explode("lines").alias("line"))
        .withColumn("line", _strip_line_ending("line"))
    )


def _read_parts(
    spark: SparkSession, folder: str, layout: Mapping[str, str]
) -> DataFrame:
    lines_df = _read_visible_lines(spark, folder, layout)
    hidden_file_sizes = folders.file_sizes(spark, folder, f"_{_PART_FILES}")
    if any(hidden_file_sizes.values()):
        lines_df = lines_df.union(
            _read_hidden_lines(spark, folder, hidden_file_sizes, layout)
        )
    return _parse_lines(lines_df, layout)


def read_point_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read all points in an output directory into a typed DataFrame, empty if there are none.

    Large files are read in splits.
    """
    return _read_parts(spark, folder, POINT_HEADER)


def read_centre_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cluster centres written by a legacy run or by `write_centre_folder`."""
    return _read_parts(spark, folder, CENTRE_HEADER).drop("file_name")


def write_point_folder(points: DataFrame, folder: str) -> None:
    """Write labelled points as CSV part files, overwriting any previous output."""
    write_csv(
        points.select(*POINT_HEADER).toDF(*POINT_HEADER.values()).hint("rebalance"),
        folder,
    )


def write_centre_folder(centres: DataFrame, folder: str) -> None:
    """Write scaled centres as CSV with the header that legacy plotting scripts expect."""
    renamed_df = (
        centres.orderBy("cluster_no")
        .select(*CENTRE_HEADER)
        .toDF(*CENTRE_HEADER.values())
    )
    write_csv(renamed_df, folder)
