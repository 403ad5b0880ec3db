"""Table I/O for the data directory: chess server logs stored as `<table>.parquet`."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.sources import schemas
from plyworks.sources.folders import check_replaceable

TABLES = {
    "pgn_records": schemas.PGN_RECORDS,
    "pgn_lines": schemas.FILE_LINES,
    "game_headers": schemas.GAME_HEADERS,
    "move_rows": schemas.MOVES,
    "move_csv_lines": schemas.FILE_LINES,
    "ply_feed": schemas.PLY_FEED,
    "point_files": schemas.WHOLE_FILES,
    "saved_bounds": schemas.BOUNDS,
    "saved_centres": schemas.CENTRES,
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table from the data directory using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def load_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a raw text table, repartitioning it if needed so that parsing runs in parallel."""
    return ensure_parallelism(load_table(spark, data_dir, name))


def write_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write rows as Parquet, overwriting any previous output, and return the written table."""
    check_replaceable(rows.sparkSession, path)
    rows.write.parquet(path, mode="overwrite", partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame, e.g. of cluster centres, via Arrow to avoid Python workers."""
    names = schemas.column_names(schema)
    columns = {name: [row[index] for row in rows] for index, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few partitions to use half of the available cores.

    Parsing costs far more than shuffling text, so the shuffle is worthwhile when the input is a
    few non-splittable files, such as gzip or zstd archives. A scan with enough partitions is
    returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() * 2 < num_cores else df
    )


def source_file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
