"""Read and write PGN text files with one complete game per row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.functions.pgn import GAME_START, is_game
from plyworks.sources.tables import source_file_name, ensure_parallelism

_FILE_SUFFIXES = r"(?:\.pgn|\.txt)?(?:\.gz|\.bz2|\.zst|\.zstd)?\z"

# The low 33 bits of monotonically_increasing_id hold the row index within a partition.
_ROW_INDEX_MASK = 2**33 - 1


def _session_without_file_packing(spark: SparkSession) -> SparkSession:
    """Copy the session, configured so that scans never pack multiple files into one partition."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", split_size)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def read_pgn(spark: SparkSession, path: str) -> DataFrame:
    """Read a plain or compressed PGN file or directory as (archive_name, pgn) rows.

    Records are delimited by `[Event ` lines instead of newlines, so a game that spans two input
    splits is read intact without a shuffle. Any text before a file's first game is returned as a
    non-game row.

    `archive_name` comes from the `archive_name=...` partition directory or, for unpartitioned
    input, from the file name without its extensions.
    """
    reader = _session_without_file_packing(spark).read.option(
        "lineSep", "\n" + GAME_START
    )
    raw_df = reader.text(path)
    if "archive_name" in raw_df.columns:
        # Use an explicit schema, or Spark would infer a name such as 2024-05-01 as a date.
        raw_df = reader.schema("value string, archive_name string").text(path)
        archive_name = F.coalesce("archive_name", F.lit(""))
    else:
        archive_name = F.regexp_replace(source_file_name(), _FILE_SUFFIXES, "")

    # Splitting strips `[Event ` from all but a file's first record, identifiable only by position.
    is_first_in_partition = (
        F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    )
    is_first_in_file = is_first_in_partition & (
        F.col("_metadata.file_block_start") == 0
    )
    pgn_text = F.concat(F.when(is_first_in_file, "").otherwise(GAME_START), "value")
    # A union takes the session of its left side (the caller's), while the scan keeps its config.
    empty_df = spark.sql("SELECT '' AS archive_name, '' AS pgn LIMIT 0")
    return ensure_parallelism(empty_df.union(raw_df.select(archive_name, pgn_text)))


def write_pgn(
    records_df: DataFrame,
    path: str,
    compression: str = "none",
    mode: str = "errorifexists",
) -> None:
    """Write the games in `records_df` unchanged as PGN files, partitioned by archive_name.

    Non-game records are dropped, because they would be read back as part of the preceding game.
    """
    games_df = records_df.filter(is_game(F.col("pgn"))).select("archive_name", "pgn")
    games_df.write.mode(mode).partitionBy("archive_name").text(
        path, compression=compression
    )
