"""Read and write CSV directories with header rows, the export format for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from plyworks.sources.folders import check_replaceable

# Escape quotes by doubling them (RFC 4180) and preserve whitespace: `ann ` differs from `ann`.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# About 200 MB of move rows per file, so readers that cannot split files still run in parallel.
_ROWS_PER_FILE = 2_000_000


def write_csv(rows: DataFrame, path: str) -> None:
    """Write a directory of CSV files, overwriting the output of any previous run."""
    check_replaceable(rows.sparkSession, path)
    rows.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, multiline: bool = False
) -> DataFrame:
    """Read a CSV file or directory. Empty fields, quoted or not, are read as null.

    With a schema, a header mismatch or malformed value fails the job instead of being silently
    misparsed. Without one, the schema is inferred in an extra pass over the data.

    Set `multiline` if quoted values may contain line breaks. Each file is then read by one task.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=multiline)
    if schema is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(path, schema=schema, enforceSchema=False, mode="FAILFAST")
