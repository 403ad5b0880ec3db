"""LLM training data pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input columns, including any extra ones. Every stage processes text of any length
without truncation, treats null text as empty, accepts null ids, and returns no rows on empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.llm import decontamination, line_dedup, quality, simhash
from plyworks.llm.queries import read_table, tokenize_documents
from plyworks.operators.lineage import StageStore
from plyworks.sources.folders import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop empty and low-quality documents. Duplicate rows are all kept or all dropped."""
    return quality.filter_by_quality(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents, and update n_chars.

    Each such line is kept only in the document with the largest doc_id. No rows are dropped, even
    if their text becomes empty. Rows with the same doc_id count as one document.
    """
    packed = docs.select("doc_id", "text", F.struct("*").alias("row"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast("long"))
    return (
        line_dedup.remove_common_lines(packed).select(row.alias("row")).select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash group: the one with the smallest doc_id."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark passage. Duplicate rows are all kept or all dropped."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and hashes of the ids and the decoded text."""
    return tokenize_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, staging results as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    store = StageStore()
    for _, stage in STAGES:
        with scratch_scope():
            docs = store.advance(stage(spark, docs, sf_dir))
    return docs
