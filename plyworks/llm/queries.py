"""Queries that run the text operators on tables in a data directory, using digests for texts."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plyworks.llm import (
    bpe,
    decontamination,
    html_text,
    line_dedup,
    pii,
    quality,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
)
from plyworks.llm.frames import text_or_empty

NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.3
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` Parquet table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's minimum doc_id."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    text = text_or_empty("text")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.record_size().alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.xxhash64(text).alias("text_hash"),
    )
    assigned = sharding.assign_shards(
        records,
        NUM_SHARDS,
        size=F.col("size"),
        group=F.col("text_hash"),
        order=F.col("doc_id"),
    )
    return assigned.drop("text_hash").withColumn("grown_shard", F.lit(None).cast("int"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines shared by three or more documents; return line counts and text digests."""
    cleaned = line_dedup.remove_common_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, filter decision and probability of good quality."""
    count_fields = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(f"signals.{name}" for name in count_fields),
        "base_failed",
        "kept",
        "quality",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the known formats."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    known_format_spans = F.filter(
        "spans", lambda span: span["kind"] != pii.DISCOVERED_KIND
    )
    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in pii.SEED_FORMATS),
        F.sha2(serialize_spans(known_format_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a lexicon trained with 25% of the labels held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    lexicon = toxicity.learn_lexicon(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded text.

    The vocabulary is read from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment
    variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    tokenizer = bpe.Tokenizer(docs.sparkSession, bpe.read_ranks(path))
    ids = F.col("trip.token_ids")
    decoded = F.col("trip.decoded")
    return docs.select(
        "doc_id", tokenizer.round_trip(text_or_empty("text")).alias("trip")
    ).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded, 256).alias("decoded_sha256"),
        ids,
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def repeated_substring_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return each document's removal counts and digest."""
    deduplicated = substring_dedup.remove_repeated_substrings(
        read_table(spark, data_dir, "documents")
    )
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and largest overlap."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("largest_share"),
        F.array_join(F.col("matches.item_id").cast("array<string>"), ",").alias(
            "items"
        ),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = html_text.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)
