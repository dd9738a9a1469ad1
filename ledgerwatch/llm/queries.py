"""Predefined corpus jobs with the signature ``job(spark, data_dir)``. Each applies one operator to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm.decontamination import find_contamination
from ledgerwatch.llm.html_extraction import extract_main_text
from ledgerwatch.llm.licenses import scan_licenses
from ledgerwatch.llm.packing import SEQUENCE_TOKENS, pack_chunks
from ledgerwatch.llm.pii import replace_personal_data
from ledgerwatch.llm.quality import assess_quality
from ledgerwatch.llm.sharding import assign_shards
from ledgerwatch.llm.simhash import find_simhash_components
from ledgerwatch.llm.substring_dedup import remove_repeated_passages
from ledgerwatch.llm.tokenizing import tokenize_and_chunk
from ledgerwatch.llm.warc import read_archives, write_archives
from ledgerwatch.llm.words import text_bytes
from ledgerwatch.sources.storage import output_folder
from ledgerwatch.sources.tables import table_path

SURROGATE_KEY_SETTING = "spark.ledgerwatch.llm.surrogateSecret"
N_SHARDS = 8
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

# This key is public, so anyone can use it to test guesses. It is for trial runs only; set your own for shared data.
_DEMO_SURROGATE_KEY = "ledgerwatch-trial"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` input table, including any extra columns."""
    return spark.read.parquet(table_path(spark, data_dir, name))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the secret key used to generate PII surrogates."""
    return spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with payload deduplication, then read back and return the verified records."""
    archive_dir = output_folder(spark, output_dir, "web-archives")
    archives = write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = read_archives(archives, payloads=False, strict=True)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it names or quotes. The score is its maximum template containment."""
    scanned = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        _concat_sorted_distinct(F.col("phrases.label")).alias("base_labels"),
        _concat_sorted_distinct(F.concat("phrases.label", "matches.label")).alias(
            "labels"
        ),
        F.coalesce(F.array_max("matches.containment"), F.lit(0.0)).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and flag contaminated documents."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(
            _concat_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents."""
    components = find_simhash_components(
        read_corpus_table(spark, data_dir, "documents")
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing host-level boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("bigint").alias("n_chars"),
        "n_blocks",
        "n_repeated",
        "n_kept",
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically shuffle the documents into shards with balanced row counts."""
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
    )
    return assign_shards(digests, N_SHARDS).select(
        *digests.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents and bin-pack them into training sequences."""
    return build_packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the placement of each chunk of ``docs``, with a checksum instead of its token IDs."""
    chunks = build_training_chunks(docs, tokenizer_dir)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``docs`` into chunks that each fit in a sequence. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_and_chunk(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that also appear in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return deduplicated.select(
        "doc_id",
        "text",
        (F.size("removed") > 0).alias("has_duplicates"),
        F.size("removed").cast("bigint").alias("n_removed_passages"),
        n_removed.alias("n_removed_words"),
        F.sort_array(F.array_distinct("removed.source_id")).alias("source_doc_ids"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether to keep it for training."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents"))


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with consistent surrogates."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark)).select(
        "doc_id",
        "text",
        F.size("entity_kinds").cast("bigint").alias("n_replaced"),
        _concat_sorted_distinct(F.col("entity_kinds")).alias("kinds"),
    )


def _concat_sorted_distinct(strings: Column) -> Column:
    """Deduplicate and sort the strings, then join them with commas."""
    return F.array_join(F.sort_array(F.array_distinct(strings)), ",")
