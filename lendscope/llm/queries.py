"""Queries that apply the text operators to the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import (
    packing,
    quality_classifier,
    quality_rules,
    token_records,
    url_filter,
)
from lendscope.llm.chat_format import format_conversations
from lendscope.llm.columns import extract_words
from lendscope.llm.decontamination import flag_contaminated
from lendscope.llm.language_scores import DEFAULT_ORDER, score_documents
from lendscope.llm.near_duplicates import find_near_duplicate_groups
from lendscope.llm.repeated_passages import remove_repeated_passages
from lendscope.llm.shingles import SimilarityConfig
from lendscope.llm.tables import classify_quality, read_table, build_training_chunks
from lendscope.llm.tokenizing import resolve_tokenizer_path
from lendscope.workspace import resolve_output_folder


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, even with different numbers, names or units."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contaminated(docs, benchmark)


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    allow: Sequence[str] = ("com/", "www.example.com/en/"),
    block: Sequence[str] = ("example.com/en/", "net/es/", "net/fr/"),
) -> DataFrame:
    """Allow or block each page by the longest matching URL rule. Unmatched pages are allowed."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.apply_url_rules(
        pages, url_filter.build_rule_table(spark, allow, block)
    ).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the position of each chunk."""
    chunks = build_training_chunks(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return packing.pack_chunks(chunks.drop("ids"))


def quality_posteriors(
    spark: SparkSession, data_dir: str, max_labels: int = quality_classifier.MAX_LABELS
) -> DataFrame:
    """Classify each document's quality using its text and a prior from the rest of its site."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels, max_labels).drop("text_hash")


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 35
) -> DataFrame:
    """Remove repeated passages and return a SHA-256 digest of each document's remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    cleaned = remove_repeated_passages(docs, window)
    digest = F.sha2(F.array_join(extract_words("text"), " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def ppm_scores(
    spark: SparkSession, data_dir: str, order: int = DEFAULT_ORDER
) -> DataFrame:
    """Score every document with a PPM model trained on an 80% split of the corpus."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_table(spark, data_dir, "documents"), is_held_out, order)


def token_record_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as binary token id records, then read them back and summarise each."""
    records_dir = f"{resolve_output_folder(spark, output_dir)}/token_records"
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    docs = read_table(spark, data_dir, "documents")
    token_records.write_records(docs, records_dir, tokenizer_path, end_id=0)
    records = token_records.read_records(spark, records_dir)
    return records.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation for fine-tuning, with a loss mask over the assistant messages."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the thresholds on length, symbols, stop words and lines."""
    results = quality_rules.apply_rules(read_table(spark, data_dir, "documents"))
    base_rules = F.lit([rule.name for rule in quality_rules.BASE_RULES])
    return results.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Group near-duplicate documents by five-word shingle similarity and keep one per group."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent)
    )
