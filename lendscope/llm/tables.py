"""Readers for a data directory's text tables, and settings shared by the queries and the pipeline."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.packing import chunk_documents
from lendscope.llm.quality_classifier import (
    MAX_LABELS,
    classify_documents,
    fit_defect_models,
)
from lendscope.llm.tokenizing import resolve_tokenizer_path

PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_reference_sql(query_name: str) -> str:
    """Load the DuckDB reference SQL used to test a query. It expects views named after the tables."""
    return Path(__file__).with_name(f"{query_name}.sql").read_text("utf-8")


def classify_quality(
    docs: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Classify documents for the two defects annotated in ``labels``: junk and toxic language.

    Documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    defects = {"junk": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    models = fit_defect_models(docs, labels, defects, max_labels)
    return classify_documents(docs, models, host="source", path="lang")


def build_training_chunks(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Split documents into tokenized chunks for packing, each with a checksum of its token ids."""
    chunks = chunk_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")
