"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last preserve the input columns. See each operator's documentation for how it handles
nulls, duplicates, very long texts and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.columns import get_columns_except, exclude_documents
from lendscope.llm.decontamination import drop_contaminated
from lendscope.llm.near_duplicates import drop_near_duplicates
from lendscope.llm.packing import pack_chunks
from lendscope.llm.repeated_passages import remove_repeated_passages
from lendscope.llm.tables import classify_quality, read_table, build_training_chunks
from lendscope.sources.folders import escape_glob
from lendscope.workspace import resolve_output_folder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Drops nothing if there are no labels."""
    classified_df = classify_quality(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, classified_df.filter("NOT kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and near-duplicates (80% shingle similarity), keeping the lowest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages, update ``n_chars`` and drop documents with every word removed.

    Documents with no repeated passages, including null and empty ones, pass through unchanged.
    """
    metadata = F.struct(*get_columns_except(docs, ["text"]).values()).alias("row")
    deduped_df = remove_repeated_passages(docs.select("doc_id", "text", metadata))
    is_unchanged = F.col("n_removed") == 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("text")
        )
    filtered_df = deduped_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Drops nothing if the benchmark is empty."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence."""
    return pack_chunks(build_training_chunks(docs))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, write each output to Parquet, and return the final one."""
    output_root = resolve_output_folder(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{output_root}/{stage_number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(escape_glob(path))
    return docs
