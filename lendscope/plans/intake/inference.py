"""Schema inference from the values in source files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions import csv_text
from lendscope.functions.columns import prevent_inlining, alias_columns, named_struct
from lendscope.operators.profiling import distinct_counts
from lendscope.operators.sizing import materialize_and_broadcast_if_small

# Type widening order: each type can represent all values of the preceding types.
TYPES_BY_WIDTH = ("int", "bigint", "double", "string")


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Return the non-null count and narrowest compatible type for each column of each file.

    The first line of a file is its header. Repeated headers are ignored, as are lines with
    malformed quoting or a field count that differs from the header's.
    """
    headers = materialize_and_broadcast_if_small(
        lines.filter(F.col("line_no") == 1).select(
            "file_name", csv_text.clean_line("line").alias("header")
        )
    )
    column_names = F.split("header", ",")
    content = F.col("content")
    column_stats = (
        lines.join(headers.withColumn("width", F.size(column_names)), "file_name")
        .withColumn("content", prevent_inlining(csv_text.clean_line("line")))
        .filter((content != "") & (content != F.col("header")))
        .withColumn("fields", prevent_inlining(csv_text.split_fields(content)))
        .filter(F.size("fields") == F.col("width"))
        .select("file_name", F.posexplode("fields").alias("index", "value"))
        .filter(F.col("value") != "")
        .groupBy("file_name", "index")
        .agg(
            F.count("*").alias("values"),
            F.max(_narrowest_type_index(F.col("value"))).alias("widest"),
        )
    )
    inferred_type = F.coalesce(
        F.get(F.lit(list(TYPES_BY_WIDTH)), "widest"), F.lit("string")
    )
    return (
        headers.select(
            "file_name", F.posexplode(column_names).alias("index", "column_name")
        )
        .unionByName(column_stats, allowMissingColumns=True)
        .groupBy("file_name", (F.col("index") + 1).alias("position"))
        .agg(
            F.max("column_name").alias("column_name"),
            F.coalesce(F.max("values"), F.lit(0)).alias("non_null_count"),
            F.max("widest").alias("widest"),
        )
        .withColumn("inferred_type", inferred_type)
        .drop("widest")
    )


def with_inferred_types(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Parse well-formed lines into columns and cast each to its narrowest compatible type."""
    fields = lines.select(
        prevent_inlining(csv_text.clean_line("line")).alias("content")
    ).select(prevent_inlining(csv_text.parse_fields("content")).alias("fields"))
    values = fields.select(F.posexplode("fields").alias("index", "value")).dropna()
    widest_types = (
        values.groupBy("index")
        .agg(F.max(_narrowest_type_index(F.col("value"))))
        .collect()
    )
    types = {index: TYPES_BY_WIDTH[type_index] for index, type_index in widest_types}
    casts = {
        name: F.get("fields", i).cast(types.get(i, "string"))
        for i, name in enumerate(names)
    }
    return fields.select(*alias_columns(casts))


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, row, non-null and distinct counts, and ``total`` if numeric."""
    numeric_cols = [name for name, data_type in df.dtypes if data_type != "string"]
    summaries = (
        named_struct(
            position=F.lit(position),
            column_name=F.lit(name),
            inferred_type=F.lit(data_type),
            row_count=F.count("*"),
            non_null_count=F.count(name),
            total=F.sum(
                (F.col(name) if name in numeric_cols else F.lit(None)).cast("double")
            ),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    column_stats = df.agg(F.array(*summaries).alias("columns")).select(
        F.inline("columns")
    )
    # Adding zero normalizes -0.0 to 0.0, so they count as one distinct value.
    normalized = df.withColumns({name: F.col(name) + 0 for name in numeric_cols})
    profile = column_stats.join(distinct_counts(normalized, df.columns), "column_name")
    return profile.select(
        *column_stats.drop("total").columns, "distinct_count", "total"
    )


def _narrowest_type_index(value: Column) -> Column:
    """Return the index in ``TYPES_BY_WIDTH`` of the narrowest type that can represent a value."""
    # Most text starts with a letter, which is far cheaper to detect by comparison than by regex.
    is_text = (value >= "A") | ~csv_text.full_match(value, csv_text.DECIMAL_PATTERN)
    return (
        F.when(is_text, TYPES_BY_WIDTH.index("string"))
        .when(value.contains("."), TYPES_BY_WIDTH.index("double"))
        .when(F.isnotnull(value.try_cast("int")), TYPES_BY_WIDTH.index("int"))
        .when(F.isnotnull(value.try_cast("bigint")), TYPES_BY_WIDTH.index("bigint"))
        .otherwise(TYPES_BY_WIDTH.index("double"))
    )
