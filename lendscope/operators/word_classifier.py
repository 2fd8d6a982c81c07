"""Bag-of-words Naive Bayes classification of short texts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import named_struct
from lendscope.functions.numbers import null_to_zero
from lendscope.functions.text import words
from lendscope.operators.joins import join_size_aware
from lendscope.operators.sizing import materialize_and_measure
from lendscope.workspace import materialize

# Smoothing pseudocount: each word gets this many extra occurrences following the overall label
# distribution, which prevents rare words from dominating a prediction.
PRIOR_OCCURRENCES = 20

# Sentinel token appended to every text, so that one pass counts both words and examples.
_ANY_TEXT = ""


def classify_by_words(
    df: DataFrame, train_df: DataFrame, text_col: str, label_col: str
) -> DataFrame:
    """Train a classifier on ``train_df`` and add the predicted label to ``df`` as ``prediction``.

    Texts with no known words get the most frequent label; without training data, predictions are
    null. Labels must be low-cardinality, such as names in a lookup. The vocabulary can be any size.
    """
    word = F.explode(F.array_append(words(text_col), _ANY_TEXT)).alias("word")
    word_counts = materialize(
        train_df.select(label_col, word).groupBy("word", label_col).count()
    )
    label_counts = sorted(
        word_counts.filter(F.col("word") == _ANY_TEXT)
        .select(label_col, "count")
        .collect()
    )
    if not label_counts:
        return df.withColumn(
            "prediction", F.lit(None).cast(train_df.schema[label_col].dataType)
        )

    num_examples = sum(count for _, count in label_counts)
    word_weights, scores = [], []
    for index, (label, count) in enumerate(label_counts):
        prior = count / num_examples
        weight_col = f"for_{index}"
        occurrences = null_to_zero(
            F.sum(F.when(F.col(label_col) == label, F.col("count")))
        )
        word_weights.append(
            F.log1p(occurrences / (PRIOR_OCCURRENCES * prior)).alias(weight_col)
        )
        scores.append(
            named_struct(
                score=null_to_zero(F.sum(weight_col)) + math.log(prior),
                label=F.lit(label),
            )
        )
    vocabulary = materialize_and_measure(word_counts.groupBy("word").agg(*word_weights))
    tokens = (
        df.select(text_col)
        .distinct()
        .withColumn("word", F.explode_outer(words(text_col)))
    )
    predictions = (
        join_size_aware(tokens, vocabulary, ["word"], "left")
        .groupBy(text_col)
        .agg(F.array_max(F.array(*scores))["label"].alias("prediction"))
    )
    return join_size_aware(df, materialize_and_measure(predictions), [text_col], "left")
