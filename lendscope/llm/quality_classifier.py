"""A document quality classifier with an empirical Bayes prior based on the document's site.

A logistic regression model, fitted on a bounded sample of labels, maps a text to a likelihood
ratio. The predicted probabilities are then summed per host and per path over the whole corpus. Host
rates are shrunk towards the corpus rate and path rates towards their host's rate, with shrinkage
estimated from the between-site variance. The result is the prior that the likelihood ratio updates.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lendscope.functions.columns import ColumnLike, all_of, alias_columns
from lendscope.functions.numbers import safe_divide
from lendscope.llm.arrays import split_batches
from lendscope.llm.columns import select_id_and_text, null_to_empty, text_hash
from lendscope.llm.text_features import TextFeatures
from lendscope.llm.url_filter import url_host, url_path
from lendscope.operators.convergence import warn_unconverged
from lendscope.operators.joins import join_size_aware
from lendscope.operators.sizing import materialize_and_measure
from lendscope.workspace import materialize

MAX_LABELS = 20_000

# A cue word occurs in significantly more positive than negative examples, however few positives
# are in its language. A model keeps only the most frequent ones to bound the data sent to a task.
MAX_CUE_WORDS = 10_000

RIDGE_PENALTY = 1.0
MAX_NEWTON_STEPS = 100

# Bounds on the prior concentration (the parent rate's weight, in documents) and on the prior rate.
LEAST_STRENGTH, MOST_STRENGTH = 2.0, 1e6
MIN_RATE = 1e-3


class DefectModel(NamedTuple):
    """A logistic regression model for one defect, with its base log-odds in the training data."""

    cues: np.ndarray
    weights: np.ndarray
    intercept: float
    base_log_odds: float


def parse_site(url: ColumnLike) -> tuple[Column, Column]:
    """Return a URL's host and first path segment, the two levels of the site hierarchy."""
    return url_host(url), F.substring_index(url_path(url), "/", 2)


def fit_defect_models(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Column],
    max_labels: int = MAX_LABELS,
) -> dict[str, DefectModel]:
    """Fit one model per entry of ``defects``, each a nullable boolean expression over ``labels``.

    At most ``max_labels`` labelled ids are sampled by a hash of ``doc_id``, with one text each.
    Texts are deduplicated, conflicting labels resolve to positive, and null labels are ignored.
    A defect with no examples gets a model whose log likelihood ratio is zero for every text.
    """
    label_cols = [f"fault_{i}" for i in range(len(defects))]
    label_aggs = [F.max(col).alias(col) for col in label_cols]
    sample = (
        labels.select(
            "doc_id",
            *alias_columns(dict(zip(label_cols, defects.values(), strict=True))),
        )
        .where(F.isnotnull("doc_id") & F.coalesce(*label_cols).isNotNull())
        .groupBy("doc_id")
        .agg(*label_aggs)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labels)
    )
    labelled = select_id_and_text(docs).join(F.broadcast(sample), "doc_id")
    one_text_per_id = labelled.groupBy("doc_id", *label_cols).agg(
        F.max("text").alias("text")
    )
    examples = materialize(one_text_per_id.groupBy("text").agg(*label_aggs))
    cues = _select_cue_words(examples, label_cols)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = TextFeatures(batch["text"])
            for i, col in enumerate(label_cols):
                columns = {
                    "fault": np.full(len(batch), i),
                    "label": batch[col],
                    "features": list(features.matrix(cues[i])),
                }
                yield pa.record_batch(columns).drop_null()

    featurized = examples.mapInArrow(
        featurize, "fault long, label boolean, features array<double>"
    )
    train_pdf = featurized.toArrow().to_pandas()
    return {
        name: _fit_logistic_regression(cues[i], train_pdf[train_pdf["fault"] == i])
        for i, name in enumerate(defects)
    }


def classify_documents(
    docs: DataFrame,
    models: Mapping[str, DefectModel],
    host: ColumnLike,
    path: ColumnLike,
    threshold: float = 0.5,
) -> DataFrame:
    """Classify each document using its full text and its site's prior.

    Returns, per row, ``doc_id``, ``text_hash``, ``host``, ``path``, ``kept`` and, for each defect,
    ``<defect>_evidence`` (a log likelihood ratio), ``<defect>_prior`` and ``<defect>_probability``.
    A document is kept unless a probability is strictly greater than ``threshold``.

    Site totals are leave-one-out, so the only document on a host gets the corpus rate as its prior.
    A null host, path or text is treated as an empty string. Duplicate rows are counted separately.
    Ids may be null, other columns are ignored, and empty input gives empty output.
    """
    defects = list(models)
    scored = materialize(_log_odds(docs, models, host, path))
    probs = {
        defect: 1 / (1 + F.exp(-F.col(f"{defect}_log_odds"))) for defect in defects
    }
    totals = (F.sum(probs[defect]).alias(f"path_{defect}_sum") for defect in defects)
    paths = materialize(
        scored.groupBy("host", "path").agg(F.count("*").alias("path_n"), *totals)
    )
    hosts = materialize_and_measure(
        _roll_up_totals(paths.groupBy("host"), "host", defects)
    )
    corpus = _roll_up_totals(paths.groupBy(), "corpus", defects).first()
    sites = materialize_and_measure(join_size_aware(paths, hosts, ["host"]))
    corpus_cols = {name: F.lit(value or 0) for name, value in corpus.asDict().items()}
    host_strength = _estimate_prior_concentrations(
        hosts.table.withColumns(corpus_cols), "host", "corpus", defects
    )
    path_strength = _estimate_prior_concentrations(sites.table, "path", "host", defects)

    results = {}
    for defect, model in models.items():
        prior = safe_divide(
            corpus_cols[f"corpus_{defect}_sum"], corpus_cols["corpus_n"]
        )
        for level, strength in (
            ("host", host_strength[defect]),
            ("path", path_strength[defect]),
        ):
            leave_one_out_sum = F.col(f"{level}_{defect}_sum") - probs[defect]
            prior = (leave_one_out_sum + strength * prior) / (
                F.col(f"{level}_n") - 1 + strength
            )
        prior = F.least(F.greatest(prior, F.lit(MIN_RATE)), F.lit(1 - MIN_RATE))
        evidence = F.col(f"{defect}_log_odds") - model.base_log_odds
        results[f"{defect}_evidence"] = evidence
        results[f"{defect}_prior"] = prior
        results[f"{defect}_probability"] = prior / (
            prior + (1 - prior) * F.exp(-evidence)
        )
    is_kept = all_of(
        results[f"{defect}_probability"] <= threshold for defect in defects
    )
    return join_size_aware(scored, sites, ["host", "path"]).select(
        "doc_id",
        is_kept.alias("kept"),
        *alias_columns(results),
        "host",
        "path",
        "text_hash",
    )


def _select_cue_words(
    examples: DataFrame, label_cols: Sequence[str]
) -> list[np.ndarray]:
    """Return the hashes of the words that are predictive of each defect."""

    def extract_word_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = pa.array(
                TextFeatures(batch["text"]).vocabularies, pa.list_(pa.int64())
            )
            yield batch.select(label_cols).append_column("words", words)

    schema = ", ".join([*(f"{col} boolean" for col in label_cols), "words array<long>"])
    count_aggs = [F.count_if(col).alias(f"{col}_with") for col in label_cols]
    count_aggs += [F.count(col).alias(f"{col}_all") for col in label_cols]
    is_cue = {}
    for col in label_cols:
        n_positive = F.col(f"{col}_with")
        n_labelled = F.col(f"{col}_all")
        is_cue[col] = (n_positive > 0) & (
            n_positive - n_labelled / 2 >= F.sqrt(n_labelled)
        )
    words = examples.mapInArrow(extract_word_hashes, schema).withColumn(
        "word", F.explode("words")
    )
    candidates = materialize(
        words.groupBy("word").agg(*count_aggs).where(reduce(or_, is_cue.values()))
    )
    ranked = (
        candidates.where(is_cue[col]).orderBy(F.desc(f"{col}_with"), "word")
        for col in label_cols
    )
    return [
        np.array([row["word"] for row in cues.take(MAX_CUE_WORDS)], np.int64)
        for cues in ranked
    ]


def _fit_logistic_regression(cues: np.ndarray, examples: pd.DataFrame) -> DefectModel:
    """Fit a ridge logistic regression on standardised features using Newton's method."""
    labels = examples["label"].to_numpy(float)
    base_log_odds = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    if not 0 < labels.sum() < len(labels):
        return DefectModel(
            cues, np.zeros(TextFeatures.COUNT), base_log_odds, base_log_odds
        )
    features = np.stack(examples["features"].to_numpy())
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([np.ones(len(labels)), (features - mean) / scale])

    def loss(weights: np.ndarray) -> float:
        log_odds = base_log_odds + design @ weights
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + RIDGE_PENALTY * weights @ weights / 2

    weights = np.zeros(design.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = (1 + np.tanh((base_log_odds + design @ weights) / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + RIDGE_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (probs - labels) + RIDGE_PENALTY * weights
        )
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < 1e-7:
            break
    else:
        warn_unconverged("The quality classifier", MAX_NEWTON_STEPS)
    coefs = weights[1:] / scale
    return DefectModel(
        cues, coefs, float(base_log_odds + weights[0] - coefs @ mean), base_log_odds
    )


def _log_odds(
    docs: DataFrame,
    models: Mapping[str, DefectModel],
    host: ColumnLike,
    path: ColumnLike,
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = TextFeatures(batch["text"])
            scored = batch.drop_columns("text")
            for defect, model in models.items():
                log_odds = features.matrix(model.cues) @ model.weights + model.intercept
                scored = scored.append_column(f"{defect}_log_odds", pa.array(log_odds))
            yield scored

    metadata_cols = {
        "text_hash": text_hash(),
        "host": null_to_empty(host),
        "path": null_to_empty(path),
    }
    score_fields = (f"{defect}_log_odds double" for defect in models)
    schema = ", ".join(
        ["doc_id long, text_hash long, host string, path string", *score_fields]
    )
    return select_id_and_text(docs, *alias_columns(metadata_cols)).mapInArrow(
        score_batches, schema
    )


def _roll_up_totals(
    sites: GroupedData, parent: str, defects: Sequence[str]
) -> DataFrame:
    suffixes = ["n", *(f"{defect}_sum" for defect in defects)]
    return sites.agg(
        *(F.sum(f"path_{name}").alias(f"{parent}_{name}") for name in suffixes)
    )


def _estimate_prior_concentrations(
    sites: DataFrame, level: str, parent: str, defects: Sequence[str]
) -> dict[str, float]:
    """Estimate, per defect, the concentration of a beta prior centred on the parent's rate.

    Uses the method of moments: if rates vary within a parent with intra-class correlation r,
    Pearson's chi-squared statistic is expected to exceed its degrees of freedom by r times the
    ``leverage``. The concentration is 1 / r - 1.
    """
    size = F.col(f"{level}_n")
    share = safe_divide(f"{level}_n", f"{parent}_n")
    moments = {"freedom": F.sum(1 - share), "leverage": F.sum((size - 1) * (1 - share))}
    for defect in defects:
        expected = safe_divide(f"{parent}_{defect}_sum", f"{parent}_n")
        residual = safe_divide(f"{level}_{defect}_sum", size) - expected
        moments[f"{defect}_spread"] = F.sum(
            safe_divide(size * residual * residual, expected * (1 - expected))
        )
    stats = sites.agg(*alias_columns(moments)).fillna(0.0).first()

    def estimate_concentration(excess: float) -> float:
        estimate = stats["leverage"] / excess - 1 if excess > 0 else MOST_STRENGTH
        return min(max(estimate, LEAST_STRENGTH), MOST_STRENGTH)

    return {
        defect: estimate_concentration(stats[f"{defect}_spread"] - stats["freedom"])
        for defect in defects
    }
