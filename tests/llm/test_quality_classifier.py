"""Tests for the quality classifier's held-out accuracy and per-site priors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.llm.quality_classifier import DefectModel, classify_documents, parse_site
from lendscope.llm.tables import classify_quality, read_table
from lendscope.llm.text_features import CHARACTER_CLASSES, TextFeatures
from tests.llm.texts import DOCS_SCHEMA, EDGE_CASE_TEXTS, random_text, read_stored_rows

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Synthetic model that scores the fraction of exclamation marks, with a decision boundary at 25%.
PUNCTUATION_MODEL = DefectModel(
    np.zeros(0, np.int64),
    16 * np.eye(TextFeatures.COUNT)[CHARACTER_CLASSES.index("!?")],
    -8.0,
    0.0,
)
GOOD, BAD, DOUBTFUL = "aaaa", "!!!!", "aaa!"


def test_predicts_held_out_labels(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 3 > 0")
    predictions = {
        row.doc_id: row for row in classify_quality(docs, train_labels).collect()
    }
    held_out = read_stored_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    held_out = [
        (predictions[doc_id], quality, toxic)
        for doc_id, quality, toxic in held_out
        if doc_id % 3 == 0
    ]
    assert len(predictions) == docs.count()
    assert (
        np.mean(
            [(row.junk_probability < 0.5) == quality for row, quality, _ in held_out]
        )
        > 0.94
    )
    assert (
        np.mean([(row.toxic_probability > 0.5) == toxic for row, _, toxic in held_out])
        > 0.93
    )
    assert (
        np.mean([row.kept for row, quality, toxic in held_out if quality and not toxic])
        > 0.96
    )


def test_learns_toxic_terms_from_low_resource_language(frame):
    # Both toxic terms are synthetic. The second appears in under 2% of the toxic examples.
    suffixes = ["zorp zorp"] * 400 + ["blix blix"] * 7 + ["fine fine"] * 400
    labels = [(n, 1, int(suffix != "fine fine")) for n, suffix in enumerate(suffixes)]
    unlabelled = {-1: "blix blix", -2: "fine fine"}
    suffixes_by_id = dict(enumerate(suffixes)) | unlabelled
    rows = [
        (n, f"{random_text(30, n)} {suffix}", "site", "en")
        for n, suffix in suffixes_by_id.items()
    ]
    predictions = classify_quality(
        frame(rows, DOCS_WITH_SOURCE_SCHEMA), frame(labels, LABELS_SCHEMA)
    ).filter("doc_id < 0")
    assert dict(predictions.select("doc_id", "kept").collect()) == {-1: False, -2: True}


def test_large_sites_use_own_prior_and_small_sites_shrink_toward_corpus_rate(frame):
    texts_by_site = {
        "spam.test/a": [BAD] * 60,
        "news.test/a": [GOOD] * 200,
        "small.test/a": [BAD],
        "lone.test/a": [],
        "mixed.test/ads": [BAD] * 40,
        "mixed.test/blog": [GOOD] * 40,
    }
    pages = [
        (text, f"x://{site}/1")
        for site, texts in texts_by_site.items()
        for text in [*texts, DOUBTFUL]
    ]
    docs = frame(
        [(int(text == DOUBTFUL), text, url) for text, url in pages],
        f"{DOCS_SCHEMA}, url string",
    )
    predictions = classify_documents(
        docs, {"loud": PUNCTUATION_MODEL}, *parse_site("url")
    ).filter("doc_id = 1")
    rows = {row.host + row.path: row for row in predictions.collect()}
    priors = {site: row.loud_prior for site, row in rows.items()}
    assert priors["lone.test/a"] == pytest.approx((101 + 6 / 2) / len(pages), abs=1e-3)
    assert priors["news.test/a"] < 0.01 and priors["spam.test/a"] > 0.99
    assert priors["lone.test/a"] < priors["small.test/a"] < 0.8
    assert rows["mixed.test/blog"].kept and not rows["mixed.test/ads"].kept
    assert all(
        row.loud_probability == pytest.approx(row.loud_prior) for row in rows.values()
    )


def test_similar_sites_use_corpus_rate_as_prior(frame):
    rows = [(n, BAD if n < 23 else GOOD, f"site {n % 10}", "en") for n in range(100)]
    predictions = classify_documents(
        frame(rows, DOCS_WITH_SOURCE_SCHEMA),
        {"loud": PUNCTUATION_MODEL},
        "source",
        "lang",
    )
    assert all(
        row.loud_prior == pytest.approx(0.23, abs=1e-3) for row in predictions.collect()
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0, None), (0, 1, None), (3, 1, 0), (None, 0, 1)]]
)
def test_handles_edge_case_documents_and_labels(frame, labels):
    texts = [*EDGE_CASE_TEXTS, random_text(50_000, 1)]
    rows = [(n, text, None, None) for n, text in enumerate(texts)] + [
        (None, "a", "s", "en")
    ] * 2
    docs = frame(rows, DOCS_WITH_SOURCE_SCHEMA).withColumns(
        {"host": F.lit(1), "kept": F.lit("clash")}
    )
    predictions = classify_quality(docs, frame(labels, LABELS_SCHEMA)).collect()
    assert len(predictions) == len(rows)
    assert all(
        math.isfinite(row.junk_probability + row.toxic_probability)
        for row in predictions
    )
    assert labels or all(row.kept for row in predictions)


def test_handles_empty_input(frame):
    assert (
        classify_quality(
            frame([], DOCS_WITH_SOURCE_SCHEMA), frame([(1, 0, 0)], LABELS_SCHEMA)
        ).collect()
        == []
    )
