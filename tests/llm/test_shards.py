"""Tests that shards stay close to their target size on skewed data."""

import pyarrow as pa
import pytest

from lendscope.llm.shards import ShardedCorpus
from tests.llm.texts import DOCS_SCHEMA, random_text


@pytest.mark.parametrize(
    "common", [(7, random_text(20, "crowd")), (None, random_text(20, "crowd"))]
)
def test_duplicate_rows_do_not_skew_shard_sizes(frame, common):
    rows = [common] * 1_000 + [(n, random_text(20, n)) for n in range(2_000)]
    shards = ShardedCorpus(frame(rows, DOCS_SCHEMA), shard_bytes=30_000)
    counts_df = shards.map(lambda _, docs: pa.table({"rows": [len(docs)]}), "rows long")
    sizes = [row.rows for row in counts_df.collect()]
    assert sum(sizes) == len(rows)
    assert shards.count > 15 and max(sizes) < 1.5 * len(rows) / shards.count
