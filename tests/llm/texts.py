"""Synthetic test texts and pure Python reference implementations of shared operator helpers."""

import random
import re
import string
from pathlib import Path

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"

# Edge cases: null, empty and whitespace-only text, unusual whitespace, and non-ASCII characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "a\vb\fc\xa0d\u2003e\x1cf\x00g",
    "ÉTÉ été 中文 🙂 ß\n\n",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def random_text(n_words: int, seed: object) -> str:
    """Generate `n_words` random words. Texts from different seeds are very unlikely to overlap."""
    rng = random.Random(str(seed))
    letters = string.ascii_lowercase
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(n_words)
    )


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()
    return [tuple(row[name] for name in columns) for row in rows]


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
