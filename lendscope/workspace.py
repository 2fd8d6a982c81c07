"""Manage the shared folder used for checkpoints and as the default output location."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum rows per group that an operator assigns to a single task. Larger groups are split.
TASK_ROWS = 500_000

CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Where that is unset, it is a folder inside the session's warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    if warehouse.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    return f"{warehouse.rstrip('/')}/lendscope-work"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path inside the shared folder."""
    return output_dir or f"{get_shared_folder(spark)}/lendscope-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so the result survives executor loss."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


@contextmanager
def with_settings(df: DataFrame, settings: Mapping[str, str]) -> Iterator[DataFrame]:
    """Yield ``df`` in an isolated copy of its session, so ``settings`` do not affect other jobs."""
    spark = df.sparkSession
    session = spark.newSession()
    defaults = session.conf.getAll
    for name, value in {**spark.conf.getAll, **settings}.items():
        if defaults.get(name) != value:
            # Spark rejects changes to application-wide configs, which both sessions already share.
            with suppress(AnalysisException):
                session.conf.set(name, value)
    view = f"lendscope_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        yield session.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one small Spark action per item concurrently and return the results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
