"""Temporary Parquet tables in the shared directory for an operator's intermediate results."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.folders import escape_glob
from lendscope.workspace import get_shared_folder


class Scratch:
    """A context manager for a temporary directory that is deleted on exit.

    Unlike a checkpoint, a scratch table is compressed and supports column pruning. Any result
    needed after the ``with`` block must be checkpointed or written elsewhere before it exits.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = f"{get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        hadoop_conf = self._spark._jsparkSession.sessionState().newHadoopConf()
        path.getFileSystem(hadoop_conf).delete(path, True)

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back."""
        path = f"{self._folder}/{name}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(escape_glob(path))
