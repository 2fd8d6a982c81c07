"""Helpers for partitioning loans by state, so each state can be read or overwritten separately."""

import hashlib
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.csv_text import full_match
from lendscope.sources.stored import OPEN_FILES, StoredTable
from lendscope.workspace import TASK_ROWS

_REGULAR_CODE = "[A-Z0-9]{1,8}"
_NO_STATE = "no-state"


def state_key() -> Column:
    """Return the partition key for a row's state: the code itself, or a hash if it is non-standard.

    Partitioning by the raw value would merge the empty string with null, merge ``qb`` with ``QB``
    on case-insensitive file systems, and fail on long values.
    """
    state = F.col("state")
    return (
        F.when(state.isNull(), _NO_STATE)
        .when(full_match(state, _REGULAR_CODE), state)
        .otherwise(F.sha2(state, 224))
    )


def limit_task_rows_if_many_states(loans: DataFrame) -> DataFrame:
    """Repartition to limit rows per task if the state count reaches the per-task open file limit.

    A task at that limit has to sort its rows. With fewer states, the loans are returned unshuffled.
    """
    num_states, num_rows = (
        loans.groupBy("state").count().agg(F.count("*"), F.sum("count")).first()
    )
    if num_states < OPEN_FILES:
        return loans
    num_partitions = math.ceil(num_rows / TASK_ROWS)
    return loans.repartitionByRange(num_partitions, "state", F.xxhash64(*loans.columns))


def read_state(table: StoredTable, state: str | None, **partition: str) -> DataFrame:
    """Read a single state's partition from a table partitioned by ``state_key``."""
    if state is None:
        key = _NO_STATE
    elif re.fullmatch(_REGULAR_CODE, state):
        key = state
    else:
        key = hashlib.sha224(state.encode()).hexdigest()
    return table.read(state_key=key, **partition)
