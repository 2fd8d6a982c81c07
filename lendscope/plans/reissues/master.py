"""The master loan table, in which a reissued file overwrites its state's partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.text import replace_values
from lendscope.operators.sizing import repartition_if_small
from lendscope.schemas import LOANS
from lendscope.sources.by_state import limit_task_rows_if_many_states, state_key
from lendscope.sources.stored import StoredTable


def create_master(master: StoredTable, loans: DataFrame) -> None:
    """Create the master table from the initial delivery if it does not exist.

    Rows are partitioned by state and have a null ``released_on``.
    """
    if not master.exists:
        null_release_date = F.lit(None).cast("date").alias("released_on")
        initial_loans = repartition_if_small(loans, "state").select(
            *LOANS.names, null_release_date
        )
        master.replace(
            limit_task_rows_if_many_states(initial_loans),
            {"state_key": state_key()},
            notes={"in_force": {}},
        )


def apply_releases(master: StoredTable, reissues: DataFrame) -> None:
    """Overwrite, in one commit, every state partition for which a newer release exists.

    Only each state's latest file is written. Commit metadata tracks one release date per partition.
    """
    applied_dates = master.notes["in_force"]
    latest_releases = reissues.groupBy(state_key()).agg(
        F.max("released_on").cast("string")
    )
    pending_dates = {
        key: date
        for key, date in latest_releases.collect()
        if applied_dates.get(key, "") < date
    }
    if pending_dates:
        is_latest = replace_values(state_key(), pending_dates) == F.col(
            "released_on"
        ).cast("string")
        master.replace_partitions(
            limit_task_rows_if_many_states(
                reissues.filter(is_latest).select(*LOANS.names, "released_on")
            ),
            {"state_key": state_key()},
            notes={"in_force": applied_dates | pending_dates},
        )
