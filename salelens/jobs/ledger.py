"""Track processed responses so that reruns and runs with overlapping input process each response exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salelens.operators.frames import broadcast_if_small, collect_aggregates
from salelens.sources.scratch import materialize
from salelens.sources.table import WriteDistribution, Table

_LEDGER_SCHEMA = {"response_id": "BIGINT", "run_date": "DATE"}


def process_new_responses(
    responses: DataFrame, ledger_path: str, handler: Callable[[DataFrame, int], object]
) -> None:
    """Call `handler(batch, load)` for the responses that are not part of a completed load.

    A load's response IDs are recorded before it is processed. If the job is interrupted, the rerun passes the same
    responses with the same load ID, so tables that already contain that load skip it and the others write it.
    """
    ledger = Table(
        responses.sparkSession,
        ledger_path,
        _LEDGER_SCHEMA,
        placement=WriteDistribution.GATHERED,
    )

    def process_and_commit(batch: DataFrame, load: int) -> None:
        handler(batch, load)
        ledger.folder.touch(f"_finished-{load}")

    input_ids = responses.select(*ledger.schema)
    previous_loads = ledger.loads()
    if not previous_loads:
        process_and_commit(responses, ledger.append(input_ids))
        return

    if not ledger.folder.has(f"_finished-{previous_loads[-1]}"):
        pending_ids = ledger.read_load(previous_loads[-1])
        if not pending_ids.join(input_ids, "response_id", "left_anti").isEmpty():
            raise RuntimeError(
                "An earlier run stopped midway. Rerun it with its own input before any other."
            )
        process_and_commit(
            _filter_by_response_ids(responses, pending_ids), previous_loads[-1]
        )

    # Filter on the input's date range so that a daily run reads only the ledger files for its own dates.
    processed_ids = ledger.read().filter(
        F.col("run_date").between(
            *collect_aggregates(input_ids, "min(run_date)", "max(run_date)")
        )
    )
    new_ids = materialize(input_ids.join(processed_ids, "response_id", "left_anti"))
    if not new_ids.isEmpty():
        process_and_commit(
            _filter_by_response_ids(responses, new_ids), ledger.append(new_ids)
        )


def _filter_by_response_ids(responses: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter responses by ID. Avoids shuffling bodies if the IDs cover all responses or are few enough to broadcast."""
    if ids.count() == responses.count():
        return responses
    return responses.join(
        broadcast_if_small(ids.select("response_id")), "response_id", "left_semi"
    )
