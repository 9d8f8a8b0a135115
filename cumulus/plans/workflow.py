"""The whole workflow as one repeatable job: poll the API, then bring every table up to date.

Each table remembers how far it has read the table before it, as the storage time of the newest
file it has seen.  A run reads only what was stored since, whichever job
stored it, and a table moves its mark only after its load succeeded.  So a load that was refused, or a run
that stopped half-way, is caught up by the next run, and the other tables go on without it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from cumulus.plans import gold
from cumulus.plans.chain import StepOutcome, attempt, stored_latest_as_silver
from cumulus.plans.loads import LoadResult, insert_if_absent
from cumulus.plans.silver import load_silver
from cumulus.schemas import DAILY, HISTORY, LATEST, RAW, SILVER, TableSpec
from cumulus.sources.tables import MAX_PRUNED_DATES, Warehouse

MARKS = TableSpec(
    name="load_marks",
    schema=T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("read_until", T.LongType(), False),
            T.StructField("committed_at", T.TimestampType(), False),
        ]
    ),
    key=("table_name", "read_until"),
    required=("table_name", "read_until", "committed_at"),
)


def _catch_up(wh: Warehouse, source: TableSpec, target: TableSpec, load: Callable[[int | None], LoadResult], always: bool = False) -> StepOutcome:
    """Run ``load`` on what ``source`` stored since the target's mark, and move the mark if it succeeds.

    Files stored at the very time of the mark are read again, which adds nothing.
    """
    mark = wh.read(MARKS).where(F.col("table_name") == target.name).agg(F.max("read_until")).first()[0]
    newest = wh.newest_file(source, since=mark)
    if newest is None or (newest == mark and not always):
        return StepOutcome(LoadResult(target.name))
    outcome = attempt(target.name, lambda: load(mark))
    if outcome.error is None and newest != mark:
        insert_if_absent(wh, MARKS, wh.spark.createDataFrame([(target.name, newest, datetime.now(timezone.utc))], MARKS.schema), key_unique=True)
    return outcome


def _load_daily(wh: Warehouse, mark: int | None) -> LoadResult:
    """Daily statistics need all observations of the dates that new ones fall on."""
    new = wh.read(SILVER, since=mark).select(gold.observation_date().alias("date")).distinct()
    dates = [r.date for r in new.limit(MAX_PRUNED_DATES + 1).collect()]
    return gold.load_daily(wh, wh.read(SILVER, dates=dates if len(dates) <= MAX_PRUNED_DATES else None))


def _load_latest(wh: Warehouse, mark: int | None, as_of: datetime | None) -> LoadResult:
    new = wh.read(SILVER, since=mark)
    if mark is not None:
        new = new.unionByName(stored_latest_as_silver(wh.read(LATEST)))
    return gold.load_latest(wh, new, as_of)


def run(wh: Warehouse, fetch: Callable[[], object] | None = None, as_of: datetime | None = None) -> dict[str, StepOutcome]:
    """Call ``fetch``, which appends to raw, then load silver, history, daily and latest.

    A fetch that fails ends the run.  A load that is refused leaves its table as it was, and its error is in the
    outcome.  The latest snapshot is taken anew each time, since ages grow.
    """
    for spec in (RAW, SILVER, HISTORY, DAILY, LATEST, MARKS):
        wh.create_if_absent(spec)
    if fetch is not None:
        fetch()
    return {
        "silver": _catch_up(wh, RAW, SILVER, lambda mark: load_silver(wh, wh.read(RAW, since=mark))),
        "history": _catch_up(wh, SILVER, HISTORY, lambda mark: gold.load_history(wh, wh.read(SILVER, since=mark))),
        "daily": _catch_up(wh, SILVER, DAILY, lambda mark: _load_daily(wh, mark)),
        "latest": _catch_up(wh, SILVER, LATEST, lambda mark: _load_latest(wh, mark, as_of), always=True),
    }
