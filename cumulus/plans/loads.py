"""Idempotent loads into stored tables: insert-if-absent, replace, replace dates.

Each load materialises its candidate rows once as a staged Parquet table in
the cluster's checkpoint folder (``stage``).  The same pass observes the
storage-rule counts and the dates the rows touch, so validation costs no extra
job; only then is anything written, so a failed check or a failed cast writes
nothing.  Reads of stored keys are limited to the dates the batch touches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from cumulus.operators.keys import anti_join, semi_join
from cumulus.operators.quality import KEYS_IN_MESSAGE, ConstraintViolation, duplicate_keys, refuse, rule_exprs, validate
from cumulus.schemas import TableSpec
from cumulus.sources.tables import MAX_PRUNED_DATES, Warehouse, stage


@dataclass
class LoadResult:
    table: str
    read: int = 0
    dropped: dict[str, int] = field(default_factory=dict)
    written: int = 0
    added: DataFrame | None = None
    high_water_mark: object = None
    dates_written: list | None = None


@dataclass
class Materialised:
    """Candidates written once to the checkpoint folder, with what was observed on the way."""

    rows: DataFrame
    count: int
    rule_counts: dict[str, int]
    dates: list | None


def materialise(spec: TableSpec, df: DataFrame, label: str) -> Materialised:
    """Stage ``df`` and observe its row count, rule breaks and dates in the same pass."""
    obs = Observation(label)
    exprs: list[Column] = [F.count(F.lit(1)).alias("_rows"), *rule_exprs(spec)]
    if spec.partition_by:
        # Bounded by the calendar span of the batch, not by its size.
        exprs.append(F.slice(F.collect_set(spec.partition_by), 1, MAX_PRUNED_DATES + 1).alias("_dates"))
    rows = stage(df.observe(obs, *exprs), label)
    # Without metrics nothing is known about the rows, so the stored ones are checked.
    m = observed(obs) or rows.agg(*exprs).first().asDict()
    dates = m.pop("_dates", None)
    if dates is not None and len(dates) > MAX_PRUNED_DATES:
        dates = None
    count = int(m.pop("_rows", 0) or 0)
    return Materialised(rows, count, {k: int(v or 0) for k, v in m.items()}, dates)


def _raise_if_broken(spec: TableSpec, m: Materialised) -> None:
    if any(m.rule_counts.values()):
        duplicates = duplicate_keys(m.rows, spec.key).count()
        refuse(m.rows, spec, m.rule_counts | {"duplicate_key": duplicates})


def _key_fixes_date(spec: TableSpec) -> bool:
    """Whether rows with equal keys always fall into one date partition."""
    if spec.partition_by is None or spec.partition_by in spec.key:
        return True
    return spec.partition_expr is not None and any(f"({c})" in spec.partition_expr for c in spec.key)


def append_new(wh: Warehouse, spec: TableSpec, rows: DataFrame) -> int:
    """Append rows whose keys must all be new; a stored or repeated key refuses the whole batch."""
    return insert_if_absent(wh, spec, rows, refuse_stored=True).written


def observed(obs: Observation) -> dict:
    """The metrics of an observation, or {} when its node never ran.

    Adaptive execution drops a plan branch it has proved empty, metrics node
    included; no rows flowed through it then, so every count is zero.
    """
    try:
        return dict(obs.get)
    except Py4JJavaError:
        return {}


def _count_written(df: DataFrame, label: str, date_col: str | None = None) -> tuple[DataFrame, Observation]:
    obs = Observation(label)
    exprs = [F.count(F.lit(1)).alias("rows")]
    if date_col:
        exprs.append(F.slice(F.collect_set(date_col), 1, MAX_PRUNED_DATES + 1).alias("dates"))
    return df.observe(obs, *exprs), obs


@dataclass
class InsertOutcome:
    written: int
    candidates: int
    added: DataFrame | None = None
    # Dates the written rows fall on (None when unknown or too many).
    dates_written: list | None = None


def insert_if_absent(
    wh: Warehouse,
    spec: TableSpec,
    candidates: DataFrame,
    key_unique: bool = False,
    check_new_only: bool = False,
    keep_new: bool = False,
    refuse_stored: bool = False,
) -> InsertOutcome:
    """Append rows whose key is not stored yet; stored rows never change.

    ``key_unique`` says the candidates already hold one row per key (they come
    from a top-1-per-key step), which spares a grouping.  With
    ``check_new_only`` the rules apply to the rows that would be added rather
    than to all candidates, as when a repeated key among stored days is
    harmless because the anti join drops it anyway.  ``keep_new`` also
    materialises and returns the added rows.  ``refuse_stored`` refuses the
    batch if any of its keys is stored.
    """
    wh.create_if_absent(spec)
    m = materialise(spec, wh.with_partition(spec, candidates), f"{spec.name}_candidates")
    stored = wh.read(spec, dates=m.dates if _key_fixes_date(spec) else None)
    if refuse_stored:
        held = stage(semi_join(m.rows.select(*spec.key), stored, spec.key, spec.null_safe_key).distinct(), f"{spec.name}_stored_keys")
        if n := held.count():
            raise ConstraintViolation(spec.name, {"stored_key": n}, [tuple(r) for r in held.limit(KEYS_IN_MESSAGE).collect()], held)
    new = anti_join(m.rows, stored, spec.key, spec.null_safe_key)
    if check_new_only or keep_new:
        new = stage(new, f"{spec.name}_new")
    if check_new_only:
        validate(new, spec, check_key=True)
    else:
        _raise_if_broken(spec, m)
        if not key_unique:
            validate(m.rows, spec, check_key=True, rows_checked=True)
    part = spec.partition_by
    counted, obs = _count_written(wh.with_partition(spec, new), spec.name, part)
    wh.append(spec, counted, rows=m.count, dates=len(m.dates) if m.dates is not None else None)
    added = new.select(*spec.columns) if keep_new else None
    seen = observed(obs)
    dates = seen.get("dates") if part else None
    if dates is not None and len(dates) > MAX_PRUNED_DATES:
        dates = None
    return InsertOutcome(int(seen.get("rows", 0) or 0), m.count, added, dates)


def replace_all(wh: Warehouse, spec: TableSpec, rows: DataFrame, key_unique: bool = False) -> int:
    """Empty the table and load ``rows``; validated before anything is removed."""
    wh.create_if_absent(spec)
    m = materialise(spec, rows.select(*spec.columns), f"{spec.name}_snapshot")
    _raise_if_broken(spec, m)
    if not key_unique:
        validate(m.rows, spec, check_key=True, rows_checked=True)
    wh.overwrite(spec, m.rows, rows=m.count, dates=len(m.dates) if m.dates is not None else None)
    return m.count


def replace_dates(wh: Warehouse, spec: TableSpec, rows: DataFrame) -> int:
    """Replace the date partitions ``rows`` cover; other dates stay as they are."""
    wh.create_if_absent(spec)
    m = materialise(spec, rows.select(*spec.columns), f"{spec.name}_dates")
    _raise_if_broken(spec, m)
    validate(m.rows, spec, check_key=True, rows_checked=True)
    if m.count:
        wh.replace_partitions(spec, m.rows, m.dates)
    return m.count


def differences(spec: TableSpec, stored: DataFrame, rows: DataFrame, temperature: str, ignored: tuple[str, ...] = ()) -> DataFrame:
    """Keys whose row differs between ``stored`` and ``rows``: the key, change, old_temperature and new_temperature.

    change is 'added', 'removed' or 'changed'.  Nulls are equal to each other, and the
    columns ``ignored`` don't count.
    """
    row = F.struct(*[c for c in spec.columns if c not in ignored])
    both = stored.select(*spec.key, row.alias("old"), F.lit(None).alias("new"))
    both = both.union(rows.select(*spec.key, F.lit(None), row))
    found = both.groupBy(*spec.key).agg(F.max("old").alias("old"), F.max("new").alias("new")).where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return found.select(*spec.key, change.alias("change"), F.col("old")[temperature].alias("old_temperature"), F.col("new")[temperature].alias("new_temperature"))


def update_dates(wh: Warehouse, spec: TableSpec, rows: DataFrame, dates: list, temperature: str) -> DataFrame:
    """Make ``rows`` the table's rows on ``dates``, replacing the dates that differ; returns the ``differences``.

    All dates switch in one step, after validation.  Without a difference nothing is written.
    """
    wh.create_if_absent(spec)
    m = materialise(spec, wh.with_partition(spec, rows), f"{spec.name}_update")
    _raise_if_broken(spec, m)
    validate(m.rows, spec, check_key=True, rows_checked=True)
    found = stage(differences(spec, wh.read(spec, dates=dates), m.rows, temperature), f"{spec.name}_differences")
    date = F.col(spec.partition_by) if spec.partition_by in spec.key else F.expr("to_date(source_observation_ts)")
    changed = [r[0] for r in found.select(date).distinct().collect()]
    if changed:
        wh.replace_partitions(spec, m.rows.where(F.col(spec.partition_by).isin(changed)), changed)
    return found
