"""Storage rules checked before a write: required columns, lengths, unique keys.

Parquet tables enforce no primary key or NOT NULL, so every load validates
its rows first and refuses to write when any rule breaks.  The checks are one
aggregation pass (plus one grouping for keys), never a collect of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cumulus.schemas import TableSpec
from cumulus.sources.tables import stage

# Keys that the message itself lists; the table it names holds all of them.
KEYS_IN_MESSAGE = 20


class ConstraintViolation(Exception):
    """A load would break a storage rule; nothing was written."""

    def __init__(self, table: str, violations: dict[str, int], sample_keys: Sequence = (), keys: DataFrame | None = None):
        self.table = table
        self.violations = violations
        self.sample_keys = list(sample_keys)
        # Every offending key with the rule it breaks, stored in the shared folder.
        self.keys = keys
        broken = ", ".join(f"{rule}: {n}" for rule, n in violations.items() if n)
        named = f"; keys {self.sample_keys}" if self.sample_keys else ""
        if keys is not None:
            named += f"; all keys in {', '.join(sorted({f.rsplit('/', 1)[0] for f in keys.inputFiles()}))}"
        super().__init__(f"load of {table} refused ({broken}){named}")


def rule_exprs(spec: TableSpec) -> list[Column]:
    """Aggregates counting rows that break NOT NULL and length rules."""
    exprs = [F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in spec.required]
    exprs += [
        F.count_if(F.length(F.col(c)) > n).alias(f"too_long_{c}") for c, n in spec.max_length.items()
    ]
    return exprs


def row_rule_counts(df: DataFrame, spec: TableSpec) -> dict[str, int]:
    """Counts of rows breaking NOT NULL and length rules, in one pass."""
    exprs = rule_exprs(spec)
    if not exprs:
        return {}
    row = df.agg(*exprs).first()
    return {k: int(v) for k, v in row.asDict().items()}


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with how many rows hold them."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")


def offending_keys(df: DataFrame, spec: TableSpec, check_key: bool = True) -> DataFrame:
    """Each key that breaks a rule, nulls in it included, with the rule's name."""
    broken = [(f"null_{c}", F.col(c).isNull()) for c in spec.required]
    broken += [(f"too_long_{c}", F.length(c) > n) for c, n in spec.max_length.items()]
    rules = F.filter(F.array(*[F.when(test, rule) for rule, test in broken]), lambda r: r.isNotNull()) if broken else F.array().cast("array<string>")
    found = df.select(*spec.key, F.explode(rules).alias("rule"))
    if check_key:
        found = found.unionByName(duplicate_keys(df, spec.key).select(*spec.key, F.lit("duplicate_key").alias("rule")))
    return found.distinct()


def refuse(df: DataFrame, spec: TableSpec, counts: dict[str, int], check_key: bool = True) -> None:
    """Raise ``ConstraintViolation`` for ``df``, with all its offending keys in a stored table."""
    keys = stage(offending_keys(df, spec, check_key), f"{spec.name}_refused")
    sample = [tuple(r)[:-1] for r in keys.limit(KEYS_IN_MESSAGE).collect()]
    raise ConstraintViolation(spec.name, counts, sample, keys)


def validate(df: DataFrame, spec: TableSpec, check_key: bool = True, rows_checked: bool = False) -> None:
    """Raise ``ConstraintViolation`` if the rows would break a rule of ``spec``.

    ``check_key`` may be turned off when the rows come from a top-1-per-key
    step, which already guarantees one row per key.  ``rows_checked`` says that the
    rules for single rows are known to hold.
    """
    counts = {} if rows_checked else row_rule_counts(df, spec)
    if check_key:
        counts["duplicate_key"] = duplicate_keys(df, spec.key).count()
    if any(counts.values()):
        refuse(df, spec, counts, check_key)
