"""Time literals that do not depend on the driver machine's time zone.

``F.lit`` reads a datetime without a zone in the machine's own; here such a
datetime always means UTC.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _utc_text(t: datetime) -> str:
    if t.tzinfo is not None:
        t = t.astimezone(timezone.utc).replace(tzinfo=None)
    return t.isoformat(sep=" ")


def wall_time(t: datetime) -> Column:
    """``t`` as UTC wall time, a timestamp without a zone."""
    return F.lit(_utc_text(t)).cast("timestamp_ntz")


def instant(t: datetime) -> Column:
    """``t`` as a point in time."""
    return F.lit(_utc_text(t) + "+00:00").cast("timestamp")
