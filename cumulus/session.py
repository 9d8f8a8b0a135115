"""Session settings every job relies on, and the shared folder for job output."""

from __future__ import annotations

import hashlib
import io
import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings the semantics depend on: dates are UTC calendar dates and casts are
# exact (a malformed value raises instead of turning into null).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    # Of repeated members of a JSON object the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Batches handed to Python are cut by size, so that long texts don't pile up.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs need, ship the package, return the session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    ship_code(spark)
    return spark


_SHIPPED: set[str] = set()


def ship_code(spark: SparkSession) -> None:
    """Make this package importable by every task's Python worker.

    Functions that run in tasks (Arrow-batched JSON checks, the fetcher) are
    pickled by reference, so executors must be able to import ``cumulus``.
    The package is zipped in memory, written once per content hash to the
    shared checkpoint folder and added to every task's Python path.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = checkpoint_root(spark)
    package = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(package.rglob("*.py")):
            zf.write(f, f.relative_to(package.parent).as_posix())
    data = buf.getvalue()
    target = f"{root}/cumulus/_code/cumulus-{hashlib.sha256(data).hexdigest()[:16]}.zip"
    jvm = sc._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(target)
    fs = jpath.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        out = fs.create(jpath, False)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Job output that must outlive a task (checkpoints, stored tables of the
    self-contained jobs) goes there.  Where it is unset, a session that runs on
    this machine alone gets a new temporary folder; any other is refused, since
    its executors could not read each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="cumulus-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/cumulus/{label}-{uuid.uuid4().hex[:12]}"


# Input bytes per shuffle partition when sizing shuffles from an input, and
# the most partitions that sizing asks for.
BYTES_PER_SHUFFLE_PARTITION = 128 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 65536


def size_shuffles(df) -> None:
    """Raise ``spark.sql.shuffle.partitions`` to suit the input ``df`` reads.

    Adaptive execution merges small shuffle partitions but never splits
    large ones (skewed joins aside), so the starting count has to match the
    data: one partition per 128 MB of input, read from the planner's size
    estimate (file sizes; no job runs).  The setting is only ever raised.
    """
    spark = df.sparkSession
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    wanted = min(MAX_SHUFFLE_PARTITIONS, -(-size // BYTES_PER_SHUFFLE_PARTITION))
    current = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if wanted > current:
        spark.conf.set("spark.sql.shuffle.partitions", str(wanted))
