"""Joins against small lookup tables, broadcast only behind a size check.

A lookup (precinct list, housing list, code dictionary) is joined to every complaint record.
When it is small, broadcasting it avoids shuffling the complaint table at all. Its size is not
assumed: the lookup is counted first (after being stored once in the session's reliable
checkpoint folder when it is derived from the big table), and only a lookup under the row limit is
broadcast. A larger one falls back to a shuffled join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
# ... unless their values take more bytes than this as text.
BROADCAST_BYTES = 64 << 20


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure reliable checkpoints have a folder and return it.

    The folder named by ``spark.checkpoint.dir`` is used when the session has one (on a cluster it
    must be shared storage). Only a local session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-checkpoints-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for reliable checkpoints")
    return sc.getCheckpointDir()


def stored(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the reliable checkpoint folder, cutting its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder beside the session's checkpoints, deleted with all it holds when the session ends."""
    path = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


def written(df: DataFrame) -> DataFrame:
    """Like ``stored``, but as a Parquet table: smaller, and later reads take only the columns they use."""
    path = f"{work_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def checked_broadcast(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      materialize: bool = False) -> DataFrame:
    """Return ``lookup`` marked for broadcast when it has at most ``max_rows`` rows and
    ``BROADCAST_BYTES`` bytes.

    ``materialize`` stores a derived lookup first so that counting it and joining it do not
    compute it twice.
    """
    if materialize:
        lookup = stored(lookup)
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in lookup.columns), F.lit(0))
    n, n_bytes = lookup.agg(F.count("*"), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(lookup) if n <= max_rows and n_bytes <= BROADCAST_BYTES else lookup

