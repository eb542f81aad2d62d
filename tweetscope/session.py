"""Where jobs keep their tables and checkpoints.

Jobs that write tables, checkpoint iterative plans or keep streaming progress
use a folder under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``). Without that setting, a cluster session
falls back on a shared (non-``file:``) warehouse folder and otherwise fails;
only a local-mode session gets a private temporary folder, because a
machine-local folder would not survive the loss of an executor.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_BASES: dict[int, str] = {}


def checkpoint_base(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base and not sc.master.startswith("local"):
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "") or ""
        if "://" in warehouse and not warehouse.startswith("file:"):
            base = warehouse.rstrip("/") + "/_tweetscope_work"
        else:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    if not base:
        key = id(sc)
        if key not in _LOCAL_BASES:
            _LOCAL_BASES[key] = tempfile.mkdtemp(prefix="tweetscope-")
        base = _LOCAL_BASES[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base.rstrip("/") + "/rdd-checkpoints")
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder, unique to this run, for the tables of job ``name``."""
    return f"{checkpoint_base(spark)}/tweetscope/{name}-{uuid.uuid4().hex[:12]}"
