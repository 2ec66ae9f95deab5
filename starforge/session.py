"""Session settings and the shared folder used for stored tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for: adaptive execution (runtime broadcast of
# small join sides, skew-join splitting, partition coalescing) and UTC clocks.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "starforge",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Session settings the jobs' results depend on: clock values are UTC, and a JSON
# document that repeats a key is still a document (the last value wins).
RESULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# Streams remember every order-line key they have seen: on disk, not in executor memory.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

# Python steps get rows in batches of at most so many bytes: documents differ in length, and 10,000 long ones,
# the most rows of a batch, would fill the memory of a Python worker.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(16 << 20))


def prepare_session(spark: SparkSession) -> None:
    """Apply the settings that the jobs' results and their memory depend on."""
    for key, value in {**RESULT_CONF, STATE_STORE: RECOMMENDED_CONF[STATE_STORE], BATCH_BYTES[0]: BATCH_BYTES[1]}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables and streaming checkpoints live under it, so they survive the
    loss of any executor. When the setting is absent on a local-mode session
    (tests, a laptop) a fresh temporary folder is created and registered; on a
    cluster the setting is required, because a machine-local folder would not
    be visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="starforge-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder for one run of one job under the shared folder."""
    return f"{shared_dir(spark)}/starforge/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared folder (a reliable checkpoint).

    Used where a job reads an intermediate more than once (a scalar plus the
    result, or the iterations of a model fit), so the feed is not re-read and
    re-shuffled per pass; the checkpoint also survives the loss of an executor.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
