"""Session settings and shared locations.

Jobs never read the wall clock and never pick machine-local folders: stored
tables live under the folder named by ``spark.marketpanel.store`` or, when that
is unset, under the cluster's ``spark.checkpoint.dir`` or its warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job relies on: ANSI arithmetic, AQE with skew handling, and a
# session time zone fixed so that dates never shift between machines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "marketpanel", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``.

    On a cluster, leave ``spark.sql.shuffle.partitions`` high (a few per executor
    core at the largest shuffle, e.g. 8000 for 1,000 executors) and let AQE
    coalesce small partitions; keep ``spark.sql.files.maxPartitionBytes`` near the
    Parquet row-group size (128 MB) so scans split evenly; and point
    ``spark.checkpoint.dir`` (or ``spark.marketpanel.store``) at shared storage.
    Locally, as in the tests, shuffle partitions equal to the cores is enough.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.

    ``spark.checkpoint.dir`` names the shared folder itself; the context's own
    checkpoint directory is a per-application subfolder of it, used only when
    the setting is absent.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    return spark.sparkContext.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors see: the checkpoint folder, else the warehouse."""
    return (checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new shared folder for one run's intermediate tables."""
    return f"{shared_folder(spark)}/marketpanel-{purpose}-{uuid.uuid4().hex}"


def keep_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table at ``path`` and read it back.

    This cuts the lineage: a lost executor repeats only work that follows, and later
    joins plan from the written size.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# Layout version of the stored tables; a new layout gets a fresh namespace.
STORE_FORMAT = "v4"


def store_root(spark: SparkSession) -> str:
    """Root folder of the stored tables (company_info, daily_price, reports...)."""
    explicit = spark.conf.get("spark.marketpanel.store", None)
    if explicit:
        return explicit.rstrip("/")
    return f"{shared_folder(spark)}/marketpanel-store-{STORE_FORMAT}"
