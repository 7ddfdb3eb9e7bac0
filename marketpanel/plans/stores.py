"""Where jobs keep their stored tables.

Stored tables of one landed-data folder live under their own namespace inside
the store root (see :func:`marketpanel.session.store_root`), so two data folders
never merge into one table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from marketpanel.session import store_root
from marketpanel.sources.store import TableStore


def store_for(spark: SparkSession, data_dir: str) -> TableStore:
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{store_root(spark)}/{digest}")
