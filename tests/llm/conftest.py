"""The session of the corpus operator tests."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession

from larder.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", app_name="larder-tests", **{"spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    return session
