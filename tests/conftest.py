"""Shared fixtures: a local Spark session and table bundles."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from buyerscope.session import RECOMMENDED_CONF, shared_dir, use_checkpoint_dir
from buyerscope.sources.tables import ShopTables, load_tables


@pytest.fixture(scope="session")
def data_dir() -> str:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    builder = SparkSession.builder.master("local[4]").appName("buyerscope-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
    session = builder.config("spark.sql.shuffle.partitions", "4").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not shared_dir(session, required=False):
        use_checkpoint_dir(session, str(tmp_path_factory.mktemp("checkpoints")))
    yield session


@pytest.fixture(scope="session")
def small_tables(spark, data_dir) -> ShopTables:
    return load_tables(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="session")
def odd_tables(spark, data_dir) -> ShopTables:
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables next to the scale folders")
    return load_tables(spark, folder)
