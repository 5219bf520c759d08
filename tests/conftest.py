import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

from valuelens.session import DEFAULT_CONF

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="valuelens-ckpt-")
    builder = (SparkSession.builder.master("local[*]").appName("valuelens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "8g"))
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", checkpoint)
        s.sparkContext.setCheckpointDir(checkpoint)
    yield s
    s.stop()
