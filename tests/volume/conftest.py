import re
from itertools import count

import pytest

from tests.helpers import settings


@pytest.fixture(autouse=True)
def plans_of_large_tables(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        yield


@pytest.fixture
def shuffled(spark, tmp_path):
    """Return a function that runs a job and sums its shuffle bytes from a dedicated event log."""
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    run_ids = count()

    def measure_shuffle_bytes(job, *args) -> int:
        log_dir = tmp_path / f"events-{next(run_ids)}"
        log_dir.mkdir()
        conf = spark_context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
            spark_context.hadoopConfiguration(),
        )
        spark_context.listenerBus().waitUntilEmpty(120_000)
        listener.start()
        spark_context.addSparkListener(listener)
        try:
            job(*args)
            spark_context.listenerBus().waitUntilEmpty(120_000)
        finally:
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = (log_dir / "log").read_text()
        return sum(map(int, re.findall(r'"Shuffle Bytes Written":(\d+)', events)))

    return measure_shuffle_bytes
