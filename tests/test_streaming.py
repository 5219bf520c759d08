import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from table_helpers import data_dir
from valuelens.operators.rates import quarter_end_rate
from valuelens.plans import jobs
from valuelens.sources.store import VersionedStore
from valuelens.sources.tables import SCHEMAS, Tables, read_table
from valuelens.streaming.ingest import final_outcomes, start_ingest_stream
from valuelens.streaming.rates import current_rates, start_rate_stream, upsert_batch


def _land(df, order_col, folder, parts, first=0):
    """Write ``df`` as ``parts`` time-ordered files named from index ``first``."""
    ranked = df.withColumn("_k", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        (ranked.where(F.col("_k") == i).drop("_k").coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}/batch-{first + i:03d}"))


def test_rate_stream_resumes_after_restart(spark):
    run = tempfile.mkdtemp(prefix="rate-stream-")
    obs = read_table(spark, data_dir("odd"), "rate_obs")
    cut = obs.agg(F.expr("percentile_approx(unix_seconds(loaded_at), 0.6)")).first()[0]
    early = obs.where(F.expr(f"unix_seconds(loaded_at) <= {cut}"))
    late = obs.where(F.expr(f"unix_seconds(loaded_at) > {cut}"))
    _land(early, "loaded_at", f"{run}/landing", 3)
    store = VersionedStore(spark, f"{run}/store")

    def stream():
        src = (spark.readStream.schema(SCHEMAS["rate_obs"]).option("maxFilesPerTrigger", 1)
               .parquet(f"{run}/landing/*"))
        start_rate_stream(src, store, f"{run}/checkpoint").awaitTermination()
    stream()
    mid = current_rates(store)
    assert mid.exceptAll(quarter_end_rate(early)).count() == 0
    _land(late, "loaded_at", f"{run}/landing", 3, first=3)
    stream()
    got = current_rates(store)
    want = quarter_end_rate(obs)
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_rate_batch_replay_is_idempotent(spark):
    store = VersionedStore(spark, tempfile.mkdtemp(prefix="rate-replay-"))
    obs = read_table(spark, data_dir("sf0.01"), "rate_obs")
    updates = quarter_end_rate(obs)
    upsert_batch(store, updates.where(F.col("yr_qtr") < "2000"), 0)
    upsert_batch(store, updates, 1)
    once = sorted(store.read("quarter_end_rate").collect())
    upsert_batch(store, updates, 1)
    assert sorted(store.read("quarter_end_rate").collect()) == once
    assert len(once) == updates.count()


def test_ingest_stream_resumes_and_matches_one_run(spark):
    root = data_dir("sf0.01")
    run = tempfile.mkdtemp(prefix="ingest-stream-")
    arrivals = read_table(spark, root, "file_arrivals")
    cut = arrivals.agg(F.expr("percentile_approx(unix_seconds(arrived_at), 0.5)")).first()[0]
    first = arrivals.where(F.expr(f"unix_seconds(arrived_at) <= {cut}"))
    rest = arrivals.where(F.expr(f"unix_seconds(arrived_at) > {cut}"))
    tables = Tables(spark, root)
    store = VersionedStore(spark, f"{run}/store")
    _land(first, "arrived_at", f"{run}/landing", 2)

    def stream():
        src = (spark.readStream.schema(SCHEMAS["file_arrivals"]).option("maxFilesPerTrigger", 1)
               .parquet(f"{run}/landing/*"))
        start_ingest_stream(src, tables, store, f"{run}/checkpoint").awaitTermination()
    stream()
    # the same arrivals delivered again, plus the rest, after a restart
    _land(first.unionByName(rest), "arrived_at", f"{run}/landing", 2, first=2)
    stream()
    got = final_outcomes(store, tables).toPandas().sort_values("file").reset_index(drop=True)
    want = jobs.ingest_update(spark, root).toPandas().sort_values("file").reset_index(drop=True)
    assert got.equals(want)
