"""Quarter-end real rates kept current from a stream of rate observations.

A stateful streaming aggregate keyed by ``(series, quarter)`` holds the latest
observation of each quarter (max of ``(obs_date, rate)``), so a late row for an
earlier date never displaces a later one and repeated rows change nothing. No
watermark is set: late rows must still count, and the state is small by
construction (a fixed set of series times their quarters). Each micro-batch
emits only the quarters it changed (update mode) and upserts them into a
versioned result table; the checkpoint makes a restart resume without loss,
and a replayed batch recomputes its own version (the newest commit wins).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from valuelens.functions.periods import quarter_key
from valuelens.sources.store import VersionedStore

RESULT = "quarter_end_rate"
UPDATES = "updates"
KEYS = ["series", "yr_qtr"]


def quarter_end_updates(observations: DataFrame) -> DataFrame:
    """The streaming aggregate: ``series, yr_qtr, obs_date, rate`` per quarter."""
    last = F.max(F.struct("obs_date", "rate"))
    return (observations.groupBy("series", quarter_key("obs_date").alias("yr_qtr"))
                        .agg(last.alias("l"))
                        .select("series", "yr_qtr", "l.obs_date", "l.rate"))


def upsert_batch(store: VersionedStore, batch: DataFrame, epoch_id: int) -> None:
    """Replace the batch's quarters in the result table, as version ``epoch_id + 1``.

    The batch's updates are written first and read back, which cuts the
    micro-batch lineage before the merge; they are committed beside the result,
    so readers find each batch's updated quarters as ``UPDATES``.
    """
    version = epoch_id + 1
    store.new_attempt()
    store.write_files({UPDATES: batch}, version)
    updates = store.spark.read.parquet(store.table_dir(UPDATES, version))
    prev_v = store.latest_version(RESULT, below=version)
    if prev_v is None:
        merged = updates
    else:
        prev = store.read(RESULT, prev_v)
        merged = prev.join(updates.select(*KEYS), KEYS, "left_anti").unionByName(updates)
    store.write_files({RESULT: merged}, version)
    store.commit(version, [RESULT, UPDATES], note=f"epoch {epoch_id}")


def start_rate_stream(observations: DataFrame, store: VersionedStore, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what is there and stops."""
    def batch(df: DataFrame, epoch_id: int) -> None:
        upsert_batch(store, df, epoch_id)
    writer = (quarter_end_updates(observations).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_rates(store: VersionedStore) -> DataFrame:
    """The latest committed quarter-end rates."""
    return store.read(RESULT).select("series", "yr_qtr", "obs_date", "rate")
