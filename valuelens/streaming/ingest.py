"""The update run as a restartable stream over arriving workbook files.

Arrival records (one row per delivered file) are read as a file stream; each
micro-batch runs one update over its arrivals against the stored tables of the
previous batch. Batch ``e`` commits its tables as version ``2e + 1`` and its
ledger as ``2e + 2`` and reads only older versions, so a batch replayed after a
restart recomputes the same versions (in fresh folders; the newest commit
wins). The stream checkpoint records which arrival files were consumed, so each
file is processed at most once; files already in the ledger are skipped by the
run itself.

Quarter winners are a maximum, so processing arrivals in batches gives the
same final ledger as one run over all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from valuelens.plans.update import outcomes, run_update
from valuelens.sources.store import VersionedStore
from valuelens.sources.tables import Tables


def start_ingest_stream(arrivals: DataFrame, tables: Tables, store: VersionedStore,
                        checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream of update runs; ``tables`` supplies cells, rates, entities and
    the stored tables the first batch starts from."""
    cells, rates, entities = tables.cells, tables.rates, tables.entities

    def batch(df: DataFrame, epoch_id: int) -> None:
        version = 2 * epoch_id + 1
        store.new_attempt()
        store.write_files({"arrivals": df}, version)
        staged = store.spark.read.parquet(store.table_dir("arrivals", version))
        run_update(store, staged, cells, rates, entities, initial=tables, version=version)
    writer = (arrivals.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(batch))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def final_outcomes(store: VersionedStore, tables: Tables) -> DataFrame:
    """Per-file outcomes of the newest committed ledger (the initial ledger if none)."""
    if store.latest_version("ledger") is None:
        return outcomes(tables.ledger)
    return outcomes(store.read("ledger"))
