"""What the file and input checks leave in the store beside their result."""

from collections import Counter

from table_helpers import data_dir
from valuelens.plans import jobs
from valuelens.session import new_run_dir
from valuelens.sources.store import VersionedStore
from valuelens.sources.tables import Tables


def test_new_files_join_the_seen_list(spark):
    root, store = data_dir("odd"), VersionedStore(spark, new_run_dir(spark, "test-seen"))
    new = {r.file for r in jobs.new_files(spark, root, store).collect()}
    old = {r.file for r in Tables(spark, root).ledger.select("file").collect()}
    seen = [r.file for r in store.read("seen_files").collect()]
    assert new and not new & old
    assert sorted(seen) == sorted(new | old)


def test_rejected_sources_are_counted(spark):
    store = VersionedStore(spark, new_run_dir(spark, "test-checks"))
    rejects = jobs.validate_inputs(spark, data_dir("odd"), store).collect()
    counts = {(r.kind, r.reason): r.sources for r in store.read("reject_counts").collect()}
    assert rejects and counts == Counter((r.kind, r.reason) for r in rejects)
