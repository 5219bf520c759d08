"""Text operators against brute-force versions over small tables made up for the tests."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuelens.llm import (byte_repeats, components, contamination, lines, packing, quality, scoring,
                           sharding, shingle_join, token_files, word_repeats)
from valuelens.llm.repeats import Runs, narrowed

SCHEMA = "doc_id long, text string, source string, block string, length string"


def _words(text):
    return re.findall("[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def rows():
    """Nulls, empty, long and self-repeating texts, copies, near copies and a shared passage."""
    rng = np.random.default_rng(3)
    vocabulary = ["".join(rng.choice(list("abcdeé"), 4)) for _ in range(900)]
    texts = [" ".join(rng.choice(vocabulary, 60)) for _ in range(20)]
    passage = " ".join(rng.choice(vocabulary, 25))
    texts += [texts[0], texts[0], texts[1] + " more", "x " + texts[1], f"{texts[2]}\n{passage}", f"{passage} {texts[3]}",
              None, "", " \n\t", "one", "Two words", "go " * 3000, "go " * 40, "a" * 70_000, "a" * 200]
    return [(i * 3, text, "s", None, None) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def _later(sequences, size):
    seen = set()
    for sequence in sequences:
        own = [tuple(sequence[i:i + size]) for i in range(len(sequence) - size + 1)]
        gone = np.zeros(len(sequence), bool)
        for i, window in enumerate(own):
            if window in seen:
                gone[i:i + size] = True
        seen.update(own)
        yield sequence, gone


@pytest.mark.parametrize("length", [8, 33, 50])
def test_suffixes_are_ordered_by_their_first_bytes(length):
    data = np.frombuffer(b"banana " * 40 + bytes(range(200, 256)) * 2 + b"bandana" * 20, np.uint8)
    starts = np.arange(len(data) - length + 1)[::-1]
    order, new = byte_repeats.suffix_array(data, starts, length)
    ranked = [data[i:i + length].tobytes() for i in starts[order]]
    assert sorted(order) == list(range(len(starts))) and ranked == sorted(ranked)
    assert new.tolist() == [True] + [a != b for a, b in zip(ranked, ranked[1:])]


@pytest.mark.parametrize("block_bytes", [2_000, 4 << 20])
def test_repeated_words_and_bytes_match_brute_force(docs, rows, block_bytes):
    got = {r.doc_id: r for r in word_repeats.drop_repeated_words(docs, 13, block_bytes).collect()}
    for (key, *_), (words, gone) in zip(rows, _later([_words(r[1]) for r in rows], 13), strict=True):
        assert (got[key].n_words, got[key].n_removed) == (len(words), gone.sum())
        assert got[key].kept == " ".join(w for w, x in zip(words, gone) if not x)
    got = {r.doc_id: r for r in byte_repeats.drop_repeated_bytes(docs, 50, block_bytes).collect()}
    for (key, *_), (data, gone) in zip(rows, _later([(r[1] or "").encode() for r in rows], 50), strict=True):
        assert (got[key].n_bytes, got[key].n_removed) == (len(data), gone.sum())
        assert bytes(got[key].kept) == bytes(b for b, x in zip(data, gone) if not x)


def test_near_duplicates_match_brute_force(docs, rows):
    sets = {r[0]: frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := _words((r[1] or "").lower())) else frozenset()
            for r in rows}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(docs).collect()}
    assert got == {k: (len(sets[k]), group[k]) for k in sets}
    assert shingle_join.drop_near_duplicates(docs).columns == docs.columns


def test_a_passage_in_all_texts_makes_no_long_list(spark):
    rng = np.random.default_rng(5)
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [" ".join(f"w{w}" for w in rng.integers(0, 10**6, 60)) + f" {passage}" for _ in range(40)]
    texts += [f"{t} more" for t in texts[:10]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = np.concatenate([np.frombuffer(r.prefix, np.uint64) for r in shingle_join.describe(docs, 5, 80).collect()])
    assert np.unique(found, return_counts=True)[1].max() == 2
    for most in (4, 4096):
        got = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(docs, most=most).collect()}
        assert got == {i: i % 40 for i in range(50)}


@pytest.mark.parametrize("everything", [False, True])
def test_members_of_a_list_in_pieces_still_meet(everything):
    doc, parts = np.arange(50), np.full(50, 7)
    of, piece = shingle_join.dealt(np.full(50, 9, np.uint64), doc, parts, doc == 0, everything)
    met = {(a, b) for p in np.unique(piece) for a in of[piece == p] for b in of[piece == p]}
    assert met >= {(a, b) for a in range(50) for b in (range(50) if everything else [0])}
    assert np.unique(piece, return_counts=True)[1].max() < 40


def test_a_long_chain_is_one_component(spark):
    links = spark.range(40).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    assert {tuple(r) for r in components.connected(links).collect()} == {(i, 0) for i in range(41)}


def test_packing_places_every_piece_without_gaps(spark):
    sizes = [5, 5, 5, 3, 3, 7, 10, 1, 1, 2, 4, None, 0, 11] * 20
    pieces = spark.createDataFrame(list(enumerate(sizes)), "id long, length long").repartition(3)
    packed = packing.pack(pieces, ["id"], 10).collect()
    placed = {}
    for row in packed:
        if row.length and row.length <= 10:
            placed.setdefault(row.sequence_id, []).append((row.offset, row.length))
        else:
            assert row.sequence_id is None
    for found in placed.values():
        at = 0
        for offset, length in sorted(found):
            assert offset == at
            at += length
        assert at <= 10
    assert len(placed) == -(-sum(s for s in sizes if s and s <= 10) // 10)


def test_shards_take_rows_only_into_a_new_one(spark):
    docs = spark.range(3000).withColumnRenamed("id", "doc_id")
    got = sharding.assign_shards(docs, "doc_id", [1, 1, 2], [1, 1, 2, 1]).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in got)
    counts = [sorted(r.slot for r in got if r.shard == s) for s in range(3)]
    assert all(c == list(range(len(c))) for c in counts) and len(counts[2]) > 1.7 * len(counts[0])


def test_token_files_round_trip(spark, docs, rows, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=1)
    known, at = Tokenizer.from_file(path), 0
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids"), with_ids=True).collect()}
    for key, text, *_ in rows:
        ids = known.encode(text or "", add_special_tokens=False).ids + [1]
        assert (got[key].start, got[key].ids) == (at, ids)
        at += len(ids)


def test_benchmark_windows_and_short_items(spark):
    docs = spark.createDataFrame([(1, "x A b, c d e f g h i j k y"), (2, "tiny ITEM here"), (3, None), (4, "a b c d e f g h i")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, "a b c d e f g h i j k"), (8, "tiny item"), (9, None), (10, "...")], "item_id long, text string")
    for most in (32 << 20, 8):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in contamination.find_benchmark(docs, items, most_bytes=most).collect()}
        assert got == {1: (13, 11, ["7"]), 2: (3, 2, ["8"]), 3: (0, 0, []), 4: (9, 0, [])}


def test_repeated_lines_go_from_later_texts(spark):
    docs = spark.createDataFrame([(1, "a\nb\n\nc\nd"), (2, "x\na\nb\nc\ny"), (3, None), (4, "a\nb")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {1: ("a\nb\n\nc\nd", 0), 2: ("x\ny", 3), 3: (None, 0), 4: ("a\nb", 0)}


def test_one_or_two_long_lines_are_a_passage(spark):
    long, half, rest = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("a", 50), ("b", 30), ("c", 20)))
    docs = spark.createDataFrame([(1, f"{long}\nx\n{half}\n{rest}"), (2, long), (3, f"y\n{half}\n\n{rest}\nz"), (4, half)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {1: f"{long}\nx\n{half}\n{rest}", 2: "", 3: "y\nz", 4: half}


def test_quality_counts_and_verdict(docs, rows):
    got = {r.doc_id: r for r in quality.judge(docs).collect()}
    assert got[93].measures.n_repeat_words == 3000 and not got[93].kept and not got[78].kept
    assert all(got[r[0]].measures.n_words == len(_words(r[1])) for r in rows)


def test_short_texts_are_not_judged_by_one_word_or_line(spark):
    plain = [" ".join(f"word{i}" for i in range(n)) for n in (100, 101)]
    texts = [*plain, "the cat sat on a mat\nthe cat sat on a mat\nand then it slept", "the cat\nthe cat\nthe cat\nand then it slept"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    rules = [r for r in quality.RULES if r.measure in ("duplicate_line_ratio", "stop_word_ratio")]
    assert {r.doc_id: r.kept for r in quality.judge(docs, rules).collect()} == {0: True, 1: False, 2: True, 3: False}


def test_stop_words_judge_only_languages_that_have_a_list(spark):
    # Made-up prose: long texts without any word of the lists.
    russian = " ".join(f"{word}{i}" for i in range(60) for word in ("слово", "книга", "город"))
    polish = " ".join(f"{word}{i}" for i in range(60) for word in ("rzeka", "miasto", "człowiek"))
    rows = [(0, russian, "ru"), (1, polish, "pl"), (2, polish, None), (3, polish, "de"), (4, polish + " und die der", "de"),
            (5, polish + " the of and", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id: r.kept for r in quality.judge(docs).collect()} == {0: True, 1: True, 2: True, 3: False, 4: True, 5: False}
    assert quality.judge(docs.drop("lang")).where("kept").count() == len(rows)


def test_scores_are_finite_and_sum_over_all_segmentations(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    got = scoring.score_documents(docs.withColumn("train", F.col("doc_id") != 0), path).collect()
    assert all(np.isfinite(r.score) and r.score < 0 for r in got)
    pieces = {b" a": 0.1, b" ab": 0.2, b"b": 0.3, b"bc": 0.15, b"c": 0.25}
    lattice = scoring.Lattice(list(pieces), np.log(list(pieces.values())))
    found = lattice.score(np.frombuffer(b"abcb", np.uint8), np.array([0, 0]), np.array([3, 1]))
    assert np.allclose(np.exp(found), [0.1 * 0.3 * 0.25 + 0.1 * 0.15 + 0.2 * 0.25, 0.1])


def test_scores_do_not_depend_on_the_blocks(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    train = docs.withColumn("train", F.col("doc_id") % 2 == 0)
    one, many = ({r.doc_id: r.score for r in scoring.score_documents(train, path, size).collect()} for size in (4 << 20, 4_000))
    assert one.keys() == many.keys() and np.allclose([one[k] for k in one], [many[k] for k in one], rtol=1e-9)


def test_empty_tables_give_empty_results(spark, docs):
    none, items = docs.where("false"), docs.where("false").select(F.col("doc_id").alias("item_id"), "text")
    assert word_repeats.drop_repeated_words(none).count() == byte_repeats.drop_repeated_bytes(none).count() == 0
    assert shingle_join.near_duplicates(none).count() == lines.drop_repeated_lines(none).count() == 0
    assert contamination.find_benchmark(docs, items).where("n_hit > 0").count() == 0


def test_line_dedup_keeps_columns_of_any_name(spark):
    passage = "a b\nc d\ne f"
    docs = spark.createDataFrame([(1, passage, "x", "y"), (2, f"{passage}\nown", "z", None), (3, None, None, None)],
                                 "doc_id long, text string, _key string, _lines string")
    got = {r.doc_id: tuple(r)[1:] for r in lines.drop_repeated_lines(docs).collect()}
    assert got == {1: (passage, "x", "y", 0), 2: ("own", "z", None, 3), 3: (None, None, None, 0)}


def test_runs_keep_only_the_windows_that_repeat():
    runs = Runs(*map(np.array, ([10, 20, 30], [13, 22, 34], [7, 8, 9], [0, 0, 1])))
    kept = narrowed(runs, np.array([1, 0, 1, 1, 1, 0, 1, 1, 0], bool))
    assert [c.tolist() for c in (kept.first, kept.end, kept.key, kept.doc)] == [
        [10, 12, 20, 31], [11, 13, 22, 33], [7, 7, 8, 9], [0, 0, 0, 1]]


def test_surroundings_of_a_popular_passage_are_kept(spark):
    """Made-up texts: all share one passage, between words of their own."""
    passage = "this passage stands in every one of these made-up texts, word for word"
    rows = [(i, f"{i * 7919 % 10007} begins it. {passage}. {i * 104729 % 99991} ends it.") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in byte_repeats.drop_repeated_bytes(docs, 50, 2000).collect()}
    for (key, _), (data, gone) in zip(rows, _later([text.encode() for _, text in rows], 50), strict=True):
        assert bytes(got[key].kept) == bytes(b for b, x in zip(data, gone) if not x)
        assert got[key].n_removed >= len(passage) * (key > 0)
