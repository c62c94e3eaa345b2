"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import random
import time
from collections import Counter
from pathlib import Path

import numpy as np

from bascule.llm.bwt import common_prefix_blocks
from bascule.llm.components import connected_components
from bascule.llm.near_duplicates import near_duplicate_groups
from bascule.llm.repeated_text import LENGTH, remove_repeats
from llm.documents import SCHEMA, odd_documents, odd_rows, prose


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def groups_by_brute_force(rows: list[tuple], size: int, percent: int) -> dict[int, int]:
    sets = {r[0]: shingles(r[1], size) for r in rows if r[0] is not None}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    return {i: find(i) for i in sets}


def edited(text: str, changes: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force_on_odd_rows_and_edited_copies(spark):
    rows = odd_rows() + [(100 + k, edited(prose(7 + k % 3, 150), k % 7, k), None, None, 0) for k in range(60)]
    for size, percent in ((3, 85), (5, 80)):
        found = near_duplicate_groups(odd_documents(spark, rows), size, percent).collect()
        want = groups_by_brute_force(rows, size, percent)
        assert len(found) == len(rows)
        assert {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None} == want
        assert all(r["kept"] == (r["doc_id"] in (None, r["component_id"])) for r in found)


def test_pairs_far_apart_in_a_crowd_of_similar_texts_are_found(spark):
    base, rows = prose(70, 3000), []
    for k in range(30):
        one = edited(base, 6, 2 * k)
        rows += [(100 + k, one, None, None, 0), (200 + k, edited(one, 3, 2 * k + 1), None, None, 0)]
    want = groups_by_brute_force(rows, 3, 99)
    assert len(set(want.values())) > 20
    found = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA), 3, 99).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == want


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 140)}


def test_interleave_sorts_suffixes_and_finds_common_prefixes():
    strings = np.random.default_rng(1).integers(1, 3, (40, 24), dtype=np.uint8)
    order, block = common_prefix_blocks(strings, 8)
    starts = [(int(b), strings[p % 40, p // 40:p // 40 + 8].tobytes()) for p, b in zip(order, block) if p // 40 <= 16]
    assert [s for _, s in starts] == sorted(s for _, s in starts)
    assert len({b for b, _ in starts}) == len({s for _, s in starts}) == len(set(starts))
    everywhere = Counter(strings[row, k:k + 8].tobytes() for row in range(40) for k in range(17))
    found = Counter(s for _, s in starts)
    assert all(found[s] == n for s, n in everywhere.items() if n > 1)


def test_interleave_of_strings_without_common_prefixes_is_empty():
    order, block = common_prefix_blocks(np.arange(120, dtype=np.uint8).reshape(5, 24), 8)
    assert len(order) == len(block) == 0


def without_repeats(rows: list[tuple]) -> dict[int, tuple]:
    found, first = {}, {}
    for doc_id, text, *_ in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        body = (text or "").encode()
        gone = np.zeros(len(body) + 1, bool)
        for k in range(len(body) - LENGTH + 1):
            if first.setdefault(body[k:k + LENGTH], doc_id) < doc_id:
                gone[k:k + LENGTH] = True
        kept = bytes(c for c, g in zip(body, gone) if not g)
        spans = int((np.diff(np.r_[False, gone].astype(int)) == 1).sum())
        found[doc_id] = (len(body), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return found


def test_removed_passages_equal_brute_force(spark):
    shared, rng = prose(30, 40), random.Random(4)
    rows = odd_rows() + [(200 + k, prose(400 + k, 30) + shared[:rng.randint(40, 200)] + prose(500 + k, 30)
                          + shared[rng.randint(0, 100):], None, None, 0) for k in range(25)]
    rows += [(300, "ab" * 200, None, None, 0), (301, "ab" * 90, None, None, 0), (302, "x" + "ab" * 30, None, None, 0)]
    found = remove_repeats(odd_documents(spark, rows)).collect()
    want = without_repeats(rows)
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is not None:
            assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == want[r["doc_id"]], r["doc_id"]


def shuffle_files(spark) -> set[Path]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f for folder in disk.localDirs() for f in Path(folder.getPath()).rglob("shuffle_*.data")}


def test_removing_passages_leaves_no_shuffle_files_on_disk(spark):
    shared = prose(31, 60)
    docs = spark.createDataFrame([(k, prose(600 + k, 40) + shared, None, None, 0) for k in range(20)], SCHEMA)
    before = shuffle_files(spark)
    cleaned = remove_repeats(docs)
    end = time.monotonic() + 20
    while (left := shuffle_files(spark) - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left
    assert cleaned.where("n_removed > 0").count() == 19


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).count() == 0 and remove_repeats(empty).count() == 0
