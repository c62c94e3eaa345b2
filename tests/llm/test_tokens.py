"""Encoding, token store and packing against the tokenizer itself."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from bascule.llm.encoding import ID_TYPE, WordEncoder, tokenizer_path
from bascule.llm.packing import best_fit, cut_pieces, layout, pack, reduce_by_dominance, sequences
from bascule.llm.token_store import from_planes, read_tokens, to_planes, write_tokens
from bascule.session import run_folder
from llm.documents import odd_documents, odd_rows


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(tokenizer_path(), memory=200)


def plain(encoder, text, *more):
    return np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, *more], ID_TYPE)


def test_encoder_equals_the_tokenizer_on_odd_white_space_and_signs(encoder):
    parts = [" ", " ", "  ", "\n", "\t", "\r", "a", "Bc.", "de,", "é", "'s", "12", "\xa0", "\x85", "　", "<|endoftext|>", "漢", "😀", "!"]
    rng = random.Random(3)
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encoder.encode(text) == plain(encoder, text).tobytes(), repr(text)


def test_planes_round_trip():
    for n in (0, 1, 65_536, 150_001):
        ids = np.random.default_rng(n).integers(0, 2**32, n, dtype=np.uint32)
        assert (from_planes(to_planes(ids)) == ids).all()


def test_store_returns_every_document_in_order(spark, encoder):
    path = run_folder(spark, "tokens") + "/store"
    write_tokens(odd_documents(spark), path, tokenizer_path())
    found = read_tokens(spark, path).orderBy("start").collect()
    start = 0
    for r in found:
        assert r["start"] == start
        start += r["n_tokens"]
    key = lambda i: (i is not None, i or 0)
    assert [r["doc_id"] for r in found] == sorted((r[0] for r in odd_rows()), key=key)
    want = Counter((r[0], tuple(plain(encoder, r[1], 2).tolist())) for r in odd_rows())
    assert Counter((r["doc_id"], tuple(r["ids"])) for r in found) == want
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], ID_TYPE).tobytes()) for r in found)


def test_packed_sequences_hold_every_token_once(spark, encoder):
    pieces = cut_pieces(odd_documents(spark), tokenizer_path(), capacity=256, with_ids=True).cache()
    packed = pack(pieces, capacity=256).cache()
    places = defaultdict(list)
    for r in packed.collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 256
    whole = sum(len(plain(encoder, r[1], 0)) for r in odd_rows())
    assert len(places) <= -(-whole // 256) + 1
    assert sum(len(r["ids"]) for r in sequences(packed).collect()) == 4 * whole
    long = packed.where("doc_id = 19").orderBy("piece").collect()
    assert [r["length"] for r in long[1:]] == [256] * (len(long) - 1)


def test_layout_is_never_worse_than_plain_best_fit_and_loses_nothing():
    rng = random.Random(9)
    for _ in range(60):
        counts = Counter(rng.choices(range(1, 21), k=rng.randint(1, 60)))
        plain_bins = sum(n for n, _ in best_fit(dict(counts), 20))
        left = dict(counts)
        bins = reduce_by_dominance(left, 20) + best_fit(left, 20)
        packed = Counter()
        for n, lengths in bins:
            assert sum(lengths) <= 20
            for s in lengths:
                packed[s] += n
        assert packed == counts and sum(n for n, _ in bins) <= plain_bins
        assert len(layout(counts, 20)) >= len(counts)


def test_empty_tables(spark):
    path = run_folder(spark, "tokens") + "/store"
    write_tokens(odd_documents(spark, []), path, tokenizer_path())
    assert read_tokens(spark, path).count() == 0
    assert pack(cut_pieces(odd_documents(spark, []), tokenizer_path())).count() == 0
