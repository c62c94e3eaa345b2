"""Licence scans against plain searches, and notices in changed wordings."""

from __future__ import annotations

import random
import re

import pytest

from bascule.llm.license_notices import NAMES, NOTICES
from bascule.llm.licenses import NoticeIndex, count_words, fit_index, scan, scan_licenses, words_of
from llm.documents import SCHEMA, odd_documents, prose


@pytest.fixture(scope="module")
def index():
    return NoticeIndex({b"the": 900, b"under": 500, b"license": 40, b"mit": 300}, 1000)


def test_words_and_their_count():
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices(["a", "Z", "9", " ", "-", "é", "漢", "\n", "_", "{", "\x00"], k=rng.randint(0, 15)))
        want = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
        assert [w.decode() for w in words_of(text.encode())] == want
        assert count_words(text.encode()) == len(want)


def test_every_notice_is_found_inside_other_text(index):
    for notice in NOTICES:
        text = f"{prose(1, 90)}\n{notice.text}\n{prose(2, 70)}"
        found = scan(text.encode(), index)
        assert notice.label in found[5].split(",") and found[6] > 0.9, notice


def test_notice_with_added_words_is_found_and_its_scattered_words_are_not(index):
    notice = next(n for n in NOTICES if n.label == "isc")
    words = notice.text.split()
    changed = " ".join([*words[:9], "by", "anyone", "anywhere", *words[9:]])
    assert scan(changed.encode(), index)[5] == "isc"
    assert scan("\n".join(prose(k, 40) + " " + w for k, w in enumerate(words)).encode(), index)[5] == ""


def test_named_licences_equal_a_plain_search(index):
    parts = ["MIT", "license", "Apache", "general", "public", "the", "License."]
    rng = random.Random(2)
    for _ in range(1500):
        text = " ".join(rng.choices(parts, k=rng.randint(0, 12)))
        words = re.findall("[a-z]+", text.lower())
        at = [(k, label) for name, label in NAMES.items() for k in range(len(words))
              if words[k:k + len(name.split())] == name.split()]
        want = (len(words), len(at), min((k for k, _ in at), default=None), max((k for k, _ in at), default=None),
                ",".join(sorted({label for _, label in at})))
        assert scan(text.encode(), index)[:5] == want


def test_scan_of_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    found = scan_licenses(docs, fit_index(docs)).collect()
    assert len(found) == docs.count()
    assert all(r["labels"] == "" and r["score"] == 0 and r["first_word"] is None for r in found)
    none = spark.createDataFrame([], SCHEMA)
    assert scan_licenses(none, fit_index(none)).collect() == []
