"""Text measures and line rules against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from bascule.llm.line_frequency import judge_lines
from llm.documents import SCHEMA, odd_documents, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    seen, covered = Counter(zip(words, words[1:], words[2:])), set()
    for k in range(len(words) - 2):
        if seen[tuple(words[k:k + 3])] > 1:
            covered |= {k, k + 1, k + 2}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_measures_equal_brute_force_on_odd_rows(spark):
    docs = odd_documents(spark)
    found = judge_lines(docs).collect()
    assert len(found) == docs.count()
    for r in found:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == measures(r["text"])
        assert not (r["base_failed"] and r["kept"])


def test_lines_that_a_host_repeats_deplete_documents_and_copies_do_not_count(spark):
    menu = prose(50, 60)
    rows = [(k, menu + "\n" + prose(100 + k, 20), "en", "site", 0) for k in range(12)]
    rows += [(100 + k, prose(200 + k, 80), "en", "site", 0) for k in range(12)]
    rows += [(200 + k, prose(300, 80) + "\nlast line", "en", "site", 0) for k in range(30)]
    kept = {r["doc_id"] for r in judge_lines(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert kept == {r[0] for r in rows[12:]}


def test_repeated_lines_are_removed_however_many_texts_the_host_has(spark):
    rows = [(k, ("Read  more\n" if k < 12 else "") + prose(600 + k, 60), "en", "site", 0) for k in range(300)]
    found = {r["doc_id"]: r for r in judge_lines(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all((found[k]["removed_share"] > 0) == (k < 12) for k in found)
    assert all(r["clean_text"] == prose(600 + k, 60) for k, r in found.items())


def test_empty_table(spark):
    assert judge_lines(odd_documents(spark, [])).count() == 0


def test_line_verdict_equals_brute_force_with_and_without_broadcast(spark):
    rng = random.Random(8)
    lines = [f"{prose(700 + k, rng.randint(1, 12))}" for k in range(40)]
    rows = [(k, "\n".join(rng.choices(lines, k=rng.randint(0, 9)) + [prose(800 + k, rng.randint(0, 60))]),
             "en", rng.choice(["a", "a", "b", None]), 0) for k in range(160)]
    rows += [(500 + k, *rows[k % 3][1:]) for k in range(20)] + odd_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    texts = defaultdict(set)
    for _, text, _, host, _ in rows:
        for line in (text or "").split("\n"):
            texts[host or "", " ".join(line.lower().split())].add(text)
    for limit in (10_000, 0):
        found = judge_lines(docs, max_broadcast=limit).collect()
        assert len(found) == len(rows)
        for r in found:
            every = [(line, " ".join(line.lower().split())) for line in (r["text"] or "").split("\n")]
            over = [bool(n) and len(texts[r["source"] or "", n]) >= 10 for _, n in every]
            words = [len(n.split()) for _, n in every]
            share = sum(w for w, o in zip(words, over) if o) / max(1, sum(words))
            assert r["removed_share"] == pytest.approx(share)
            assert r["clean_text"] == (r["text"] if not any(over) else "\n".join(line for (line, _), o in zip(every, over) if not o))
            depleted = share > 0.5 or sum(words) * (1 - share) < 50 - 1e-6
            assert r["kept"] == (not r["base_failed"] and not depleted)
