"""Language models, toxicity, decontamination and main text against brute force and held-out rows."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np

from bascule.llm.decontamination import BITS, RADIUS, Benchmark, HammingIndex, find_items, without_items
from bascule.llm.katz import Counts, Unigrams, score_texts
from bascule.llm.kneser_ney import judge_quality, text_quality
from bascule.llm.main_text import Field, extract_main_text, fit_field, labelled_pages, leaf_blocks
from bascule.llm.toxicity import (CLAUSE, INSULT, NEGATION, REPORT, TARGET, THREAT, WORD_CLASSES, Grammar, count_places,
                                  first_places, fit_grammar, score_toxicity)
from llm.documents import SCHEMA, odd_documents, odd_rows, prose

TRAIN = "doc_id is null or doc_id % 4 <> 0"


def backoff_scores(rows: list[tuple]) -> dict[int, tuple]:
    """The model restated with dictionaries."""
    end = b"\n"
    texts = [(r[0], (r[1] or "").encode().lower().split() + [end]) for r in rows]
    train = [t for i, t in texts if i is None or i % 4]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([None, *t], t))
    of = lambda c: tuple(Counter(c.values())[k] for k in range(1, 7))
    single, discount = Unigrams(of(words), words.total(), len(words)), Counts(of(pairs), 0, 0).discounts()
    alone = lambda w: float(single.probability(np.array([words[w]]))[0])
    after = defaultdict(list)
    for (h, w), n in pairs.items():
        after[h].append((w, n))

    def probability(h, w):
        size = words[h] if h is not None else len(train)
        if not size:
            return alone(w)
        left = sum(n * (1 - discount[min(n, 6)]) for _, n in after[h])
        whole, left = size + (left <= 0), left if left > 0 else 1
        n = pairs[h, w]
        return discount[min(n, 6)] * n / whole if n else left / whole / (1 - sum(alone(x) for x, _ in after[h])) * alone(w)

    assert math.isclose(sum(probability(None, w) for w in words) + probability(None, "unseen"), 1)
    return {i: (len(t), sum(words[w] > 0 for w in t), sum(math.log10(probability(h, w)) for h, w in zip([None, *t], t)))
            for i, t in texts}


def test_backoff_scores_equal_the_restated_model(spark):
    found = score_texts(odd_documents(spark).selectExpr("*", f"{TRAIN} AS train")).collect()
    want = backoff_scores(odd_rows())
    assert len(found) == len(odd_rows())
    for r in found:
        tokens, known, score = want[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"]) == (tokens, known) and math.isclose(r["score"], score, rel_tol=1e-9)


def kneser_ney_probability(texts: list[str]):
    """The trigram model of one language restated with dictionaries: a function of two symbols and a third."""
    edge, orders = "<edge>", [Counter(), Counter(), Counter()]
    for text in texts:
        s = [edge, edge, *text, edge]
        orders[2].update(zip(s, s[1:], s[2:]))
    for k in (1, 0):
        orders[k].update(gram[1:] for gram in orders[k + 1])

    def off(order: Counter, n: int) -> float:
        of = [max(1, sum(v == k for v in order.values())) for k in range(1, 5)]
        k = min(n, 3)
        return min(max(k - (k + 1) * of[0] / (of[0] + 2 * of[1]) * of[k] / of[k - 1], 0.1), k - 0.1)

    def probability(*gram: str) -> float:
        if not gram:
            return 1 / (len(orders[0]) + 1)
        order = orders[len(gram) - 1]
        after = [n for g, n in order.items() if g[:-1] == gram[:-1]]
        if not after:
            return probability(*gram[1:])
        share = order[gram] - off(order, order[gram]) if gram in order else 0
        return (share + sum(off(order, n) for n in after) * probability(*gram[1:])) / sum(after)

    known = [g[0] for g in orders[0]]
    for history in ((edge, edge), (edge, "k"), ("?", "a"), ("?", "!")):
        assert math.isclose(sum(probability(*history, c) for c in known) + probability(*history, "unseen"), 1)
    return probability


def test_perplexity_equals_the_restated_model_by_shared_table_and_by_join(spark):
    trusted = [prose(700 + k, 8) for k in range(12)] + ["漢字 한글 😀 é", ""]
    probability = kneser_ney_probability(trusted)
    docs = odd_documents(spark)
    good = spark.createDataFrame([(t, None) for t in trusted], "text string, lang string")
    found = [sorted((r["doc_id"] or 0, r["perplexity"], r["threshold"], r["kept"])
                    for r in judge_quality(docs, good, max_shared=n).collect()) for n in (10**6, 0)]
    assert np.allclose(*found) and len(found[0]) == len(odd_rows())
    texts = {r[0] or 0: r[1] or "" for r in odd_rows()}
    for doc_id, perplexity, _, _ in found[0]:
        if len(texts[doc_id]) < 2000:
            s = ["<edge>", "<edge>", *texts[doc_id], "<edge>"]
            bits = [-math.log2(probability(*gram)) for gram in zip(s, s[1:], s[2:])]
            assert math.isclose(perplexity, 2 ** (sum(bits) / len(bits)), rel_tol=1e-9)


def test_quality_model_rejects_junk_but_not_held_out_prose(spark):
    rows = [(k, prose(1000 + k, 100), "en", None, 0) for k in range(60)]
    rows += [(100 + k, "".join(random.Random(k).choices("#$%&*@!0123456789", k=300)), "en", None, 0) for k in range(9)]
    docs = odd_documents(spark, rows)
    kept = {r["doc_id"] for r in judge_quality(docs, docs.where("doc_id < 40")).where("kept").collect()}
    assert {r[0] for r in rows[40:60]} <= kept and not kept & {r[0] for r in rows[60:]}
    assert judge_quality(odd_documents(spark), odd_documents(spark, [])).where("kept").count() == len(odd_rows())
    assert judge_quality(odd_documents(spark, []), docs).count() == 0


def test_a_rare_language_has_its_own_threshold_among_many_trusted_texts(spark, tmp_path):
    rows = [(k, prose(k, 6), "rare" if k < 20 else "en", None, 0) for k in range(14_000)] + [(20_000, "ka lo", "new", None, 0)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.range(14_000).selectExpr("id AS doc_id", "1 AS quality").write.parquet(str(tmp_path / "labels.parquet"))
    found = {r["lang"]: r["threshold"] for r in text_quality(spark, str(tmp_path)).select("lang", "threshold").distinct().collect()}
    assert found["rare"] != found["new"]


def test_toxic_stems_are_learned_and_held_out_texts_told_apart(spark):
    """The insults are made-up words that only toxic texts have."""
    rng = random.Random(8)

    def text(k: int, toxic: bool) -> str:
        words = prose(2000 + k, 60).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(50), rng.choice(["gribbled", "gribbler", "snorfish"]))
        return " ".join(words)

    rows = [(k, text(k, k % 5 == 0), None, None, 0) for k in range(200)]
    docs = odd_documents(spark, rows + odd_rows()[4:7])
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(150)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["predicted"] for r in score_toxicity(docs.where("doc_id > 20"), fit_grammar(docs, labels)).collect()}
    assert all(found[k] == int(k % 5 == 0) for k in range(150, 200))
    assert score_toxicity(docs, fit_grammar(docs, labels.limit(0))).count() == docs.count()


def test_places_of_stems_equal_counting_with_sets(spark):
    """Made-up texts with copies, in several partitions."""
    rows = [(prose(400 + k % 17, 30) + " é ß" * (k % 3), k % 2) for k in range(60)] + [("", 1), ("12 34", 0)]
    want = defaultdict(lambda: (set(), set()))
    for text, toxic in rows:
        for stem, place in first_places(text).items():
            want[stem][toxic].add(place)
    found = count_places(spark.createDataFrame(rows, "text string, toxic int").repartition(5)).collect()
    assert len(found) == len(want)
    assert {r["stem"]: (r["clean"], r["toxic"]) for r in found} == {s: (len(c), len(t)) for s, (c, t) in want.items()}


def test_clauses_weigh_by_the_order_of_their_words():
    """Made-up clauses; the only known insult is one stem of weight 2."""
    grammar = Grammar({"idio": 2.0})
    weight = lambda text: grammar.weight(text, grammar.starts())
    assert weight("an idiot") == 2 and weight("you idiot") == 3
    assert weight("you are not an idiot") == 1.5 and weight("not today, not here, but you are an idiot") == 3
    assert weight("she wrote: you idiot") == 1.5 == weight("he said that you are an idiot")
    assert weight("idiot, he said") == 2
    assert weight("I will kill you") == 3 == weight("ich werde dich töten")
    assert weight("I will never kill you") == 1.5
    assert weight("I will kill the process before you go") == 0 == weight("you kill time")
    assert weight("You fool. Idiot!") == 2


def test_composed_transducers_equal_running_each_alone():
    rng = random.Random(4)
    names = [*WORD_CLASSES, "insult", None]
    for _ in range(300):
        clause = rng.choices(names, k=rng.randint(0, 12))
        states, state, want, found = [0] * 5, 0, 0.0, 0.0
        for name in clause:
            factors = []
            for k, machine in enumerate((INSULT, THREAT, TARGET, NEGATION, REPORT)):
                states[k], factor = machine[states[k]].get(name, machine[states[k]]["*"])
                factors.append(factor)
            want += (factors[0] + factors[1]) * math.prod(factors[2:])
            state, factor = CLAUSE[state].get(name, CLAUSE[state]["*"])
            found += factor
        assert math.isclose(want, found)


def test_copied_toxic_texts_do_not_make_insults_of_harmless_words(spark):
    """One made-up toxic text in 30 near copies, and others that share only the made-up insult."""
    rows = [(k, f"{prose(1, 40)} gribbled {prose(2, 40)} {k}", None, None, 0) for k in range(30)]
    rows += [(100 + k, f"{prose(50 + k, 30)} gribbled {prose(90 + k, 30)}", None, None, 0) for k in range(8)]
    rows += [(200 + k, prose(300 + k, 60), None, None, 0) for k in range(60)]
    labels = spark.createDataFrame([(r[0], int(r[0] < 200)) for r in rows], "doc_id long, toxic int")
    grammar = fit_grammar(odd_documents(spark, rows), labels)
    assert {s.rstrip("$") for s in grammar.stems} == {"grib", "gribb", "gribbl", "gribble", "gribbled"}


def test_hamming_index_misses_nothing_within_the_radius_and_returns_few_others():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 2**64, (3000, BITS // 64), dtype=np.uint64)
    kinds = np.arange(3000) % 2
    flips = np.zeros((400, BITS), np.uint8)
    for k, row in enumerate(flips):
        row[rng.choice(BITS, RADIUS - 20 + k % 25, replace=False)] = 1
    queries = prints[:400] ^ np.packbits(flips, axis=1).view(np.uint64)
    index = HammingIndex(prints, kinds)
    distance = np.bitwise_count(queries[:, None] ^ prints).sum(axis=2)
    for kind in (0, 1):
        near = (distance <= RADIUS) & (kinds == kind)
        assert set(zip(*map(tuple, index.search(queries, kind)))) == set(zip(*np.nonzero(near)))
        query, item = index.candidates(queries, kind)
        assert np.count_nonzero(~near[query, item]) < 0.01 * np.count_nonzero(~near[:, kinds == kind])


def test_items_equal_a_full_comparison_of_all_windows():
    """Made-up texts with items in which a word in twelve is changed."""
    rng = random.Random(4)
    items = [(k, prose(5000 + k, 15 + 9 * (k % 5))) for k in range(25)] + [(90, "three short words")]
    texts = [None, "", "words", "three short words"]
    for k in range(25):
        words = items[k][1].split()
        for _ in range(k % 4 * len(words) // 36):
            words[rng.randrange(len(words))] = "changed"
        texts.append(f"{prose(k, 40)} {' '.join(words)} {items[k // 2][1]} {prose(k + 60, 20)}")

    def shingles(words: list[str], size: int = 5) -> Counter:
        return Counter(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))

    benchmark = Benchmark.of(items, 5, 0.8)
    for text in texts:
        words, want = (text or "").lower().split(), {}
        for item_id, item in items if words else ():
            own, size = shingles(item.lower().split()), len(item.split())
            for at in range(max(1, len(words) - size + 1)):
                window = shingles(words[at:at + size], min(5, size))
                same = (own & window).total() / (own | window).total()
                if same >= 0.8 and same > want.get(item_id, (0, 0))[1]:
                    want[item_id] = at, same
        assert {i: (at, same) for i, at, _, same in benchmark.search(text)} == want


def test_items_are_found_exact_and_edited_and_clean_texts_left_alone(spark):
    items = [(k, prose(3000 + k, 12 + 5 * k)) for k in range(8)] + [(90, None), (91, ""), (92, "two words")]
    rows, want = [], set()
    for k in range(8):
        words = items[k][1].split()
        rows.append((k, f"{prose(k, 50)} {items[k][1].upper()}\n{prose(k + 50, 50)}", None, None, 0))
        want.add((k, k))
        if len(words) > 40:
            rows.append((50 + k, prose(k, 30) + " " + " ".join(words[:-2]) + " " + prose(k + 70, 30), None, None, 0))
            want.add((50 + k, k))
    rows += [(100 + k, prose(4000 + k, 300), None, None, 0) for k in range(10)]
    docs = odd_documents(spark, rows + odd_rows()[4:7])
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], f["item_id"]) for r in find_items(docs, table).collect() for f in r["found"]}
    assert found == want
    assert without_items(docs, table).count() == docs.count() - len({d for d, _ in want})
    assert find_items(docs, table.limit(0)).count() == docs.count()


PAGE = ('<html><head><title>t</title><style>p{}</style><script>var a="</p>";</script></head><body><nav><a>Home</a></nav>'
        '<div class="cookie notice">We use cookies to make this site better for you.</div><article><h1>A  title</h1>'
        '<p>First &amp; <b>bold</b>\n text that is long enough to be read.<p>Second one, not closed.'
        '</article><div class="comments"><p>Somebody wrote this below the article.</p></div><footer>&copy; x</footer>')


def test_field_keeps_the_article_and_nothing_else(spark):
    model = fit_field(labelled_pages([PAGE.replace("A  title", prose(k, 5)).replace("Second", prose(k, 20)) for k in range(40)]))
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", None), (4, "<p", None)], "page_id long, html string, field string")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(pages, model).collect()}
    text = "A title\nFirst & bold text that is long enough to be read.\nSecond one, not closed."
    assert found[1] == (text, len(text)) and found[2] == found[3] == ("", 0)


def test_decoding_and_marginals_equal_brute_force():
    rng = random.Random(6)
    for n in range(1, 7):
        field = Field({}, [[rng.uniform(-1, 1) for _ in range(2)] for _ in range(2)])
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        worth = {}
        for code in range(2 ** n):
            y = [code >> k & 1 for k in range(n)]
            worth[tuple(y)] = sum(a * b for a, b in zip(scores, y)) + sum(field.steps[a][b] for a, b in zip(y, y[1:]))
        assert tuple(field.decode(scores)) == max(worth, key=worth.get)
        total = sum(map(math.exp, worth.values()))
        for k, p in enumerate(field.marginals(scores)[0]):
            assert math.isclose(p, sum(math.exp(v) for y, v in worth.items() if y[k]) / total)
    assert leaf_blocks(None) == []


def test_pipeline_stages_keep_columns_and_clean_documents(spark, tmp_path):
    from corpus_pipeline import STAGES

    rows = odd_rows() + [(500 + k, prose(5000 + k, 120), "en", "s", 0) for k in range(20)]
    docs = spark.createDataFrame(rows, SCHEMA)
    spark.createDataFrame([(k, k % 2, 0) for k in range(30)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, rows[-1][1][:200])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = {r[0] for r in rows[-20:-1]}
    for k, (_, stage) in enumerate(STAGES):
        out = stage(spark, docs, str(tmp_path)).cache()
        assert clean <= {r["doc_id"] for r in out.select("doc_id").collect()}
        if k < len(STAGES) - 1:
            assert out.dtypes == docs.dtypes
            docs = out
    assert not {r["doc_id"] for r in out.collect()} & {rows[-1][0], 11, 12}


def test_pipeline_stages_keep_columns_named_like_their_own(spark, tmp_path):
    """A text whose second half repeats an earlier one loses that half, but no character of its own."""
    from corpus_pipeline import STAGES

    names = ["score", "predicted", "weight", "kept", "found", "n_removed", "n_bytes"]
    rows = [(1, prose(1, 80)), (2, "漢字 \ufffd " + prose(2, 80) + prose(1, 80)), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", *[f"'{n} of user' AS {n}" for n in names])
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, prose(9, 30))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path)).cache()
        assert out.dtypes == docs.dtypes and out.count() == 3
        assert all(r[n] == f"{n} of user" for r in out.collect() for n in names)
        docs = out
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts == {1: rows[0][1], 2: "漢字 \ufffd " + prose(2, 80), 3: None}
