"""Toxic documents, found by a weighted grammar of clauses.

Small transducers read a clause word by word.  Two find patterns: an insult,
and a threat with its object.  Three scale what is found: a person aimed at
makes an insult weigh more, a negation just before it and reported speech make
it weigh less.  They are composed into one machine, so the order of the words
counts, and the weight of a clause is what that machine gives.  The insult
words, as stems, and the step from weights to a probability are learned from
labelled documents; the rest of the grammar is the word lists below.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.llm.tables import corpus_table, discard, stored

# Words of English, German, French and Spanish: people as subjects, as objects after a verb and as
# objects on either side of it, then words that deny, report or threaten.
WORD_CLASSES = {
    "subject": "your he she they du ihr er sie tu toi il elle ils tú usted ustedes vosotros él ella ellos",
    "object": "you him her them",
    "pronoun": "dich dir euch ihn te vous ti",
    "negation": "not no never nobody isn aren don doesn nicht kein keine nie ne pas jamais nunca ni",
    "report": "said says wrote called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
    "threat": "kill hurt stab shoot strangle töten umbringen erschießen tuer frapper matar golpear",
}
CLASS_OF = {word: name for name, words in WORD_CLASSES.items() for word in words.split()}

AIMED, DENIED, QUOTED, THREATENED = 1.5, 0.5, 0.5, 3.0

#: A transducer: for each state and class of word, the next state and the factor it gives.  "*" is any
#: other class.  State 0 is the start.
Transducer = dict[int, dict[str, tuple[int, float]]]

INSULT: Transducer = {0: {"insult": (0, 1.0), "*": (0, 0.0)}}
#: State 1: an object that may belong to a later verb.  State 2: a verb that waits for its object.
THREAT: Transducer = {
    0: {"threat": (2, 0.0), "pronoun": (1, 0.0), "*": (0, 0.0)},
    1: {"threat": (0, THREATENED), "*": (1, 0.0)},
    2: {"object": (0, THREATENED), "pronoun": (0, THREATENED), "threat": (2, 0.0), "*": (0, 0.0)},
}
#: State 1: somebody was named.  Who reports is not the one aimed at.
TARGET: Transducer = {
    0: {"subject": (1, 1.0), "object": (1, 1.0), "pronoun": (1, 1.0), "*": (0, 1.0)},
    1: {"insult": (1, AIMED), "report": (0, 1.0), "*": (1, 1.0)},
}
#: A negation reaches three words far.
NEGATION: Transducer = {
    0: {"negation": (3, 1.0), "*": (0, 1.0)},
    **{left: {"negation": (3, DENIED), "*": (left - 1, DENIED)} for left in (1, 2, 3)},
}
#: Speech is reported from the verb to the end of the clause, over colons and commas.
REPORT: Transducer = {0: {"report": (1, 1.0), "*": (0, 1.0)}, 1: {"*": (1, QUOTED)}}


def combined(first: Transducer, second: Transducer, join) -> Transducer:
    """The transducer that runs both at once and joins their factors; only reachable states are built."""
    numbers, machine, waiting = {(0, 0): 0}, {}, [(0, 0)]
    while waiting:
        a, b = state = waiting.pop()
        steps = machine[numbers[state]] = {}
        for name in {*first[a], *second[b]}:
            (next_a, x), (next_b, y) = (t.get(name, t["*"]) for t in (first[a], second[b]))
            if (next_a, next_b) not in numbers:
                numbers[next_a, next_b] = len(numbers)
                waiting.append((next_a, next_b))
            steps[name] = numbers[next_a, next_b], join(x, y)
    return machine


def _clause_machine() -> Transducer:
    machine = combined(INSULT, THREAT, lambda x, y: x + y)
    for scale in (TARGET, NEGATION, REPORT):
        machine = combined(machine, scale, lambda x, y: x * y)
    return machine


CLAUSE = _clause_machine()

STEM_LENGTHS = (4, 5, 6, 7)
_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;\n]+")


@dataclass(frozen=True)
class Grammar:
    """The learned parts: a weight for each stem or whole word, and the calibration line."""

    stems: dict[str, float] = field(default_factory=dict)
    intercept: float = -4.0
    slope: float = 4.0

    def insult(self, word: str) -> float:
        """The weight of the longest known stem of a word; a whole word is listed with a final $."""
        for stem in (word + "$", *(word[:n] for n in reversed(STEM_LENGTHS) if len(word) >= n)):
            if stem in self.stems:
                return self.stems[stem]
        return 0.0

    def clause_weight(self, words: list[str]) -> float:
        """The weight that the composed transducers give to one clause."""
        state, total = 0, 0.0
        for word in words:
            weight, name = 1.0, CLASS_OF.get(word)
            if name is None and (insult := self.insult(word)):
                weight, name = insult, "insult"
            steps = CLAUSE[state]
            state, factor = steps.get(name) or steps["*"]
            total += weight * factor
        return total

    def starts(self) -> frozenset[str]:
        """First letters that a word must have to carry any weight."""
        threats = WORD_CLASSES["threat"].split()
        return frozenset(s[:min(STEM_LENGTHS)].rstrip("$") for s in (*self.stems, *threats))

    def weight(self, text: str, starts: frozenset[str]) -> float:
        """The sum of clause weights of a whole text; clauses without a weighted word are passed over."""
        n = min(STEM_LENGTHS)
        clauses = (_WORD.findall(c) for c in _CLAUSE_END.split(text.lower()))
        return sum(self.clause_weight(c) for c in clauses if any(w[:n] in starts for w in c))

    def probability(self, weights: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * np.log1p(weights), -50, 50)))


#: One place of a stem: its number in a list of stems, whether the text is toxic, and the place.
_PLACE = np.dtype([("stem", "<u4"), ("toxic", "?"), ("place", "<i8")])
#: Groups of stems that are counted apart, and places that a task holds before it sends them on.
STEM_GROUPS, PLACES_HELD = 64, 500_000


def first_places(text: str) -> dict[str, int]:
    """For each stem and whole word of a text, its first place, known by the word and those on either side.

    The text itself is listed as the stem "", at the place of smallest hash.
    """
    import xxhash

    words = ["", *_WORD.findall(text.lower()), ""]
    first: dict[str, int] = {}
    for at in range(1, len(words) - 1):
        first.setdefault(words[at], at)
    found: dict[str, int] = {}
    for word, at in first.items():
        place = xxhash.xxh3_64_intdigest(f"{words[at - 1]} {word} {words[at + 1]}") >> 1
        for stem in (word + "$", *(word[:n] for n in STEM_LENGTHS if len(word) >= n)):
            found.setdefault(stem, place)
    found[""] = min(found.values(), default=0)
    return found


def _scattered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of all stems, packed into one row for each group of stems."""
    held: list[np.ndarray] = []
    numbers: dict[str, int] = {}
    size = 0

    def flush() -> pa.RecordBatch:
        places, stems = np.concatenate(held), np.array(list(numbers), object)
        group = np.array([zlib.crc32(s.encode("utf-8", "surrogatepass")) % STEM_GROUPS for s in stems])
        rows = []
        for g in np.unique(group).tolist():
            inside = group == g
            own = places[inside[places["stem"]]]
            own["stem"] = (np.cumsum(inside) - 1)[own["stem"]]
            rows.append((g, stems[inside].tolist(), own.tobytes()))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int32(), pa.list_(pa.string()), pa.binary()))], ["part", "stems", "places"])

    for batch in batches:
        for toxic, text in zip(batch.column("toxic"), batch.column("text")):
            found = first_places(text.as_py())
            places = np.empty(len(found), _PLACE)
            places["stem"] = [numbers.setdefault(stem, len(numbers)) for stem in found]
            places["toxic"], places["place"] = bool(toxic.as_py()), list(found.values())
            held.append(places)
            size += len(places)
            if size > PLACES_HELD:
                yield flush()
                held, numbers, size = [], {}, 0
    if held:
        yield flush()


def _counted(table: pa.Table) -> pa.Table:
    """In how many different places toxic and other texts have each stem of a group."""
    numbers: dict[str, int] = {}
    parts = []
    for stems, packed in zip(table.column("stems"), table.column("places")):
        places = np.frombuffer(packed.as_py(), _PLACE).copy()
        own = np.array([numbers.setdefault(s, len(numbers)) for s in stems.as_py()], np.uint32)
        places["stem"] = own[places["stem"]]
        parts.append(places)
    places = np.concatenate(parts)
    places = places[np.lexsort((places["place"], places["toxic"], places["stem"]))]
    places = places[np.r_[True, places[1:] != places[:-1]]]
    count = lambda some: pa.array(np.bincount(places["stem"][some], minlength=len(numbers)), pa.int64())
    return pa.table({"stem": pa.array(list(numbers), pa.string()), "toxic": count(places["toxic"]),
                     "clean": count(~places["toxic"])})


def count_places(texts: DataFrame) -> DataFrame:
    """(stem, toxic, clean): in how many different places texts of either label have each stem.

    Places travel as packed arrays, a row for each group of stems, so neither
    the shuffle nor a task holds a row for each of them.
    """
    return (texts.select((F.col("toxic") == 1).alias("toxic"), "text")
            .mapInArrow(_scattered, "part int, stems array<string>, places binary")
            .groupBy("part").applyInArrow(_counted, "stem string, toxic long, clean long"))


def fit_line(weights: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic line over log1p(weight), lightly regularised."""
    x = np.column_stack([np.ones(len(weights)), np.log1p(weights)])
    b = np.array([-2.0, 1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag([1e-3, 0.05])
        step = np.linalg.solve(hessian, x.T @ (labels - p) - np.array([1e-3, 0.05]) * b)
        b = b + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(b[0]), float(b[1])


def fit_grammar(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, min_places: int = 4,
                min_odds: float = 3.0, max_weight: float = 6.0) -> Grammar:
    """Learn stems and calibration from at most ``max_labelled`` labelled documents.

    ``labels`` has doc_id and toxic (0 or 1); rows with a null in either are
    left out.  The sample is the labelled rows with the smallest hashes of
    doc_id, so it does not depend on row order.

    What counts for a stem or word is in how many different places texts have
    it, one place for each text.  Copies and near copies of a text show it in
    the same place, so they count once and a copied document does not make
    insults of its harmless words.  A stem or word is an insult when toxic
    texts have it in ``min_places`` places and its log odds for toxic texts
    reach ``min_odds``; the log odds are its weight.  Without toxic examples
    the grammar has no insults and only threats count.
    """
    sample = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = stored(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                   .select("text", "toxic"), "labelled")
    counts = stored(count_places(texts), "stems")
    whole = counts.where("stem = ''").first()
    n_toxic, n_clean = (whole["toxic"], whole["clean"]) if whole else (0, 0)
    odds = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 1.0) / (n_clean + 1))
    telling = counts.where((F.col("stem") != "") & (F.col("toxic") >= min_places) & (odds >= min_odds))
    stems = {r["stem"]: r["odds"] for r in telling.select("stem", F.least(odds, F.lit(max_weight)).alias("odds")).collect()}
    rough = Grammar(stems)
    if n_toxic and n_clean:
        seen = clause_weights(texts, rough).select("weight", "toxic").toPandas()
        rough = Grammar(stems, *fit_line(seen["weight"].to_numpy(), seen["toxic"].to_numpy(float)))
    discard(texts, counts)
    return rough


def clause_weights(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """Add ``weight``, the sum of clause weights of each text; null texts weigh nothing."""
    starts = grammar.starts()

    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([grammar.weight(t, starts) if t else 0.0 for t in texts], dtype=float)

    return docs.withColumn("weight", weigh("text"))


def score_toxicity(docs: DataFrame, grammar: Grammar, threshold: float = 0.3) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted`` (0 or 1).

    Only the text counts.  Empty and null texts get the score of a text without insults.
    """
    line = F.lit(grammar.intercept) + F.lit(grammar.slope) * F.log1p("weight")
    return (clause_weights(docs, grammar).withColumn("score", 1 / (1 + F.exp(-line))).drop("weight")
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def remainder(doc_id: str, parts: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``parts``; a null id is in fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts, F.lit(0))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; a quarter of the labels is held out from learning."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text")
    labels = corpus_table(spark, folder, "labels").where(remainder("doc_id", 4) != 2)
    return score_toxicity(docs, fit_grammar(docs, labels)).select(
        "doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "score", "predicted")
