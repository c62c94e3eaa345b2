"""Text quality as perplexity under a character model of trusted text.

The model is an interpolated modified Kneser-Ney trigram over characters, one
for each language, with any character of Unicode as a symbol.  Counts,
discounts and shares are tables spread by language and characters.  The
distinct trigrams of all documents are joined with them once, and each text
then adds up what its trigrams got.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.llm.tables import broadcast_if_few, corpus_table, discard, stored

#: The symbol of text edges, one past the last code point.  Three symbols of 21 bits make one long.
EDGE = 0x110000
BITS = 21
#: Trigrams whose probabilities every executor may hold; beyond that texts and trigrams meet in a join.
MAX_SHARED_TRIGRAMS = 2_000_000
#: A trigram that very many texts have is spread over this many tasks of that join.
SALTS = 16


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct trigrams of a text and their counts: one for each character and one for the end."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    s = np.concatenate([[EDGE, EDGE], points, [EDGE]]).astype(np.int64)
    return np.unique((s[:-2] << 2 * BITS) | (s[1:-1] << BITS) | s[2:], return_counts=True)


def count_trigrams(texts: DataFrame) -> DataFrame:
    """lang, code and n for each trigram of (lang, text), counted by batch before the shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, group in batch.to_pandas().groupby("lang"):
                codes, counts = (np.concatenate(part) for part in zip(*map(trigrams, group["text"])))
                distinct, at = np.unique(codes, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(distinct), pa.string()), pa.array(distinct),
                     pa.array(np.bincount(at, counts).astype(np.int64))], ["lang", "code", "n"])

    return (texts.select("lang", "text").mapInArrow(count, "lang string, code long, n long")
            .groupBy("lang", "code").agg(F.sum("n").alias("n")))


def _discounted(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The discounted share of each last symbol after its history, and the weight left for the order below.

    ``counts`` has lang, code, history and n.  What is taken off a count of 1,
    2, and 3 or more follows from how many counts of the language are 1 to 4.
    """
    seen = counts.groupBy("lang").agg(*[
        F.greatest(F.count_if(F.col("n") == k), F.lit(1)).alias(f"n{k}") for k in range(1, 5)])
    y = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    off = [F.least(F.greatest(k - (k + 1) * y * F.col(f"n{k + 1}") / F.col(f"n{k}"), F.lit(0.1)), F.lit(k - 0.1))
           for k in (1, 2, 3)]
    less = counts.join(seen.select("lang", F.array(*off).alias("off")), "lang").withColumn(
        "off", F.get("off", (F.least("n", F.lit(3)) - 1).cast("int")))
    left = less.groupBy("lang", "history").agg(F.sum("n").alias("total"), (F.sum("off") / F.sum("n")).alias("weight"))
    shares = less.join(left, ["lang", "history"]).select(
        "lang", "code", ((F.col("n") - F.col("off")) / F.col("total")).alias("share"))
    return shares, left.select("lang", "history", "weight")


def _last(code: Column, symbols: int) -> Column:
    return code.bitwiseAND(F.lit((1 << symbols * BITS) - 1))


def _first(code: Column, symbols: int = 1) -> Column:
    """A code without its last symbols."""
    return F.shiftright(code, symbols * BITS)


def trigram_bits(counts: DataFrame, asked: DataFrame) -> DataFrame:
    """Add ``bits``, minus log2 of the probability of its last symbol, to each (lang, code) of ``asked``.

    ``counts`` are the trigram counts of the trusted texts.  The lower orders
    count in how many different places a pair or a symbol was seen, not how
    often.  The lowest is filled up with equal shares for the known symbols
    and one for all others, so the probabilities after any two symbols sum to
    one.  ``asked`` must only have languages of ``counts``.
    """
    code = F.col("code")
    below = lambda table, symbols: table.groupBy("lang", _last(code, symbols).alias("code")).agg(F.count("*").alias("n"))
    pairs = below(counts, 2)
    orders = [below(pairs, 1).withColumn("history", F.lit(0)), pairs.withColumn("history", _first(code)),
              counts.withColumn("history", _first(code))]
    found = asked.select("lang", "code").join(
        orders[0].groupBy("lang").agg((1 / (F.count("*") + 1)).alias("p")), "lang")
    for symbols, order in enumerate(orders, 1):
        shares, left = _discounted(order)
        found = (found.withColumns({"part": _last(code, symbols), "history": _first(_last(code, symbols))})
                 .join(shares.withColumnRenamed("code", "part"), ["lang", "part"], "left")
                 .join(left, ["lang", "history"], "left")
                 .select("lang", "code", (F.coalesce("share", F.lit(0.0)) + F.coalesce("weight", F.lit(1.0)) * F.col("p"))
                         .alias("p")))
    return found.select("lang", "code", (-F.log2("p")).alias("bits"))


def _bits_by_shared_table(docs: DataFrame, table: DataFrame) -> DataFrame:
    """Mean bits of each text from a table of trigrams that every executor holds."""
    rows = table.toArrow().sort_by([("lang", "ascending"), ("code", "ascending")])
    langs, codes, bits = rows["lang"].to_numpy(), rows["code"].to_numpy(), rows["bits"].to_numpy()
    names, starts = np.unique(langs.astype(str), return_index=True)
    ends = [*starts[1:].tolist(), len(langs)]
    shared = docs.sparkSession.sparkContext.broadcast(
        {str(name): (codes[a:b], bits[a:b]) for name, a, b in zip(names, starts.tolist(), ends)})

    @F.pandas_udf("double")
    def mean_bits(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, models in batches:
            found = []
            for text, model in zip(texts, models):
                known, worth = shared.value[model]
                distinct, n = trigrams(text)
                found.append(float(worth[np.searchsorted(known, distinct)] @ n) / n.sum())
            yield pd.Series(found, dtype=float)

    return docs.withColumn("_bits", mean_bits("text", "_model"))


def _bits_by_join(docs: DataFrame, table: DataFrame) -> DataFrame:
    """The same from a table of any size: the trigrams of each distinct text are joined with it."""
    @F.pandas_udf("array<struct<code: long, n: long>>")
    def grams(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"code": c, "n": n} for c, n in zip(*(a.tolist() for a in trigrams(t)))] for t in texts],
                         dtype=object)

    keyed = docs.withColumn("_key", F.sha2(F.coalesce("text", F.lit("")), 256))
    parts = (keyed.select("_key", "_model", "text").dropDuplicates(["_key", "_model"])
             .select("_key", F.col("_model").alias("lang"), F.explode(grams("text")).alias("g"),
                     F.pmod(F.hash("_key"), F.lit(SALTS)).alias("salt"))
             .select("_key", "lang", "salt", "g.*"))
    salted = table.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    bits = (parts.join(salted, ["lang", "code", "salt"]).groupBy("_key", F.col("lang").alias("_model"))
            .agg((F.sum(F.col("bits") * F.col("n")) / F.sum("n")).alias("_bits")))
    return keyed.join(bits, ["_key", "_model"]).drop("_key")


def judge_quality(docs: DataFrame, trusted: DataFrame, quantile: float = 0.995, slack: float = 1.1,
                  min_texts: int = 20, max_shared: int = MAX_SHARED_TRIGRAMS) -> DataFrame:
    """Add ``perplexity`` by character, the ``threshold`` of the language and the verdict ``kept``.

    ``docs`` and ``trusted`` have text and lang.  The threshold is ``slack``
    times the ``quantile`` of the perplexities of the trusted texts of the
    language.  A quantile needs some texts, so languages with fewer than
    ``min_texts`` of them, and texts without a language, are judged by the
    model and threshold of all trusted texts together.  Null texts count as
    empty: one end of text.  Without any trusted text everything is kept, with
    null as perplexity.
    """
    trusted = stored(trusted.select(F.coalesce("text", F.lit("")).alias("text"), "lang"), "trusted")
    own = stored(trusted.where("lang <> ''").groupBy("lang").count().where(F.col("count") >= min_texts)
                 .select(F.col("lang").alias("_model")), "languages")
    with_model = lambda df: (df.join(broadcast_if_few(own), df["lang"] == own["_model"], "left")
                             .withColumn("_model", F.coalesce("_model", F.lit(""))))
    both = F.explode(F.array_distinct(F.array("_model", F.lit("")))).alias("lang")
    counts = stored(count_trigrams(with_model(trusted).select("text", both)), "trigram-counts")
    if counts.isEmpty():
        return docs.withColumns({"perplexity": F.lit(None).cast("double"), "threshold": F.lit(float("inf")), "kept": F.lit(True)})
    docs = with_model(docs)
    # the trusted texts are judged by their language's model and by the common one, for both thresholds
    judged = with_model(trusted).select("text", both).withColumnRenamed("lang", "_model")
    asked = count_trigrams(docs.select("text", F.col("_model").alias("lang"))).select("lang", "code")
    table = stored(trigram_bits(counts, asked.union(counts.select("lang", "code")).distinct()), "trigram-bits")
    add_bits = _bits_by_shared_table if table.count() <= max_shared else _bits_by_join
    levels = stored(add_bits(judged, table).groupBy("_model").agg(
        (slack * F.percentile_approx(F.pow(F.lit(2.0), "_bits"), F.lit(quantile), F.lit(10_000))).alias("_level")), "levels")
    discard(trusted, counts)
    return (add_bits(docs, table).join(broadcast_if_few(levels), "_model")
            .withColumns({"perplexity": F.pow(F.lit(2.0), "_bits"), "threshold": F.col("_level")})
            .withColumn("kept", F.col("perplexity") <= F.col("threshold")).drop("_model", "_bits", "_level"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity and verdict of all documents, by a model of all texts labelled as good."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    good = corpus_table(spark, folder, "labels").where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return judge_quality(docs, docs.join(broadcast_if_few(good), "doc_id")).drop("text")
