"""From raw documents to packed training sequences.

    from corpus_pipeline import run
    run(spark, "/data/tables")      # a folder with documents, labels and benchmark

Each stage takes the documents that the one before it kept, and is written to
the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.llm.decontamination import without_items
from bascule.llm.encoding import tokenizer_path
from bascule.llm.near_duplicates import near_duplicate_groups
from bascule.llm.packing import cut_pieces, pack
from bascule.llm.repeated_text import remove_repeats
from bascule.llm.tables import corpus_table, stored
from bascule.llm.toxicity import fit_grammar, score_toxicity


#: Stands for a replacement character of the text itself while broken characters are dropped: two code
#: points that never belong in a text.
OWN_REPLACEMENT = "\uffff\ufdd0"


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but doc_id and text renamed, so that no operator's column has the same name."""
    return docs.select("doc_id", "text", *[
        F.col(f"`{c}`").alias(f"_own_{c}") for c in docs.columns if c not in ("doc_id", "text")])


def _put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that :func:`_set_apart` renamed, under their names and in their order."""
    return docs.select(*[c if c in ("doc_id", "text") else F.col(f"`_own_{c}`").alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar lets pass."""
    grammar = fit_grammar(docs, corpus_table(spark, folder, "labels"))
    return _put_back(score_toxicity(_set_apart(docs), grammar).where("predicted = 0"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    groups = near_duplicate_groups(docs)
    return docs.join(groups.where(~F.col("kept")).select("doc_id").distinct(), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those with nothing left go.

    A cut can fall inside a character, whose remaining bytes are dropped.
    """
    cut = remove_repeats(_set_apart(docs))
    marked = F.replace(F.col("kept").cast("string"), F.lit("\ufffd"), F.lit(OWN_REPLACEMENT))
    whole = F.replace(F.make_valid_utf8(marked), F.lit("\ufffd"), F.lit(""))
    is_cut = F.col("n_removed") > 0
    left = cut.withColumn("text", F.when(is_cut, F.replace(whole, F.lit(OWN_REPLACEMENT), F.lit("\ufffd")))
                          .otherwise(F.col("text"))).where(~is_cut | (F.trim("text") != ""))
    if "n_chars" in docs.columns:
        left = left.withColumn("_own_n_chars", F.when(is_cut, F.length("text").cast("long")).otherwise(F.col("_own_n_chars")))
    return _put_back(left, docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _put_back(without_items(_set_apart(docs), corpus_table(spark, folder, "benchmark")), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each token piece of each document goes in the training sequences."""
    return pack(stored(cut_pieces(docs, tokenizer_path()), "pieces"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
