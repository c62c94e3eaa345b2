"""Rules on document text, and removal of lines that repeat across a host's documents.

Everything here is built from DataFrame functions, so the whole job stays in
the JVM.  Lines are compared after normalisation and by 64-bit hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bascule.llm.tables import WHITE_SPACE, corpus_table, stored

_GAP = r"[ \t\n\x0B\f\r]+"
_SYMBOLS = "#*$%&|<>"


def _normal(line: Column) -> Column:
    """A line as it is compared: in lower case, with single spaces."""
    return F.lower(F.trim(F.regexp_replace(line, _GAP, " ")))


def words_of(text: Column) -> Column:
    """The words of a text as an array, in order."""
    return F.filter(F.split(text, _GAP), lambda w: w != "")


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more in the array.

    Windows are sorted by hash with their position, so equal windows become
    neighbours; the positions that repeated windows cover are then counted once each.
    """
    def covered(ordered: Column) -> Column:
        def repeats(i: Column) -> Column:
            here = ordered[i]["h"]
            return (F.coalesce(F.get(ordered, i - 1)["h"] == here, F.lit(False))
                    | F.coalesce(F.get(ordered, i + 1)["h"] == here, F.lit(False)))

        hits = F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), repeats)
        return F.size(F.array_distinct(F.flatten(F.transform(
            hits, lambda i: F.array(ordered[i]["at"], ordered[i]["at"] + 1, ordered[i]["at"] + 2)))))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("h"), i.alias("at")))
    # transform over a one-element array evaluates the sorted array once and names it
    counted = F.transform(F.array(F.sort_array(windows)), covered)[0]
    return F.when(F.size(words) < 4, 0).otherwise(counted)


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (all long).

    A null text has no words.  ``n_dup_lines`` counts the lines with a word
    that equal an earlier line; characters are code points.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    by_words = F.transform(F.array(words_of(body)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        repeated_window_words(w).cast("long").alias("n_repeat_words")))[0]
    lines = F.filter(F.split(body, "\n"), lambda line: _without(line, WHITE_SPACE) != "")
    duplicates = F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0]
    measured = docs.withColumn("_by_words", by_words)
    return measured.withColumns({
        "n_words": F.col("_by_words.n_words"),
        "word_chars": F.length(_without(body, WHITE_SPACE)).cast("long"),
        "n_symbols": (F.length(body) - F.length(_without(body, _SYMBOLS))).cast("long"),
        "n_dup_lines": duplicates.cast("long"),
        "n_repeat_words": F.col("_by_words.n_repeat_words"),
    }).drop("_by_words")


def _host(name: str) -> Column:
    """A host as text; a null host is a host of its own."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _line_words(line: Column) -> Column:
    """The number of words of a normalised line."""
    return F.length(line) - F.length(_without(line, " ")) + 1


def _lines_by_text(docs: DataFrame, text: str, host: str) -> DataFrame:
    """(host, text_hash, line_hash, words): the lines of each distinct text of a host."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = docs.select(_host(host).alias("host"), F.xxhash64(body).alias("text_hash"), F.explode(F.split(body, "\n")).alias("line"))
    return (lines.withColumn("line", _normal(F.col("line"))).where("line <> ''")
            .select("host", "text_hash", F.xxhash64("line").alias("line_hash"), _line_words(F.col("line")).alias("words"))
            .groupBy("host", "line_hash", "text_hash").agg(F.sum("words").alias("words")))


def frequent_lines(docs: DataFrame, text: str = "text", host: str = "source", min_documents: int = 10) -> DataFrame:
    """(host, line_hash): the lines that at least ``min_documents`` distinct texts of a host have, however many it has.

    Exact copies count as one text, so a copied document does not turn its own
    lines into boilerplate.
    """
    return (_lines_by_text(docs, text, host).groupBy("host", "line_hash").agg(F.count("*").alias("texts"))
            .where(F.col("texts") >= min_documents).select("host", "line_hash"))


def _removed_by_join(docs: DataFrame, frequent: DataFrame, text: str, host: str) -> DataFrame:
    """``docs`` with ``_lines``, the hashes of their frequent lines, and ``_removed``, these lines' share of the words.

    Works for any number of frequent lines; texts are shuffled.
    """
    shares = (_lines_by_text(docs, text, host).join(frequent.withColumn("over", F.lit(True)), ["host", "line_hash"], "left")
              .groupBy("host", "text_hash")
              .agg((F.sum(F.when(F.col("over"), F.col("words")).otherwise(0)) / F.sum("words")).alias("_removed"),
                   F.collect_list(F.when(F.col("over"), F.col("line_hash"))).alias("_lines"))
              .withColumnsRenamed({"host": "_host", "text_hash": "_hash"}))
    keyed = docs.withColumns({"_host": _host(host), "_hash": F.xxhash64(F.coalesce(F.col(text), F.lit("")))})
    return keyed.join(shares, ["_host", "_hash"], "left").drop("_host", "_hash")


def _removed_by_broadcast(docs: DataFrame, frequent: DataFrame, text: str, host: str) -> DataFrame:
    """The same for few frequent lines: each text meets its host's lines where it lies."""
    by_host = frequent.groupBy(F.col("host").alias("_host")).agg(F.collect_list("line_hash").alias("_over"))
    lines = F.filter(F.transform(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), _normal), lambda line: line != "")

    def judged(line: Column) -> Column:
        h = F.xxhash64(line)
        return F.struct(_line_words(line).alias("words"), F.when(F.array_contains("_over", h), h).alias("over"))

    def words(found: Column) -> Column:
        return F.aggregate(found, F.lit(0), lambda n, line: n + line["words"])

    removed = F.transform(F.array(F.transform(lines, judged)), lambda x: F.struct(
        F.transform(F.filter(x, lambda line: line["over"].isNotNull()), lambda line: line["over"]).alias("lines"),
        F.when(F.size(x) > 0, words(F.filter(x, lambda line: line["over"].isNotNull())) / words(x)).alias("share")))[0]
    return (docs.withColumn("_host", _host(host)).join(F.broadcast(by_host), "_host", "left")
            .withColumn("_found", F.when(F.col("_over").isNotNull(), removed))
            .withColumns({"_lines": F.col("_found.lines"), "_removed": F.col("_found.share")}).drop("_host", "_over", "_found"))


def judge_lines(docs: DataFrame, text: str = "text", host: str = "source", min_words: int = 50,
                max_repeat_percent: int = 50, max_removed_share: float = 0.5, min_documents: int = 10,
                max_broadcast: int = 10_000) -> DataFrame:
    """Every document with its measures, ``clean_text``, ``base_failed`` and the verdict ``kept``.

    ``clean_text`` is the text without the lines over the host's limits.

    A document fails the base rules with fewer than ``min_words`` words or
    with more than ``max_repeat_percent`` percent of them in repeated windows.
    It is depleted when the lines over the host's limits hold more than
    ``max_removed_share`` of its words, or leave fewer than ``min_words``.
    Null and empty texts have no words and fail.  Every input row is returned,
    repeated rows too, and columns of ``docs`` other than the new ones stay.

    With at most ``max_broadcast`` frequent lines, these go to the texts;
    otherwise texts and lines meet in a join, with the same result.
    """
    frequent = stored(frequent_lines(docs, text, host, min_documents), "frequent-lines")
    find = _removed_by_broadcast if frequent.count() <= max_broadcast else _removed_by_join
    judged = find(text_measures(docs, text), frequent, text, host)
    removed = F.coalesce(F.col("_removed"), F.lit(0.0))
    left = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda line: ~F.array_contains(
        F.col("_lines"), F.xxhash64(_normal(line)))), "\n")
    clean = F.when(F.size("_lines") > 0, left).otherwise(F.col(text))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    depleted = (removed > max_removed_share) | (F.col("n_words") * (1 - removed) < min_words - 1e-6)
    return (judged
            .withColumns({"removed_share": removed, "clean_text": clean, "base_failed": failed, "kept": ~failed & ~depleted})
            .drop("_removed", "_lines"))


def line_frequency_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, the text without repeated lines and the verdict of the line rules for every document."""
    docs = corpus_table(spark, folder, "documents").select("doc_id", "text", "source")
    return judge_lines(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "removed_share", "clean_text")
