"""Passages that documents share: windows of lines, matched by fingerprint, merged to whole runs and deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from martflow.functions.joins import bounded_broadcast
from martflow.llm.text import stored

# A run of whole lines with this many words is long enough to be called a repeated passage.
LEAST_WORDS = 50


def _lines(docs: DataFrame) -> DataFrame:
    """One row (doc_id, pos, line, n) per line that isn't blank: line number, hash and number of words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "text"))
    plain = F.trim(F.translate("text", "\t\r", "  "))
    spaces = F.length(plain) - F.length(F.replace(plain, F.lit(" "), F.lit("")))
    return lines.select("doc_id", "pos", F.xxhash64(plain).alias("line"), (spaces + 1).alias("n")).where(plain != "")


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Runs of lines that repeat an earlier run: ``(doc_id, first_line, last_line)``, none overlapping.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Earlier means in a document with
    a smaller doc_id, or further up in the same one, where the two must not overlap. Lines are compared without regard
    to white space around them, and blank lines are skipped, so a run may hold empty lines. Line numbers start at 0.
    A run of fewer than ``least_words`` words is never reported. NULL and empty texts have no runs. Rows of one ``doc_id``
    count as one document.

    Windows are the shortest runs of at least ``least_words`` words that begin or end at some line. They meet by their
    smallest line hash and the hash of all their lines, and each is compared with its first copy. A repeated run is
    covered by the windows inside it: from each of its lines a window reaches down, or the run's last window reaches up
    to it. So overlapping matches grow to the whole run, whichever documents hold its parts.
    """
    order = Window.partitionBy("doc_id").orderBy("pos")
    lines = _lines(docs).withColumn("end", F.sum("n").over(order)).withColumn("start", F.col("end") - F.col("n"))
    down = Window.partitionBy("doc_id").orderBy("start").rangeBetween(0, least_words - 1)
    up = Window.partitionBy("doc_id").orderBy("end").rangeBetween(1 - least_words, 0)

    def window(frame: WindowSpec) -> Column:
        return F.struct(
            F.min("pos").over(frame).alias("pos"),
            F.max("pos").over(frame).alias("last"),
            F.sum("n").over(frame).alias("words"),
            F.min("line").over(frame).alias("fingerprint"),
            F.xxhash64(F.collect_list("line").over(frame)).alias("content"),
        )

    both = lines.select("doc_id", window(down).alias("down"), window(up).alias("up"))
    # most windows both begin and end some line's window
    windows = both.select("doc_id", F.explode(F.array("down", "up")).alias("w")).select("doc_id", "w.*")
    windows = stored(windows.where(F.col("words") >= least_words).drop("words"), "line-windows")
    key = ["fingerprint", "content"]
    firsts = windows.groupBy(key).agg(F.min(F.struct("doc_id", "pos", "last")).alias("source"), F.max(F.struct("doc_id", "pos", "last")).alias("other"))
    firsts = firsts.where(F.col("source") != F.col("other")).drop("other")
    elsewhere = ~F.col("doc_id").eqNullSafe(F.col("source.doc_id")) | (F.col("pos") > F.col("source.last"))
    runs = windows.join(firsts, key).where(elsewhere).select("doc_id", F.col("pos").alias("first_line"), F.col("last").alias("last_line")).distinct()
    # merge what overlaps or touches
    by_start = Window.partitionBy("doc_id").orderBy("first_line", "last_line")
    reach = F.max("last_line").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.withColumn("opens", F.when(F.col("first_line") <= reach + 1, 0).otherwise(1))
    runs = runs.withColumn("run", F.sum("opens").over(by_start))
    return runs.groupBy("doc_id", "run").agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line")).drop("run")


def delete_repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with the later copies of repeated passages deleted from ``text``; the first copy stays.

    All columns are kept, ``n_chars`` is counted anew where it exists and the text changed, and
    untouched texts are returned as they are. A document of which nothing is left keeps its row with
    an empty text.
    """
    runs = repeated_runs(docs, least_words)
    cuts = stored(runs.groupBy("doc_id").agg(F.collect_list(F.struct("first_line", "last_line")).alias("_cuts")), "line-cuts")
    joined = docs.join(bounded_broadcast(cuts), "doc_id", "left")
    kept = F.filter(
        F.split("text", "\n"),
        lambda _, i: ~F.exists("_cuts", lambda cut: i.between(cut["first_line"], cut["last_line"])),
    )
    cut = joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("_cuts").isNull(), F.col("n_chars")).otherwise(length))
    return cut.select(docs.columns)
