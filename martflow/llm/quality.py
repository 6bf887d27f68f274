"""Choice of documents that read like good text: importance resampling with hashed word runs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.functions.joins import bounded_broadcast
from martflow.llm.text import SPACES, mix, stored, word_hashes

# Words and pairs of words are counted in this many hashed cells.
CELLS = 1 << 22
# Standard deviations of chance by which a count must differ from the expected one to count at all.
DOUBT = 2.0
# Log ratios up to this size are taken for differences of topic or language, not of quality.
TOPIC = 1.5
# A text's summed log ratio is divided by its length in hundreds of words to this power.
LENGTH_POWER = 0.7
# Scale of the random draw beside the weights; 1 samples in proportion to them, less prefers the best.
TEMPERATURE = 0.25
# Labelled documents that are read to fit the target model; more add nothing to models of this size.
LABELLED_ROWS = 2_000_000


def _cells(hashed: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed cells of the words and word pairs of several texts, and the text of each."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    left, right = hashed[pairs], hashed[pairs + 1]
    # a word said twice is one kind of pair, whatever the word
    both = np.concatenate((hashed, np.where(left == right, np.uint64(0), mix(left * np.uint64(3) + right))))
    return (both >> np.uint64(42)).astype(np.int64), np.concatenate((owner, owner[pairs]))


def _telling_cells(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells whose count in target documents (column ``target``) differs from the one to expect.

    Returns the cells, their counts and the expected ones; all other cells say nothing of a text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, good = np.zeros(CELLS, np.int32), np.zeros(CELLS, np.int32)
        for batch in batches:
            target = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
            for first, hashed, offsets in word_hashes(batch.column("text"), SPACES):
                cells, owner = _cells(hashed, offsets)
                np.add.at(total, cells, 1)
                np.add.at(good, cells[target[first + owner]], 1)
        found = np.flatnonzero(total)
        for part in np.array_split(found, len(found) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int32)) for x in (part, total[part], good[part])], ["cell", "n", "good"])

    counts = stored(
        docs.select("text", "target")
        .mapInArrow(count, "cell int, n int, good int")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"), F.sum("good").alias("good")),
        "word-cells",
    )
    sums = counts.agg(F.sum("good"), F.sum("n")).first()
    share = (sums[0] or 0) / max(sums[1] or 0, 1)
    ratio = F.log((F.col("good") + 1) / (F.col("n") * share + 1))
    telling = F.abs(ratio) > TOPIC + DOUBT / F.sqrt(F.col("n") * share + 1)
    found = counts.where(telling).toPandas()
    return found["cell"].to_numpy(np.int64), found["good"].to_numpy(np.float32), (found["n"] * share).to_numpy(np.float32)


def _log_ratio(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Log of seen to expected counts, shrunk towards 0 by what chance and topic explain."""
    ratio = np.log((seen + 1) / (expected + 1))
    return np.sign(ratio) * np.maximum(np.abs(ratio) - TOPIC - DOUBT / np.sqrt(expected + 1), 0)


def importance_weights(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, log_weight, target)``: log ratio of each text's probability as target and as raw text.

    Target texts are those labelled ``quality`` 1 and not ``toxic``; raw text is the whole of ``docs``.
    Both are models of independent words and word pairs, and runs too rare to tell weigh nothing, while runs that labelled good texts avoid weigh against a text. ``target`` is NULL without a label. A NULL or empty text has weight 0.
    """
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    known = labels.limit(LABELLED_ROWS).where("quality is not null").groupBy("doc_id").agg(F.min(good).alias("target"))
    named = docs.select("doc_id", "text").join(bounded_broadcast(known, LABELLED_ROWS), "doc_id", "left")
    tables = docs.sparkSession.sparkContext.broadcast(_telling_cells(named.withColumn("target", F.coalesce("target", F.lit(False)))))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling, *counts = tables.value
        seen, expected = np.zeros(CELLS, np.float32), np.zeros(CELLS, np.float32)
        seen[telling], expected[telling] = counts
        ratio = np.zeros(CELLS, np.float32)
        ratio[telling] = _log_ratio(*counts)
        for batch in batches:
            weights = np.zeros(batch.num_rows)
            labelled = batch.column("target").fill_null(False).to_numpy(zero_copy_only=False)
            for first, hashed, offsets in word_hashes(batch.column("text"), SPACES):
                cells, owner = _cells(hashed, offsets)
                value = ratio[cells]
                # a target text must not vouch for itself
                own = np.flatnonzero(labelled[first + owner] & (value != 0))
                _, same, times = np.unique(owner[own] * CELLS + cells[own], return_inverse=True, return_counts=True)
                value[own] = _log_ratio(np.maximum(seen[cells[own]] - times[same], 0), expected[cells[own]])
                length = np.maximum(np.diff(offsets) / 100, 0.3) ** LENGTH_POWER
                weights[first : first + len(offsets) - 1] = np.bincount(owner, value, len(offsets) - 1) / length
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(weights), batch.column("target")], ["doc_id", "log_weight", "target"])

    return named.select("doc_id", "text", "target").mapInArrow(weigh, "doc_id long, log_weight double, target boolean")


def resample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, log_weight, kept)``: which documents to train on, drawn by Gumbel top-k.

    As many documents are kept as weigh more than the cut that parts the labelled good texts from
    the other labelled ones with the fewest errors. They are those with the largest sum of weight
    and Gumbel noise; the noise follows from doc_id, so a rerun keeps the same ones, and equal sums
    go by doc_id. Without any labels everything is kept. See ``importance_weights`` for the inputs.
    """
    weighed = stored(importance_weights(docs, labels), "importance-weights")
    # uniform in (0, 1) from the id
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("noise")), F.lit(2**52)) + 0.5) / float(2**52)
    key = F.greatest(F.col("log_weight") - TEMPERATURE * F.log(-F.log(uniform)), F.lit(-50.0))
    keyed = weighed.withColumn("key", key).withColumn("bin", F.floor(F.col("key") * 100))
    cut = _cut(weighed)
    wanted = weighed.where(F.col("log_weight") >= cut).count()
    # the bin in which the wanted number is reached; only its own rows need an order
    edge, above = None, 0
    for bin_, n in sorted(((r["bin"], r["count"]) for r in keyed.groupBy("bin").count().collect()), reverse=True):
        if above + n > wanted:
            edge = bin_
            break
        above += n
    if edge is None:
        return keyed.select("doc_id", "log_weight", F.lit(True).alias("kept"))
    last = keyed.where(F.col("bin") == edge).orderBy(F.desc("key"), "doc_id").limit(wanted - above).select("doc_id", F.lit(True).alias("drawn"))
    drawn = keyed.join(last, "doc_id", "left")
    return drawn.select("doc_id", "log_weight", ((F.col("bin") > edge) | F.coalesce("drawn", F.lit(False))).alias("kept"))


def _cut(weighed: DataFrame) -> float:
    """The weight that parts target texts from other labelled ones with the fewest errors."""
    step = F.floor(F.greatest("log_weight", F.lit(-50.0)) * 10)
    rows = weighed.where("target is not null").groupBy(step.alias("step")).agg(
        F.count_if("target").alias("good"), F.count_if(~F.col("target")).alias("bad")
    )
    errors = lowest = 0
    cut = -float("inf")
    # errors of a cut above each step, less those of no cut
    for step_, good, bad in sorted(rows.collect()):
        errors += good - bad
        if errors < lowest:
            lowest, cut = errors, (step_ + 1) / 10
    return cut


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that resampling leaves out."""
    dropped = stored(resample(docs, labels).where("not kept").select("doc_id").distinct(), "rejected-documents")
    return docs.join(bounded_broadcast(dropped), "doc_id", "left_anti").select(docs.columns)
