"""Text quality by the perplexity of a Kneser-Ney model of trusted text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwatch.llm.batches import text_slices
from packwatch.plans.broadcast import small_side
from packwatch.sources.sinks import materialize

#: Letters in the longest n-gram; each takes 16 bits of a long.
ORDER = 4
LETTER = 16
START, END = 1, 2
#: Codes of private use stand for the signs beyond the first 65536.
PRIVATE, PRIVATE_SIZE = 0xE000, 0x1900
#: Small corpora may give an estimate of zero; unseen n-grams need some probability.
LEAST_DISCOUNT = 0.1
#: One in so many trusted texts is not counted, but shows what unknown good text scores.
HELD_OUT = 5
QUANTILE = 0.99
#: N-grams with more than this share of all letters are looked up in place; there can be few of them.
COMMON_SHARE = 1e-6
MAX_BROADCAST_IDS = 1_000_000
LETTERS_AT_ONCE = 1 << 20


class QualityModel(NamedTuple):
    """What each n-gram adds to the log-probability of a text: ``gram``,
    ``weight`` and how often it is ``seen``.  Every letter starts from ``unknown``."""

    weights: DataFrame
    unknown: float
    letters: int


def ngrams_of(text: str) -> np.ndarray:
    """The n-gram of ``ORDER`` letters that ends at the start of a text, at each
    of its letters and at its end.  Its last letter has the lowest bits."""
    found = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    found = np.where(found > 0xFFFF, PRIVATE + found % PRIVATE_SIZE, np.maximum(found, END + 1))
    codes = np.r_[[START] * ORDER, found, END]
    n = len(codes) - ORDER + 1
    return reduce(lambda gram, i: gram << LETTER | codes[i : i + n], range(1, ORDER), codes[:n])


def _endings(grams: np.ndarray | str, letters: int) -> np.ndarray | str:
    mask = (1 << LETTER * letters) - 1
    return f"{grams} & {mask}" if isinstance(grams, str) else grams & mask


def count_ngrams(docs: DataFrame) -> DataFrame:
    """Counts ``n`` of every ``gram`` of ``ORDER`` letters in all texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_slices(batches):
            found = [ngrams_of(text.decode())[1:] for text in texts if text.strip()]
            if found:
                yield pa.record_batch(list(map(pa.array, np.unique(np.concatenate(found), return_counts=True))), ["gram", "n"])

    return docs.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def discounted(counts: DataFrame) -> DataFrame:
    """Add to counts ``n`` of one order what Kneser-Ney smoothing has ``taken``
    of each: a discount for counts of one, two and more, which follows from how
    many n-grams occur one to four times."""
    found = {row.n: row["count"] for row in counts.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (found.get(n, 1) for n in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    one, two, more = (
        float(np.clip(k - (k + 1) * y * after / n, LEAST_DISCOUNT, k)) for k, n, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))
    )
    return counts.withColumn("taken", F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more))


def interpolate(counts: DataFrame, lower: DataFrame, letters: int) -> tuple[DataFrame, DataFrame]:
    """Probabilities ``p`` of n-grams of so many ``letters``, from their counts
    and the next lower order, with the ``gain`` of the logarithm over an unseen
    n-gram with the same ending.  Also returns the contexts (n-grams without
    their last letter) with the logarithm of the share that each leaves to
    unseen n-grams."""
    counts = discounted(counts).selectExpr("*", f"shiftrightunsigned(gram, {LETTER}) AS context", f"{_endings('gram', letters - 1)} AS ending")
    contexts = counts.groupBy("context").agg(
        F.sum("n").alias("total"), (F.sum("taken") / F.sum("n")).alias("spare"), F.sum("seen").alias("seen")
    )
    lower = lower.select(F.col("gram").alias("ending"), F.col("p").alias("lower"))
    unseen = F.col("spare") * F.col("lower")
    p = (F.col("n") - F.col("taken")) / F.col("total") + unseen
    grams = counts.join(contexts.drop("seen"), "context").join(lower, "ending").select("gram", "seen", p.alias("p"), F.log(p / unseen).alias("gain"))
    return grams, contexts.select(F.col("context").alias("gram"), "seen", F.log("spare").alias("gain"))


def train(trusted: DataFrame) -> QualityModel:
    """A model of the n-grams of one to ``ORDER`` letters in all texts of ``trusted``.

    A letter's log-probability is that of an unknown letter, plus the gain of
    each known n-gram that ends with it, plus the logarithm of what each context
    before it leaves to unseen n-grams.  A text's score is therefore a sum over
    its n-grams, each with a weight of its own.  Shorter n-grams count by how
    many letters they follow.
    """
    counts = {ORDER: materialize(count_ngrams(trusted).withColumn("seen", F.col("n")), "ngrams")}
    for letters in range(ORDER - 1, 0, -1):
        shorter = counts[letters + 1].groupBy(F.expr(_endings("gram", letters)).alias("gram")).agg(F.count("*").alias("n"), F.sum("seen").alias("seen"))
        counts[letters] = materialize(shorter, "ngrams")
    single = discounted(counts[1])
    size, total, taken = single.agg(F.count("*"), F.sum("n"), F.sum("taken")).first()
    unseen = taken / total / (size + 1) if size else 1.0
    p = (F.col("n") - F.col("taken")) / F.lit(total) + unseen
    grams = single.select("gram", "seen", p.alias("p"), F.log(p / unseen).alias("gain"))
    parts = [grams]
    for letters in range(2, ORDER + 1):
        grams, contexts = interpolate(counts[letters], grams, letters)
        grams = materialize(grams, "gains")
        parts += [grams, contexts]
    parts = [part.select("gram", "seen", "gain") for part in parts]
    weights = reduce(DataFrame.union, parts).groupBy("gram").agg(F.sum("gain").alias("weight"), F.max("seen").alias("seen"))
    return QualityModel(materialize(weights, "weights"), float(np.log(unseen)), counts[ORDER].agg(F.sum("n")).first()[0] or 0)


def distinct_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of all orders that end where ``grams`` do, with their counts."""
    found, counts = [], []
    own, n = np.unique(grams, return_counts=True)
    for letters in range(ORDER, 0, -1):
        if letters < ORDER:
            own, at = np.unique(_endings(own, letters), return_inverse=True)
            n = np.bincount(at, n).astype(np.int64)
        found.append(own)
        counts.append(n)
    return np.concatenate(found), np.concatenate(counts)


def perplexities(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The ``perplexity`` per letter of every different text, by ``text_id``, its
    hash.  Blank texts have none.

    Each text is reduced to its distinct n-grams with their counts, and these
    are joined with the model's weights.  The few very common n-grams are added
    up before, so that none of them gathers a row of every text in one task.
    """
    often = F.col("seen") > COMMON_SHARE * model.letters
    common = model.weights.where(often).select("gram", "weight").orderBy("gram").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(tuple(column.to_numpy() for column in common.columns))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, weights = shared.value
        for rows, texts in text_slices(batches):
            found = []
            for text_id, text in zip(rows.column("text_id").to_numpy(), texts, strict=True):
                ends = ngrams_of(text.decode()) if text.strip() else ()
                for at in range(0, len(ends), LETTERS_AT_ONCE):
                    part = ends[at : at + LETTERS_AT_ONCE]
                    own, n = distinct_ngrams(part)
                    place = np.minimum(np.searchsorted(grams, own), max(0, len(grams) - 1))
                    hit = grams[place] == own if len(grams) else np.zeros(len(own), bool)
                    score = float((weights[place[hit]] * n[hit]).sum()) if len(grams) else 0.0
                    rest = np.count_nonzero(~hit)
                    found.append((np.r_[text_id, own[~hit]], np.full(rest + 1, text_id), np.r_[len(part) - (at == 0), n[~hit]], np.r_[score, np.full(rest, np.nan)]))
            if found:
                gram, text_id, n, score = map(np.concatenate, zip(*found, strict=True))
                yield pa.record_batch([pa.array(gram), pa.array(text_id), pa.array(n.astype(np.int32)), pa.array(score, from_pandas=True)], names)

    names = ["gram", "text_id", "n", "score"]
    grams = docs.select(F.xxhash64("text").alias("text_id"), "text").mapInArrow(run, "gram long, text_id long, n int, score double")
    # Copies of a text add to both sums alike.
    total = F.sum(F.coalesce("score", F.col("n") * F.col("weight"), F.lit(0.0)))
    letters = F.sum(F.when(F.col("score").isNotNull(), F.col("n")))
    return (
        grams.join(model.weights.where(~often).select("gram", "weight"), "gram", "left")
        .where("score IS NOT NULL OR weight IS NOT NULL")
        .groupBy("text_id")
        .agg(F.exp(-total / letters - model.unknown).alias("perplexity"))
    )


def language_limits(scores: DataFrame) -> DataFrame:
    """How unlikely good text of each ``lang`` gets, from the ``perplexity`` of
    good texts and their numbers of ``letters``: the ``middle`` logarithm and
    the ``spread`` that the ``QUANTILE`` of texts stays within.  The mean over
    few letters varies more, so a text's distance from the middle is taken
    times the root of its length.  A NULL ``lang`` stands for all texts together.
    """
    scores = scores.select("lang", F.log("perplexity").alias("score"), F.sqrt("letters").alias("scale"))
    scores = scores.where("lang IS NOT NULL").union(scores.withColumn("lang", F.lit(None).cast("string")))
    middles = scores.groupBy("lang").agg(F.percentile_approx("score", 0.5, 10_000).alias("middle"))
    middles = small_side(middles.withColumnRenamed("lang", "of"))
    away = (F.col("score") - F.col("middle")) * F.col("scale")
    return scores.join(middles, F.col("lang").eqNullSafe(F.col("of"))).groupBy("lang").agg(
        F.first("middle").alias("middle"), F.percentile_approx(away, QUANTILE, 10_000).alias("spread")
    )


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Add ``perplexity``, its ``limit`` and ``accepted`` to every document.

    ``trusted`` lists the ``doc_id`` of texts known to be good.  A model of them
    scores every document.  One in ``HELD_OUT`` of them is not counted in the
    model; the ``QUANTILE`` of these texts' scores gives the limit of their
    language for each length.  A language without such texts, or a NULL one,
    gets the limit of all together.  Texts that are NULL or blank are rejected;
    those without any character have no limit either.  Without any held-out
    text all others are accepted.
    """
    names = [name for name in docs.columns if name not in ("perplexity", "limit", "accepted")]
    docs = docs.select(names)
    trusted = small_side(trusted.select("doc_id").where("doc_id IS NOT NULL").distinct(), MAX_BROADCAST_IDS)
    good = docs.select("doc_id", "lang", "text", F.xxhash64("text").alias("text_id")).join(trusted, "doc_id", "left_semi")
    held_out = F.pmod("text_id", F.lit(HELD_OUT)) == 0
    scores = materialize(perplexities(docs, train(good.where(~held_out))), "perplexities")
    scores = small_side(scores, MAX_BROADCAST_IDS)
    unseen = good.where(held_out).select("lang", "text_id", F.length("text").alias("letters"))
    limits = materialize(language_limits(unseen.join(scores, "text_id")), "limits")
    overall = limits.where("lang IS NULL").first()
    middle, spread = (F.lit(overall[name] if overall else float("inf")) for name in ("middle", "spread"))
    own = small_side(limits.where("lang IS NOT NULL").withColumnsRenamed({"lang": "of", "middle": "own_middle", "spread": "own_spread"}))
    limit = F.exp(F.coalesce("own_middle", middle) + F.coalesce("own_spread", spread) / F.sqrt(F.nullif("letters", F.lit(0))))
    plain = docs.select(F.struct(*names).alias("doc"), F.xxhash64("text").alias("text_id"), "lang", F.length("text").alias("letters"))
    scored = plain.join(scores, "text_id", "left").join(own, F.col("lang") == F.col("of"), "left")
    accepted = F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False))
    return scored.select("doc.*", "perplexity", limit.alias("limit")).withColumn("accepted", accepted)
