"""Toxic passages: every maximal-scoring run of words, judged against chance.

A word's score says how many more of the toxic documents have it than of the clean
ones, as log-odds with a Dirichlet prior from the whole corpus, less a small cost for
every word.  Words of clean documents score below zero, so clean context counts
against a passage.  One linear scan finds all runs of words whose
total no shorter or longer run betters.  How high such totals get by chance
follows an extreme-value law, which makes passages of long and short texts
comparable.  A logistic curve turns a text's best passage into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import label_fold, slices, stored, table, utf8
from tickflow.llm.words import LETTERS

COST = 0.1  # of every word of a passage
PRIOR = 20  # documents of the corpus that the prior is worth, beside half a one for each word
DOUBT = 1.64  # standard errors taken off a log-odds ratio
TOXIC = 0.3  # probability from which a text counts as toxic

#: About so many labelled documents are learned from; of more, an even sample by hashed id.
LABELLED = 100_000

#: A task hands on its word counts whenever it holds so many.
COUNTED = 200_000

_RESULT = "struct<score: double, passages: array<struct<at: int, to: int, score: double>>>"
_ARROW = pa.struct([
    ("score", pa.float64()),
    ("passages", pa.list_(pa.struct([("at", pa.int32()), ("to", pa.int32()), ("score", pa.float64())]))),
])


def maximal_runs(places: list[int], gains: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring runs ``(first, last, total)`` of a sequence, in linear time.

    The elements at ``places`` gain ``gains`` less ``cost``; all others cost ``cost``.
    """
    runs: list[tuple] = []  # first, last, total before, total after, the nearest earlier run that starts lower
    total, done = 0.0, 0
    for place, gain in zip(places, gains):
        before = total - cost * (place - done)
        total, done = before + gain - cost, place + 1
        if gain <= cost:
            continue
        first, start = place, before
        while True:
            j = len(runs) - 1
            while j >= 0 and runs[j][2] >= start:
                j = runs[j][4]
            if j < 0 or runs[j][3] >= total:
                runs.append((first, place, start, total, j))
                break
            first, start = runs[j][0], runs[j][2]
            del runs[j:]
    return [(first, last, after - start) for first, last, start, after, _ in runs]


@dataclass(frozen=True)
class ToxicityModel:
    """Gains of words that speak for or against toxicity, and what their totals mean."""

    gains: dict[bytes, float]
    scale: float  # of the extreme-value law
    slope: float = 1.0
    level: float = 0.0

    def passages(self, text: bytes | None) -> tuple[int, list[tuple[int, int, float]]]:
        words = LETTERS(text)
        found = [(i, self.gains[w]) for i, w in enumerate(words) if w in self.gains]
        return len(words), maximal_runs(*zip(*found), COST) if found else []

    def evidence(self, words: int, total: float) -> float:
        """Minus the logarithm of how often chance gives such a total in so long a text, but for a constant.

        Without a passage it is as low as it gets.
        """
        return max(-10.0, self.scale * total - float(np.log(max(words, 1)))) if total > 0 else -10.0

    def probability(self, evidence):
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.level, -30, 30)))

    def judge(self, text: bytes | None) -> dict:
        words, runs = self.passages(text)
        scores = [float(self.probability(self.evidence(words, total))) for *_, total in runs]
        toxic = [(run, score) for run, score in zip(runs, scores) if score >= TOXIC]
        places = LETTERS.places(text, [(a, b + 1) for (a, b, _), _ in toxic]) if toxic else []
        # Few labels may teach nothing; a text is never toxic without a passage that shows it.
        least = min(TOXIC / 2, float(self.probability(self.evidence(words, 0.0))))
        return {
            "score": max([least, *scores]),
            "passages": [{"at": a, "to": b, "score": score} for (a, b), (_, score) in zip(places, toxic)],
        }


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many of all, toxic and clean documents of a task each word occurs; a word may come more than once."""
    counts: dict = {None: Counter(), 1: Counter(), 0: Counter()}

    def counted() -> pa.RecordBatch:
        every = counts[None] + counts[1] + counts[0]
        columns = [list(every), list(every.values()), [counts[1][w] for w in every], [counts[0][w] for w in every]]
        types = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["word", "every", "toxic", "clean"])

    for batch in slices(batches):
        for text, toxic in zip(utf8(batch.column("text")), batch.column("toxic").to_pylist()):
            counts[toxic].update(set(LETTERS(text)))
            if sum(map(len, counts.values())) > COUNTED:
                yield counted()
                counts = {None: Counter(), 1: Counter(), 0: Counter()}
    yield counted()


def _chance_scale(gains: np.ndarray, share: np.ndarray) -> float:
    """The rate at which high totals of clean text thin out: the positive root of E[exp(rate * score)] = 1."""
    share = np.r_[share, max(0.0, 1 - share.sum())]
    scores = np.r_[gains, 0] - COST
    low, high = 1e-3, 5.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (low, middle) if share @ np.exp(middle * scores) > 1 else (middle, high)
    return low


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic curve, by Newton's method."""
    # One text of each kind is taken as known, so that a curve exists whatever the labels.
    x, y, weight = np.r_[x, -4, 8], np.r_[y, 0, 1], np.r_[weight, 1, 1]
    both, at = np.stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ both, -30, 30)))
        bend = (both * (weight * p * (1 - p))) @ both.T + 1e-2 * np.eye(2)
        at = at + np.linalg.solve(bend, both @ (weight * (y - p)) - 1e-2 * at)
    return float(at[0]), float(at[1])


def fit(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs``.

    The word statistics behind the prior cover all documents.  To set the curve, each
    labelled document is judged by what the others teach.  Rows with a null id
    or label are no labels; without toxic labels every text scores low.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    share = min(1.0, labelled / max(1, labels.count()))
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text")
    # The sample has a fixed size, so it can go to every executor.
    marked = texts.join(F.broadcast(labels), "doc_id", "left").select("text", "toxic")
    counts = marked.mapInArrow(_count, "word binary, every long, toxic long, clean long").groupBy("word").agg(
        *[F.sum(c).alias(c) for c in ("every", "toxic", "clean")]
    )
    words = _telling_words(stored(counts, "word-counts"), labels.groupBy("toxic").count().collect())
    model = _model(words, "gain")
    # Judged by the counts without the text itself.
    others = {1: replace(model, gains=_model(words, "less_toxic").gains), 0: replace(model, gains=_model(words, "less_clean").gains)}
    return _with_curve(model, others, texts.join(F.broadcast(labels), "doc_id"))


def _telling_words(counts: DataFrame, classes: list) -> list:
    """Words that toxic or clean documents have clearly more often: their gain, also with one document less, and share in clean text."""
    documents = {r.toxic: r["count"] for r in classes}
    every, clean = (n or 1 for n in counts.agg(F.sum("every"), F.sum("clean")).first())
    prior = 0.5 + PRIOR * F.col("every") / every

    def gain(toxic, clean):
        in_toxic, in_clean = toxic + prior, clean + prior
        odds = F.log(in_toxic / (documents.get(1, 0) + PRIOR)) - F.log(in_clean / (documents.get(0, 0) + PRIOR))
        return F.signum(odds) * F.greatest(F.abs(odds) - DOUBT * F.sqrt(1 / in_toxic + 1 / in_clean), F.lit(0.0))

    one_less = [F.greatest(F.col(c) - 1, F.lit(0)) for c in ("toxic", "clean")]
    return counts.where("toxic + clean > 0").select(
        "word", (F.col("clean") / clean).alias("share"), gain(F.col("toxic"), F.col("clean")).alias("gain"),
        gain(one_less[0], F.col("clean")).alias("less_toxic"), gain(F.col("toxic"), one_less[1]).alias("less_clean"),
    ).where(F.greatest(F.abs("gain"), F.abs("less_toxic"), F.abs("less_clean")) > COST).collect()


def _model(words: list, gain: str) -> ToxicityModel:
    words = [r for r in words if abs(r[gain]) > COST]
    gains = {bytes(r.word): r[gain] for r in words}
    return ToxicityModel(gains, _chance_scale(np.array([*gains.values()]), np.array([r.share for r in words])))


def _with_curve(model: ToxicityModel, others: dict[int, ToxicityModel], texts: DataFrame) -> ToxicityModel:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            evidence = []
            for text, toxic in zip(utf8(batch.column("text")), batch.column("toxic").to_pylist()):
                words, runs = others[toxic].passages(text)
                evidence.append(round(2 * model.evidence(words, max([0.0, *(total for *_, total in runs)]))) / 2)
            yield pa.RecordBatch.from_arrays([pa.array(evidence, pa.float64()), batch.column("toxic")], names=["evidence", "toxic"])

    points = texts.select("text", "toxic").mapInArrow(run, "evidence double, toxic int").groupBy("evidence", "toxic").count().collect()
    x, y, n = np.array([tuple(r) for r in points], float).reshape(-1, 3).T
    slope, level = _logistic(x, y, n)
    return replace(model, slope=slope, level=level)


def toxicity(model: ToxicityModel, text):
    """Column with a text's ``score`` (0 to 1) and its toxic ``passages``.

    A passage has the characters ``at`` to before ``to`` and a score of its own.
    Null, empty and wordless texts score lowest and have no passages.
    """

    def judge(texts: pa.Array) -> pa.Array:
        return pa.array([model.judge(t) for t in utf8(texts)], _ARROW)

    return F.arrow_udf(judge, _RESULT)(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold.

    Returns ``doc_id``, ``held_out`` (the CRC-32 of the id, modulo 4, is 2),
    ``score`` and ``predicted`` (1 from a score of 0.3).
    """
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = label_fold(F.col("doc_id"), 4) == 2
    model = fit(docs, labels.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(model, "text").score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int")
    )
