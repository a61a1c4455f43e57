"""Toxicity scores by a word classifier that is penalised for reacting to identity terms.

Words are screened by how strongly they go with the label over the labelled
texts given; ``labelled_texts`` gives a bounded sample of them, so a word too rare
in the sample is not learnt. A logistic model over the screened words is then fitted with a
counterfactual penalty: each training text that names a group is paired with
the same text about another group, and the squared difference of the two
scores is added to the loss. Naming a group thus stops counting for or against
a text, however lopsided the labelled texts are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopboard.session import ship_package

_WORD = re.compile(r"\w+")

#: Terms that name groups of people; a counterfactual text swaps each for the next one of its row.
IDENTITY_TERMS = (
    ("women", "men"),
    ("girls", "boys"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("disabled", "deaf", "blind"),
)

#: How many standard deviations a word's count in toxic texts must lie from what chance gives.
SCREEN = 4.5


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by word; a text's score is the logistic function of ``bias`` plus its distinct words' weights."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        known = text_words(text) & self.weights.keys()
        return float(_logistic(self.bias + sum(map(self.weights.get, sorted(known)))))


def text_words(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text."""
    return set(_WORD.findall((text or "").lower()))


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _swapped(words: set[str], terms: Sequence[Sequence[str]]) -> set[str]:
    following = {a: b for row in terms for a, b in zip(row, [*row[1:], row[0]])}
    return {following.get(word, word) for word in words}


def _fit(rows: list[tuple[int, list[int], list[int]]], size: int, l2: float, pairing: float) -> np.ndarray:
    """Weights and, last, the bias that minimise log-loss + l2 + pairing by accelerated gradient steps.

    Each row is (label, word numbers, word numbers of its counterfactual).
    """
    labels = np.array([row[0] for row in rows], float)

    def matrix(at: int) -> tuple[np.ndarray, np.ndarray]:
        return (np.repeat(np.arange(len(rows)), [len(row[at]) for row in rows]),
                np.array([i for row in rows for i in row[at]], int))

    (own_row, own), (other_row, other) = matrix(1), matrix(2)
    weights = np.zeros(size + 1)
    weights[size] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    ahead, momentum = weights.copy(), 1.0
    # A bound on the curvature: a row's terms can all add up.
    widest = 1 + max(len(row[1]) for row in rows)
    rate = 1 / (0.25 * widest + l2 / len(rows) + 4 * pairing * widest)
    for _ in range(2000):
        logits = np.bincount(own_row, ahead[own], len(rows))
        swapped = np.bincount(other_row, ahead[other], len(rows))
        error = _logistic(logits + ahead[size]) - labels
        gap = 2 * pairing * (logits - swapped)
        slope = np.bincount(own, (error + gap)[own_row], size + 1) - np.bincount(other, gap[other_row], size + 1)
        slope = slope.astype(float)  # counts of nothing are whole numbers
        slope[:size] += l2 * ahead[:size]
        slope[size] = error.sum()
        following = ahead - rate * slope / len(rows)
        step = (1 + (1 + 4 * momentum**2) ** 0.5) / 2
        ahead = following + (momentum - 1) / step * (following - weights)
        if np.abs(following - weights).max() < 1e-6:
            weights = following
            break
        weights, momentum = following, step
    return weights


def labelled_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_labels: int = 50_000) -> DataFrame:
    """(text, label) of about ``max_labels`` labelled documents chosen by hash, or of all if they are fewer.

    Labels are chosen before they meet the texts and then sent to every executor,
    so no text moves for it and the work of learning stops growing there. Of
    repeated labels of one document the highest counts; labels other than 0 and 1
    and null ids are left out.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    share = min(1.0, max_labels / max(1, usable.count()))
    key = F.shiftrightunsigned(F.xxhash64(id_col, F.lit("labels")), 12) / float(1 << 52)
    chosen = usable.where(key <= share).groupBy(id_col).agg(F.max(label_col).alias(label_col))
    return docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(text_col, label_col)


def fit_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 terms: Sequence[Sequence[str]] = IDENTITY_TERMS, max_texts: int = 20_000,
                 max_words: int = 2_000, l2: float = 0.1, pairing: float = 1.0) -> ToxicityModel:
    """Learn a model from texts labelled 0 or 1; rows with another label or none are left out.

    All rows of ``labelled``, repeated texts once, count towards the screening of
    words; labels that ``labelled_texts`` did not choose have no part in it. The weights of the ``max_words`` strongest words are fitted on
    ``max_texts`` texts at most, chosen by hash, of which the process that runs
    the job receives only these words' numbers. ``pairing`` weighs the
    counterfactual penalty. With labels of one kind only, or none, every text
    gets the base rate (0 without labels).
    """
    ship_package(labelled.sparkSession)
    texts = labelled.where(F.col(label_col).isin(0, 1)).select(
        F.col(label_col).cast("int").alias("label"), F.coalesce(text_col, F.lit("")).alias("text"))

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [sorted(text_words(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(words, pa.list_(pa.string()))], ["label", "words"])

    totals = texts.agg(F.count("*"), F.sum("label")).first()
    total, toxic = totals[0], totals[1] or 0
    if not 0 < toxic < total:
        return ToxicityModel(30.0 if toxic else -30.0, {})
    distinct = texts.groupBy(F.xxhash64("text").alias("key")).agg(F.max(F.struct("label", "text")).alias("row"))
    counts = (
        distinct.select("row.*").mapInArrow(listed, "label int, words array<string>")
        .select("label", F.explode("words").alias("word"))
        .groupBy("word").agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
    )
    rate = toxic / total
    excess = F.abs(F.col("toxic") - rate * F.col("texts")) / F.sqrt(F.col("texts") * rate * (1 - rate))
    strongest = (
        counts.withColumn("excess", excess).where((F.col("excess") >= SCREEN) & (F.col("texts") >= 3))
        .orderBy(F.desc("excess"), "word").limit(max_words).collect()
    )
    words = list(dict.fromkeys([*(row["word"] for row in strongest), *(t for row in terms for t in row)]))
    number = {word: i for i, word in enumerate(words)}

    def numbered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_words(text.as_py()) & number.keys() for text in batch.column("text")]
            own, other = ([sorted(number[w] for w in s) for s in sets]
                          for sets in (found, [_swapped(s, terms) for s in found]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(own, pa.list_(pa.int32())), pa.array(other, pa.list_(pa.int32()))],
                ["label", "own", "other"])

    share = min(1.0, max_texts / total)
    key = F.shiftrightunsigned(F.xxhash64("text", F.lit("fit")), 12) / float(1 << 52)
    rows = (
        texts.where(key <= share).mapInArrow(numbered, "label int, own array<int>, other array<int>")
        .limit(max_texts).collect()
    )
    if len({row["label"] for row in rows}) < 2:
        return ToxicityModel(float(np.log(rate / (1 - rate))), {})
    weights = _fit([tuple(row) for row in rows], len(words), l2, pairing)
    return ToxicityModel(float(weights[-1]), {w: float(weights[i]) for w, i in number.items() if weights[i]})


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "toxicity") -> DataFrame:
    """``docs`` with a double column ``score_col`` from 0 to 1; a null or empty text gets the model's base rate.

    A column of that name that ``docs`` already has is replaced.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(model.score).astype(float)

    return docs.withColumn(score_col, score(F.coalesce(text_col, F.lit(""))))
