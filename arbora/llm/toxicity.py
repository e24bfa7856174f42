"""Toxicity scores from non-negative positive-unlabelled learning.

Confirmed toxic texts are positives; every other text counts as unlabelled, toxic
ones among them. The risk of a linear classifier is estimated with the class prior:
``prior * R+(positives) + max(0, R-(unlabelled) - prior * R-(positives))``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.session import read_table

_WORD = re.compile(r"[^\W\d_]+")
#: Leading letters that also count as a feature, for inflected and compound words.
STEMS = (4, 5)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of words (``heat``) and word beginnings (``heat~``), and the bias."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic; an empty text gets the bias alone."""
        found = features(set(_WORD.findall((text or "").lower())))
        total = self.bias + sum(self.weights[x] for x in found & self.weights.keys())
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def features(words: set[str]) -> set[str]:
    return words.union(*({w[:n] + "~" for w in words if len(w) >= n} for n in STEMS))


def _found(text: str | None) -> set[str]:
    return features(set(_WORD.findall((text or "").lower())))


def fit_toxicity(
    positives: Iterable[str | None],
    unlabelled: Iterable[str | None],
    prior: float,
    steps: int = 300,
    rate: float = 0.05,
    penalty: float = 1e-2,
    least_excess: float = 8.0,
) -> ToxicityModel:
    """Fit the weights by gradient steps on the non-negative risk.

    A step that finds the estimated risk of the clean texts below zero climbs back
    instead of descending further, which keeps the classifier from fitting unlabelled
    toxic texts as clean. Only features that positives show more often than unlabelled
    texts, by ``least_excess`` standard errors, get a weight.
    Without positives or unlabelled texts every score is the prior.
    """
    prior = float(np.clip(prior, 1e-6, 1 - 1e-6))
    base = float(np.log(prior / (1 - prior)))
    numbers: dict[str, int] = {}
    pos = [np.array([numbers.setdefault(x, len(numbers)) for x in _found(t)], np.int32) for t in positives]
    unl = [np.array([numbers[x] for x in _found(t) & numbers.keys()], np.int32) for t in unlabelled]
    if not pos or not unl:
        return ToxicityModel({}, base)
    n_pos, n_unl = len(pos), len(unl)
    counts, others = (np.bincount(np.concatenate(x), minlength=len(numbers)) for x in (pos, unl))
    both = (counts + others + 1) / (n_pos + n_unl + 2)
    excess = (counts / n_pos - others / n_unl) / np.sqrt(both * (1 - both) * (1 / n_pos + 1 / n_unl))
    chosen = (counts >= 3) & (excess >= least_excess)
    names = [x for x, k in numbers.items() if chosen[k]]
    index = np.cumsum(chosen) - 1

    def rows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        found = [index[t[chosen[t]]] for t in texts]
        return np.repeat(np.arange(len(found)), [len(x) for x in found]), np.concatenate(found)

    (pr, pc), (ur, uc) = rows(pos), rows(unl)
    share = np.bincount(uc, minlength=len(names)) / n_unl
    scale = 1 / np.sqrt(share * (1 - share) + 1e-3)  # rare features move as fast as common ones
    w, b = np.zeros(len(names)), base
    mw, vw, mb, vb = np.zeros(len(names)), np.zeros(len(names)), 0.0, 0.0
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    softplus = lambda z: np.logaddexp(0, z)
    for step in range(1, steps + 1):
        v = w * scale
        zp = np.bincount(pr, v[pc], n_pos) + b
        zu = np.bincount(ur, v[uc], n_unl) + b
        rest = softplus(zu).mean() - prior * softplus(zp).mean()
        gp, gu = sigmoid(zp) / n_pos * prior, sigmoid(zu) / n_unl
        if rest >= 0:
            gp = -sigmoid(-zp) / n_pos * prior - gp
        else:
            gu = -gu
        gw = (np.bincount(pc, gp[pr], len(names)) + np.bincount(uc, gu[ur], len(names))) * scale + penalty * w
        gb = gp.sum() + gu.sum()
        mw, vw = 0.9 * mw + 0.1 * gw, 0.999 * vw + 0.001 * gw**2
        mb, vb = 0.9 * mb + 0.1 * gb, 0.999 * vb + 0.001 * gb**2
        w = w - rate * (mw / (1 - 0.9**step)) / (np.sqrt(vw / (1 - 0.999**step)) + 1e-8)
        b = b - rate * (mb / (1 - 0.9**step)) / (np.sqrt(vb / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel({x: float(k) for x, k in zip(names, w * scale) if abs(k) > 1e-3}, float(b))


def with_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Add the score of every whole ``text`` (null: empty); a column of that name is replaced."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(column, score("text"))


def train_on_labels(docs: DataFrame, labels: DataFrame, max_positives: int = 4000, max_unlabelled: int = 8000, seed: int = 1) -> ToxicityModel:
    """Fit a model to the texts that ``labels(doc_id, toxic)`` confirms as toxic.

    The class prior is the toxic share of the labelled rows. The driver fits on at most
    ``max_positives`` confirmed and ``max_unlabelled`` other texts, drawn by a seeded
    hash of their ids; the bounds do not depend on the size of the tables.
    """
    known = labels.where("doc_id is not null and toxic is not null")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]

    def drawn(ids: DataFrame, n: int) -> Iterator[str | None]:
        ids = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(n)
        return (r[0] for r in docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text").toLocalIterator())

    toxic = known.where("toxic = 1")
    return fit_toxicity(drawn(toxic, max_positives), drawn(docs.where("doc_id is not null"), max_unlabelled), prior or 0.01)


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model learnt from ``labels`` does not score as toxic; null and empty texts stay."""
    scored = with_toxicity(docs, train_on_labels(docs, labels), "_toxicity")
    return scored.where((F.col("_toxicity") < 0.5) | (F.coalesce(F.col("text"), F.lit("")) == "")).drop("_toxicity")


def training_fold(doc_id: str = "doc_id") -> Column:
    """True for the four fifths of ids whose labels may be learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 != 0


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, from labels outside the held-out fifth of ids."""
    docs = read_table(spark, tables_dir, "documents")
    learnt = training_fold()
    model = train_on_labels(docs.where(learnt), read_table(spark, tables_dir, "labels").where(learnt))
    return with_toxicity(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", F.coalesce(~learnt, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
