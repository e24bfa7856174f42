"""Document quality from the text's own evidence and the record of its site and section.

A classifier scores each text. Sites and their sections get posterior means of those
scores: a section is drawn towards its site and a site towards the whole corpus, the more
so the fewer documents it has. How strongly is estimated from the corpus (empirical Bayes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.shingles import slices, utf8, words
from arbora.session import read_table, reliable_checkpoint

_KINDS = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "stop": b".,", "line": b"\n", "space": b" \t", "mark": b"!?;:'\"()-", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~"}


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of figures for each text: shares of kinds of characters, word lengths and repetition."""
    out = []
    for batch in slices([pa.record_batch([texts], ["text"])], "text"):
        data, offsets = utf8(batch.column(0))
        size = np.maximum(np.diff(offsets), 1)
        columns = []
        for kind in _KINDS.values():
            table = np.zeros(256, np.int64)
            table[list(kind)] = 1
            total = np.concatenate([[0], np.cumsum(table[data])])
            columns.append(np.sqrt((total[offsets[1:]] - total[offsets[:-1]]) / size))
        hashes, at, starts, ends = words(batch.column(0))
        n = np.maximum(np.diff(at), 1)
        again = np.concatenate([[0, 0], np.cumsum(hashes[1:] == hashes[:-1])])[: len(hashes) + 1]
        length = np.concatenate([[0], np.cumsum(ends - starts)])
        columns += [np.log1p(np.diff(at)), (again[at[1:]] - again[at[:-1]]) / n, np.log1p((length[at[1:]] - length[at[:-1]]) / n)]
        columns.append(np.array([len(np.unique(hashes[a:b])) for a, b in zip(at, at[1:])]) / n)
        out.append(np.stack(columns, 1))
    return np.concatenate(out) if out else np.zeros((0, len(_KINDS) + 4))


def _terms(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, x**2])


def fit_evidence(texts: list[str | None], good: list[int], steps: int = 60, penalty: float = 1e-3) -> dict[str, np.ndarray]:
    """Logistic regression of quality labels on the figures and their squares, by Newton steps."""
    x, y = _terms(text_features(pa.array(texts, pa.string()))), np.array(good, float)
    if not len(y) or y.min() == y.max():
        return {"mean": np.zeros(x.shape[1]), "scale": np.ones(x.shape[1]), "weights": np.append(np.zeros(x.shape[1]), np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))}
    mean, scale = x.mean(0), x.std(0) + 1e-6
    x = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x / len(y) + penalty * np.eye(len(w)), x.T @ (p - y) / len(y) + penalty * w)
        w = w - step * min(1, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return {"mean": mean, "scale": scale, "weights": w}


def with_evidence(docs: DataFrame, model: dict[str, np.ndarray], column: str = "evidence") -> DataFrame:
    """Add the log-odds that each whole text is good, by the text alone."""

    @F.arrow_udf("double")
    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            x = (_terms(text_features(texts)) - model["mean"]) / model["scale"]
            yield pa.array(np.clip(x @ model["weights"][:-1] + model["weights"][-1], -15, 15))

    return docs.withColumn(column, evidence("text"))


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _prior_strength(groups: DataFrame, centre: Column) -> float:
    """Documents that the parent's mean weighs as much as: variance within groups over variance between them.

    ``groups`` has ``n``, ``total`` and ``squares`` of the scores; ``centre`` is the parent's mean.
    """
    mean = F.col("total") / F.col("n")
    n, square, within, between, count = groups.agg(
        F.sum("n"), F.sum(F.col("n") * F.col("n")), F.sum(F.col("squares") - F.col("n") * mean**2), F.sum(F.col("n") * (mean - centre) ** 2), F.count("*")
    ).first()
    if not n or n <= count:
        return 1.0
    noise = max(within, 0.0) / (n - count)
    spread = (between - (count - 1) * noise) / max(n - square / n, 1e-9)
    return float(np.clip(noise / max(spread, 1e-9), 1.0, 1e6))


def site_scores(docs: DataFrame, model: dict[str, np.ndarray], site: str = "source", section: str = "lang") -> DataFrame:
    """Every document's ``doc_id``, site, section, ``evidence``, ``site_mean``, ``section_mean`` and ``score``.

    ``score`` is the probability of good quality given the text and its section's record.
    Null sites and sections are groups of their own; null and empty texts are scored on
    their lack of words. Repeated rows stay and count each time.
    """
    chosen = docs.select("doc_id", F.col(site).alias("site"), F.col(section).alias("section"), "text")
    scored = reliable_checkpoint(with_evidence(chosen, model).drop("text").withColumn("p", 1 / (1 + F.exp(-F.col("evidence")))))
    sums = [F.count("*").alias("n"), F.sum("p").alias("total"), F.sum(F.col("p") ** 2).alias("squares")]
    sections = scored.groupBy("site", "section").agg(*sums)
    sites = sections.groupBy("site").agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"))
    overall = scored.agg(F.avg("p")).first()[0] or 0.5
    strength = _prior_strength(sites, F.lit(overall))
    sites = sites.select(F.col("site").alias("_site"), ((F.col("total") + strength * overall) / (F.col("n") + strength)).alias("site_mean"))
    sections = sections.join(sites, F.col("site").eqNullSafe(F.col("_site"))).drop("_site")
    strength = _prior_strength(sections, F.col("site_mean"))
    sections = sections.select(
        F.col("site").alias("_site"), F.col("section").alias("_section"), "site_mean",
        ((F.col("total") + strength * F.col("site_mean")) / (F.col("n") + strength)).alias("section_mean"),
    )
    same = F.col("site").eqNullSafe(F.col("_site")) & F.col("section").eqNullSafe(F.col("_section"))
    odds = F.col("evidence") + _logit(F.col("section_mean")) - float(np.log(overall / (1 - overall)))
    return scored.join(sections, same).select("doc_id", "site", "section", "evidence", "site_mean", "section_mean", (1 / (1 + F.exp(-odds))).alias("score"))


def document_quality(spark: SparkSession, tables_dir: str, max_labelled: int = 10_000) -> DataFrame:
    """Quality of all documents, and whether to keep them.

    The text classifier is fitted on ``max_labelled`` labelled documents at most, drawn by a hash of their ids.
    """
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    drawn = labels.where("doc_id is not null and quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id", "quality")), "doc_id").select("text", "quality").toLocalIterator()
    texts, good = [], []
    for text, quality in rows:
        texts.append(text)
        good.append(int(quality))
    return site_scores(docs, fit_evidence(texts, good)).withColumn("keep", F.col("score") >= 0.5)
