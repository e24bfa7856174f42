"""How far the wording of each source lies from that of the other sources of its language.

Every source gives each term a smoothed probability in whole billionths. The divergence of
two sources is the sum, over all terms, of the squared difference of their probabilities
divided by their total. Most terms occur in few sources, so a source is compared with all
others at once: first as if it used no term at all, then each of its terms is looked up in
an index from terms to sources, and the entries found there correct its row of sums.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arbora.session import read_table, reliable_checkpoint

#: Bytes that no term holds become spaces: ASCII without letters. A-Z become a-z.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
#: Different terms that a task counts before it passes them on.
_FLUSH = 200_000
#: Index entries that one task compares.
BLOCK_ENTRIES = 100_000


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, with its ``occurrences`` and the ``documents`` that hold it."""
    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("occurrences", pa.int64()), ("documents", pa.int64())])

    def rows(counts: dict, holders: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), found in counts.items():
            terms = pa.array(list(found), pa.binary()).cast(pa.string())
            columns = [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms, pa.array(found.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([holders[lang, source][t] for t in found], pa.int64())], schema=schema)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                terms, group = (text.as_py() or b"").translate(_TERM_BYTES).split(), (lang.as_py(), source.as_py())
                held -= len(counts[group])
                counts[group].update(terms)
                holders[group].update(set(terms))
                held += len(counts[group])
                if held > _FLUSH:
                    yield from rows(counts, holders)
                    counts, holders, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counts, holders)

    found = docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(count, "lang string, source string, term string, occurrences long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("occurrences").alias("occurrences"), F.sum("documents").alias("documents"))


def billionths(occurrences: str, total: str, terms: str) -> Column:
    """Smoothed probability in whole billionths, exact for counts of any size."""
    return F.expr(f"1 + (1000000000BD * ({occurrences} + 2)) div ({total} + 2 * {terms})")


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compared_sources(index: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Divergence of all pairs of sources over the terms of one block.

    ``index`` has a row ``(term, source, p)`` for each term that a source uses; ``sources``
    gives each source's probability ``unused`` of the terms that it does not use.
    """
    names, unused = sources.source.to_numpy(), sources.unused.to_numpy()
    peer = pd.Index(names).get_indexer(index.source)
    term, n_terms = pd.factorize(index.term)[0], index.term.nunique()
    order = np.lexsort((peer, term))
    peer, term, p = peer[order], term[order], index.p.to_numpy()[order]
    starts = np.searchsorted(term, np.arange(n_terms + 1))
    # Many terms of a source are equally frequent: distinct probabilities with their numbers.
    levels = pd.DataFrame({"peer": peer, "p": p}).value_counts(sort=False).reset_index()
    add = lambda at, values: np.bincount(at, values, len(names)).astype(np.int64)  # sums stay far below 2**53
    used = np.bincount(peer, minlength=len(names))
    by_source = np.split(np.argsort(peer, kind="stable"), np.cumsum(used)[:-1])
    out = []
    for k, own in enumerate(by_source):
        zero = unused[k]
        # As if the source used no term: its peers' terms against ``zero``.
        row = add(levels.peer, levels["count"] * divergence(levels.p.to_numpy(), zero)) + (n_terms - used) * divergence(unused, zero)
        # Its own terms, as if no peer used them.
        for value, n in zip(*np.unique(p[own], return_counts=True)):
            row += n * (divergence(value, unused) - divergence(zero, unused))
        # Where a peer does use the term, the entry in the index corrects both.
        lengths = starts[term[own] + 1] - starts[term[own]]
        at = np.arange(lengths.sum()) + np.repeat(starts[term[own]] - np.cumsum(lengths) + lengths, lengths)
        mine, theirs, other = np.repeat(p[own], lengths), p[at], unused[peer[at]]
        row += add(peer[at], divergence(mine, theirs) - divergence(mine, other) - divergence(zero, theirs) + divergence(zero, other))
        out.append(pd.DataFrame({"source": names[k], "item": names, "value": row})[names != names[k]])
    return pd.concat(out)


def source_divergence(docs: DataFrame, least_documents: int = 10, top_terms: int = 10, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Each source's distance from its peers, and the terms that set it apart from its language.

    Terms are runs of letters and non-ASCII characters in whole texts, with A-Z lower-cased;
    each language keeps those that ``least_documents`` of its documents hold. Rows of
    ``part`` "pair" give the divergence from every other source (``item``) of the language,
    rows of ``part`` "term" the ``top_terms`` terms that the source uses more than the
    language, by their share of the divergence from it. ``rank`` counts from 1 by falling
    ``value``, then by ``item``.

    Null texts, languages and sources count as empty ones, and every row is a document,
    repeated ones included. A source without any kept term is still compared; in a language
    without kept terms all values are 0. Other columns are ignored, and an empty table gives
    an empty one.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    in_language = [f"sum({n}) over (partition by lang, term) as {name}" for n, name in (("documents", "holders"), ("occurrences", "overall"))]
    kept = term_counts(docs).selectExpr("*", *in_language).where(F.col("holders") >= least_documents).select("lang", "source", "term", "occurrences", "overall")
    kept = reliable_checkpoint(kept)
    languages = kept.groupBy("lang", "term").agg(F.first("overall").alias("overall")).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("overall").alias("all_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0, ["total", "terms", "all_total"])
    groups = reliable_checkpoint(groups.withColumn("unused", F.when(F.col("terms") > 0, billionths("0", "total", "terms"))))
    entries = kept.join(groups, ["lang", "source"]).withColumn("p", billionths("occurrences", "total", "terms"))

    sizes = kept.groupBy("lang").agg(F.ceil(F.count("*") / block_entries).cast("int").alias("blocks"))
    index = entries.join(sizes, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "term", "source", "p")
    sources = groups.join(sizes, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "unused")

    def compare(key: tuple, block: pd.DataFrame, peers: pd.DataFrame) -> pd.DataFrame:
        found = compared_sources(block, peers) if len(block) else pd.DataFrame(columns=["source", "item", "value"])
        return found.assign(lang=key[0])[["lang", "source", "item", "value"]]

    parts = index.groupBy("lang", "block").cogroup(sources.groupBy("lang", "block")).applyInPandas(compare, "lang string, source string, item string, value long")
    peers = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = peers.join(sums, ["lang", "source", "item"], "left").fillna(0, ["value"]).withColumn("part", F.lit("pair"))

    share = F.expr("((p - q) * (p - q)) div (p + q)")
    terms = entries.withColumn("q", billionths("overall", "all_total", "terms")).where("p > q").select("lang", "source", F.col("term").alias("item"), share.alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    return pairs.withColumn("rank", F.row_number().over(best)).select(columns).union(ranked.select(columns))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents within each language."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
