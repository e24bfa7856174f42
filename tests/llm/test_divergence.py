"""Divergence of sources against a plain computation, term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from arbora.llm.divergence import source_divergence


def plain_divergence(docs: list[tuple], least: int, top: int) -> list[tuple]:
    """Every pair of sources over every kept term; ``docs`` are rows of text, language and source."""
    counts, holders, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms, lang, source = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower), lang or "", source or ""
        counts[lang, source].update(terms)
        holders[lang].update(set(terms))
        groups[lang].add(source)
    far, out = lambda p, q: (p - q) ** 2 // (p + q), []
    for lang, sources in groups.items():
        kept = [t for t, n in holders[lang].items() if n >= least]
        overall = sum((counts[lang, s] for s in sources), Counter())

        def share(found: Counter) -> dict[str, int]:
            total = sum(found[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (found[t] + 2) // total for t in kept}

        q, shares = share(overall), {s: share(counts[lang, s]) for s in sources}
        for s, p in shares.items():
            pairs = sorted((-sum(far(p[t], shares[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((-far(p[t], q[t]), t.encode()) for t in kept if counts[lang, s][t] and p[t] > q[t])[:top]
            out += [(lang, s, part, item.decode(), -value, k + 1) for part, found in (("pair", pairs), ("term", terms)) for k, (value, item) in enumerate(found)]
    return sorted(out)


def test_equals_all_pairs_over_all_terms(spark):
    rng = random.Random(5)
    words = ["the", "The", "été", "漢字", "a1b", "x-y", "Ä", "\x80", "￿", "\U0001f600", *(f"w{'abcdefghij'[k % 10]}{'abcdefghij'[k // 10]}" for k in range(60))]
    rows = [(" ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=rng.choice([0, 3, 40, 400]))), rng.choice(["en", "en", "de", None]), rng.choice(["s1", "s2", "s3", None])) for _ in range(120)]
    rows += [("lonely", "fr", "s1"), (None, "fr", "s2"), ("many " * 30_000, "en", "s4"), ("", "", ""), ("1 2 3", "de", "s5"), rows[0], rows[0]]
    docs = spark.createDataFrame([(k, *r, "extra") for k, r in enumerate(rows)], "doc_id long, text string, lang string, source string, term string")
    for entries in (20, 100_000):  # many blocks, then one for each language
        found = source_divergence(docs, least_documents=4, block_entries=entries)
        assert sorted(map(tuple, found.collect())) == plain_divergence(rows, 4, 10)
    assert source_divergence(docs.where("false")).count() == 0
