"""Token counts of texts without token ids.

Texts are cut at white space into pre-tokens. The tokenizer counts the pieces of each
distinct pre-token once; a document's count is the sum over its pre-tokens' frequencies.
This equals encoding the whole text for tokenizers that never join text across white
space and drop it.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arbora.llm.shingles import slices
from arbora.session import read_table, shared_dir

#: Texts of these characters, without special-token brackets, count the same in lower case.
_NOT_PLAIN = re.compile(r"[^\x00-ž]|<\|")
_SPACE = re.compile(r"[ \t\n\r\f\v]+")


def pretokens(text: str | None, lower: bool) -> Counter[str]:
    """Frequencies of a text's pre-tokens; a comma or full stop that ends a plain word stands alone."""
    text = text or ""
    if lower and not _NOT_PLAIN.search(text):
        text = text.lower()
    found = Counter(_SPACE.split(text))
    found.pop("", None)
    return found


def _apart(word: str) -> tuple[str, ...]:
    # Some capitals gain a mark in lower case, which joins the punctuation after it.
    return (word[:-1], word[-1]) if word[-1] in ".," and word[:-1].lower().isalpha() else (word,)


def _tokenizer(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pieces(path: str):
    """Arrow function that counts the pieces of each word."""

    @F.arrow_udf("int")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _tokenizer(path)
        for words in batches:
            found = tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)
            yield pa.array([len(x) for x in found], pa.int32())

    return count


def frequent_pretokens(docs: DataFrame, lower: bool, parts: int = 500_000, most: int = 250_000) -> DataFrame:
    """Pre-tokens that make up a ``parts``-th of some task's text or more, the commonest ``most`` at most.

    Each task reports only words above that share of its own words, so it sends ``parts``
    rows at most; no word above the share in the whole table can be missed.
    """

    def common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in slices(batches, "text"):
            for text in batch.column("text").to_pylist():
                found.update(pretokens(text, lower))
                if len(found) > 2 * most:
                    found = Counter(dict(found.most_common(most)))
        least = max(2, sum(found.values()) // parts)
        rows = [(w, n) for w, n in found.items() if n >= least]
        yield pa.RecordBatch.from_pydict({"word": [w for w, _ in rows], "n": [n for _, n in rows]}, schema)

    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])
    found = docs.select("text").mapInArrow(common, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)


def count_tokens(docs: DataFrame, tokenizer_file: str, lower: bool = True) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole text.

    ``lower`` says that the tokenizer ignores case. Counts of the most frequent pre-tokens,
    whose number is bounded, go to every task; a document's other pre-tokens are joined by
    word with the counts of the distinct ones. Null and empty texts have no tokens. Repeated
    rows and ids are kept as they are; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    common = frequent_pretokens(docs, lower).select("word", _pieces(tokenizer_file)("word").alias("pieces"))
    known = spark.sparkContext.broadcast(dict(map(tuple, common.toLocalIterator())))
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_bytes", pa.int64()), ("counted", pa.int64()), ("word", pa.string()), ("n", pa.int32())])

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A first row for each document, with what the common words add up to, then its other words."""
        pieces = known.value
        for batch in slices(batches, "text"):
            columns: tuple[list, ...] = ([], [], [], [], [], [])
            for doc_id, key, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text_hash", "text"))):
                counted, others = 0, Counter()
                for word, n in pretokens(text, lower).items():
                    if (k := pieces.get(word)) is not None:
                        counted += n * k
                        continue
                    for part in _apart(word):
                        if (k := pieces.get(part)) is not None:
                            counted += n * k
                        else:
                            others[part] += n
                size = len(others)
                columns[0].extend([doc_id] * (size + 1))
                columns[1].extend([key] * (size + 1))
                columns[2].extend([len((text or "").encode()), *[None] * size])
                columns[3].extend([counted, *[None] * size])
                columns[4].extend([None, *others])
                columns[5].extend([None, *others.values()])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    path = shared_dir(spark, "pretokens")
    keyed = docs.withColumn("text_hash", F.xxhash64("text"))
    keyed.mapInArrow(rest, "doc_id long, text_hash long, n_bytes long, counted long, word string, n int").write.parquet(path)
    rows = spark.read.parquet(path)
    words = rows.where("word is not null")
    distinct = words.select("word").distinct().select("word", _pieces(tokenizer_file)("word").alias("pieces"))
    rare = words.join(distinct, "word").select("doc_id", "text_hash", "n_bytes", (F.col("n") * F.col("pieces")).cast("long").alias("counted"))
    every = rows.where("word is null").select(rare.columns).union(rare)
    sums = every.groupBy("doc_id", "text_hash").agg(F.count("n_bytes").alias("copies"), F.max("n_bytes").alias("n_bytes"), F.sum("counted").alias("counted"))
    total = F.expr("counted div copies").alias("n_tokens")
    return sums.select("doc_id", "n_bytes", total, F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy")).drop("_copy")


def token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Token counts of all documents, and whether each is longer than a context of ``limit`` tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read_table(spark, tables_dir, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
