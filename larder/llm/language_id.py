"""Language identification by rank-order n-gram profiles.

A language's profile is its most frequent letter n-grams in rank order.  A document's
own most frequent n-grams are compared with each profile: every n-gram costs the
distance between its two ranks, or the profile's length where the profile lacks it.
The language with the smallest sum wins; equal sums go to the first name in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.words import by_slice, table_path
from larder.workspace import materialize

#: N-grams in a profile.
PROFILE_SIZE = 400
#: Expected number of training documents for each language; profiles settle far below it.
TRAINING_ROWS = 2_000
UNKNOWN = "und"
#: Letters are looked up below this code point and tested one by one from there on.
COMMON_CHARS = 0x3000


def letter_table() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(COMMON_CHARS)])


def ngram_counts(text: str | None, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of one to three characters, packed as integers, and their counts.

    Words are runs of letters in lower case; a space stands before and after each.
    """
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters[np.minimum(chars, COMMON_CHARS - 1)]
    rare = np.flatnonzero(chars >= COMMON_CHARS)
    is_letter[rare] = [chr(c).isalpha() for c in chars[rare].tolist()]
    if not is_letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    line = np.concatenate(([32], np.where(is_letter, chars, 32), [32])).astype(np.int64)
    line = line[np.concatenate(([True], (line[1:] != 32) | (line[:-1] != 32)))]
    pairs = (line[:-1] << 21) | line[1:]
    triples = (pairs[:-1] << 21) | line[2:]
    grams = np.concatenate((line[line != 32], pairs, triples[line[1:-1] != 32]))
    return np.unique(grams, return_counts=True)


def fit_profiles(spark: SparkSession, labelled: DataFrame) -> dict[str, np.ndarray]:
    """Profiles of every language in ``labelled`` (text, lang), most frequent n-gram first.

    Learns from about ``TRAINING_ROWS`` rows of each language, chosen by a hash of the
    text.  Rows without text or language are left out; an empty table gives no profile.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return {}
    share = F.create_map(
        *[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, TRAINING_ROWS / n))]
    )
    million = 1_000_000
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(million)) < share[F.col("lang")] * million)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()
        for batch in batches:
            found: dict[str, list] = {}
            for text, lang in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                found.setdefault(lang, []).append(ngram_counts(text, letters))
            for lang, parts in found.items():
                grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in parts]), len(grams))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n.astype(np.int64))],
                    ["lang", "gram", "n"],
                )

    counts = materialize(
        chosen.mapInArrow(count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        spark,
        "language-ngrams",
    )
    profiles = {}
    for lang in sorted(sizes):
        top = counts.where(F.col("lang") == lang).orderBy(F.desc("n"), "gram").limit(PROFILE_SIZE)
        profiles[lang] = np.array([r["gram"] for r in top.select("gram").collect()], np.int64)
    return profiles


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``score`` is 1 when the document's n-grams stand exactly as in the profile and 0 when
    the profile has none of them.  A null text, a text without letters, or no profiles at
    all give ``und`` and 0.  Repeated rows are each answered.
    """
    langs = sorted(profiles)
    known = np.unique(np.concatenate([profiles[x] for x in langs])) if langs else np.empty(0, np.int64)
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int64)
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = letter_table()

        def one(text: str | None) -> tuple[str, float]:
            grams, counts = ngram_counts(text, letters)
            if not len(grams) or not len(known):
                return UNKNOWN, 0.0
            top = grams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
            at = np.searchsorted(known, top)
            at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
            theirs = ranks[at]
            apart = np.abs(theirs - np.arange(len(top))[:, None])
            apart[theirs < 0] = PROFILE_SIZE
            total = apart.sum(axis=0)
            best = int(total.argmin())
            return langs[best], 1.0 - float(total[best]) / (PROFILE_SIZE * len(top))

        def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = [one(t) for t in batch[1].to_pylist()]
            return pa.RecordBatch.from_arrays(
                [batch[0], pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

        yield from by_slice(rows)(batches)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double"
    )


def held_out(folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that no model learns from; a null id does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(True))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    Returns doc_id, held_out (the document was kept from training), lang_pred, score.
    """
    docs = spark.read.parquet(table_path(root, "documents"))
    profiles = fit_profiles(spark, docs.where(~held_out(5, 0)))
    return identify_languages(docs, profiles).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score"
    )
