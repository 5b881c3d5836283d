"""Language identification by rank-order n-gram profiles.

A language's profile lists the most frequent letter n-grams (one to three letters, a run of
other characters counting as one boundary) of its labelled texts, most frequent first.  A
document is ranked the same way and takes the language whose profile has the smallest
out-of-place distance: the sum, over the document's n-grams, of how far each one's rank is
from its rank in the profile, with the profile's length for an n-gram that it lacks.

Texts that are null or hold no letters get the language ``und`` and the score 0.  Ties go to
the alphabetically first language.  With no labelled texts, every document is ``und``.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import add_columns, documents, map_rows

UNDETERMINED = "und"
PROFILE_LENGTH = 300
TRAINING_CHARS = 5_000_000  # of labelled text per language, about


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Lower-cased code point of every letter, 1 for every other character."""
    table = np.ones(0x110000, np.int64)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def ranked_ngrams(text: str, length: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The text's n-grams, or its ``length`` most frequent ones, as integers, and their counts.

    Most frequent first, ties by the n-gram.  Three code points of 21 bits fill an integer.
    """
    codes = _symbols()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not len(codes) or codes.max() == 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = np.concatenate(([1], codes, [1]))
    codes = codes[(codes != 1) | np.append(True, codes[:-1] != 1)]
    pairs = codes[:-1] << 21 | codes[1:]
    grams = np.sort(np.concatenate((codes[codes != 1], pairs, pairs[:-1] << 21 | codes[2:])))
    first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    counts = np.diff(first, append=len(grams))
    top = np.argsort(-counts, kind="stable")[:length]
    return grams[first[top]], counts[top]


def fit_profiles(
    docs: DataFrame, text: str = "text", lang: str = "lang", length: int = PROFILE_LENGTH,
    chars: int = TRAINING_CHARS, key: str = "doc_id",
) -> DataFrame:
    """Profiles (lang, gram, place from 0) learned from rows with a text and a language.

    A language with more than about ``chars`` characters of text is learned from a share of
    its rows, chosen by a hash of ``key``; the share is ``chars`` by the total.
    """
    known = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(
        F.col(key).alias("k"), F.col(lang).alias("lang"), F.col(text).alias("text")
    )
    shares = known.groupBy("lang").agg((F.lit(float(chars)) / F.sum(F.length("text"))).alias("share"))
    chosen = known.join(F.broadcast(shares), "lang").where(  # one row per language
        F.pmod(F.xxhash64(F.lit("profile"), "k"), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    )

    def count(rows):
        totals: dict[str, dict[int, int]] = {}
        for name, content in rows:
            held = totals.setdefault(name, {})
            for gram, n in zip(*(a.tolist() for a in ranked_ngrams(content))):
                held[gram] = held.get(gram, 0) + n
        for name, held in totals.items():
            for gram, n in held.items():
                yield name, gram, n

    counts = map_rows(chosen.select("lang", "text"), count, "lang string, gram long, n long", 50_000)
    ranks = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (
        counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(ranks) - 1).where(F.col("place") < length)
        .select("lang", "gram", "place")
    )


def identify(
    docs: DataFrame, profiles: DataFrame, keep: list[str], text: str = "text", length: int = PROFILE_LENGTH
) -> DataFrame:
    """The columns ``keep`` of every row with its lang_pred and score.

    The score is 1 less the distance as a share of the largest possible one.

    The profiles are collected: their size is ``length`` rows per language.
    """
    rows = profiles.collect()
    names = sorted({r["lang"] for r in rows})
    grams = np.array(sorted({r["gram"] for r in rows}), np.int64)
    places = np.full((len(names), len(grams) + 1), length, np.int64)
    for r in rows:
        places[names.index(r["lang"]), np.searchsorted(grams, r["gram"])] = min(r["place"], length)

    def predict(texts):
        for content in texts:
            top, _ = ranked_ngrams(content or "", length)
            if not len(top) or not names:
                yield UNDETERMINED, 0.0
                continue
            at = np.searchsorted(grams, top)
            at[(at == len(grams)) | (grams[np.minimum(at, len(grams) - 1)] != top)] = len(grams)
            found = places[:, at]
            apart = np.where(found < length, np.abs(found - np.arange(len(top))), length).sum(axis=1)
            best = int(apart.argmin())
            yield names[best], 1.0 - float(apart[best]) / (length * len(top))

    return add_columns(docs, text, predict, "lang_pred string, score double", keep)


def held_out_rows(key: str = "doc_id") -> Column:
    """A quarter of the documents, by checksum of their id, kept out of learning."""
    return F.crc32(F.col(key).cast("string")) % 4 == 2


def language_by_document_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents not held out."""
    docs = documents(spark, tables_dir)
    found = identify(docs, fit_profiles(docs.where(~held_out_rows())), ["doc_id"])
    return found.select("doc_id", held_out_rows().alias("held_out"), "lang_pred", "score")
