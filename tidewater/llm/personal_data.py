"""Find personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  Each distinct
value is an entity to protect.  Replacing it is not enough where the words around it tell whose it
is, so all texts together show how much each nearby word discloses about an entity:

* an entity found in n of N documents holds log2(N / n) bits of information;
* a word discloses their pointwise mutual information, log2(N * both / (n * with the word)).

A word that discloses at least ``LEAST_SHARE`` of an entity's information is replaced by a more
general one near that entity: a number or a name by its class, others by nothing.

Few sightings prove nothing, and copies of a text are one sighting.  So the pair must be seen
after and before ``LEAST_SETTINGS`` different settings (the words at some distance on either side,
if the text has any there), and on one side those must be at least ``LEAST_VARIETY`` of the
documents with the pair.

Positions count code points from 0, ends exclusive.  A null text is read as empty.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import add_columns, documents, map_rows
from tidewater.workspace import checkpoint_root

PATTERN_KINDS = ("email", "ip", "card", "phone")
WORD_KINDS = ("number", "name", "word")
REACH = 12  # words on either side of an entity
SETTING = 3  # words beyond those, on either side
LEAST_SHARE = 0.8
LEAST_SETTINGS = 5
LEAST_VARIETY = 0.6
_FILTER_BITS = 1 << 22
_HELD_WORDS = 500_000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^\W_]+")
SPANS = "array<struct<start: int, place: int, end: int, kind: string>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address begins with the characters allowed before its @, as far back as they go."""
    free = 0  # neither an address nor an @ before here
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _ips(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers up to 255 at a time from each chain of numbers joined by dots."""
    for chain in _DOTTED.finditer(text):
        parts = chain[0].split(".")
        start = chain.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i : i + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of the kind, end) of all personal data in the text, in order."""
    found = [(a, 0, b) for a, b in _emails(text)]
    found += [(a, 1, b) for a, b in _ips(text)]
    for m in _CARD.finditer(text):
        if 14 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def _sightings(text: str, spans: list[tuple[int, int, int]]) -> Iterator[tuple]:
    """(entity, word, before, after, new, start, place, end) for the words near each entity.

    ``new`` is 1 for a pair's first sighting in the text.  The empty word stands for the entity.
    """
    pieces, at = [], 0
    for start, _, end in spans:
        pieces += [text[at:start], " " * (end - max(at, start))]
        at = max(at, end)
    words = [(m.start(), m[0], m.end()) for m in _WORD.finditer("".join([*pieces, text[at:]]))]
    seen = set()
    for start, place, end in spans:
        value = text[start:end].lower() if place < 2 else _digits(text[start:end])
        entity = f"{PATTERN_KINDS[place]}:{value}"
        middle = bisect_left(words, (start,))
        low, high = max(0, middle - REACH), middle + REACH
        edges = words[max(0, low - SETTING) : low], words[high : high + SETTING]
        settings = [zlib.crc32(" ".join(w for _, w, _ in edge).encode()) if edge else None for edge in edges]
        for begin, word, stop in [(0, "", 0), *words[low:high]]:
            pair = entity, word.lower()
            kind = 0 if word.isdigit() else 1 if word[:1].isupper() else 2
            yield *pair, *settings, int(pair not in seen), begin, len(PATTERN_KINDS) + kind, stop
            seen.add(pair)


def _marked(words: DataFrame) -> np.ndarray:
    """A fixed number of bits, with one set for the checksum of each word."""
    place = F.crc32("word") % _FILTER_BITS
    rows = words.select(F.floor(place / 32).cast("int").alias("at"), (place % 32).cast("int").alias("bit"))
    bits = np.zeros(_FILTER_BITS // 32, np.int64)
    for r in rows.groupBy("at").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")).collect():
        bits[r["at"]] = r["bits"]
    return np.unpackbits(bits.astype("<u4").view(np.uint8), bitorder="little").astype(bool)


def count_documents(docs: DataFrame, wanted: np.ndarray, text: str) -> DataFrame:
    """(word, docs): documents with each word whose checksum is marked in ``wanted``."""

    def count(rows):
        held: Counter = Counter()
        for (content,) in rows:
            for word in set(_WORD.findall((content or "").lower())):
                if wanted[zlib.crc32(word.encode()) % _FILTER_BITS]:
                    held[word] += 1
            if len(held) > _HELD_WORDS:
                yield from held.items()
                held.clear()
        yield from held.items()

    return map_rows(docs.select(text), count, "word string, docs long", 20_000).groupBy("word").agg(F.sum("docs").alias("docs"))


def disclosing_words(docs: DataFrame, sightings: DataFrame, text: str = "text") -> DataFrame:
    """(entity, word, share): words that disclose at least ``LEAST_SHARE`` of an entity's information."""
    pairs = sightings.groupBy("entity", "word").agg(
        F.sum("new").alias("both"), *[F.nullif(F.count_distinct(c), F.lit(0)).alias(c) for c in ("before", "after")]
    )
    enough = (F.least("before", "after") >= LEAST_SETTINGS) & (
        F.greatest("before", "after") >= LEAST_VARIETY * F.col("both")
    )
    pairs = pairs.where(enough | (F.col("word") == "")).checkpoint()
    likely = pairs.where("word != ''")
    entities = pairs.where("word = ''").select("entity", F.col("both").alias("n"))
    total = F.lit(float(docs.count()))
    known = total / F.col("n")
    told = total * F.col("both") / (F.col("n") * F.col("docs"))
    found = likely.join(count_documents(docs, _marked(likely), text), "word").join(entities, "entity")
    return found.where(known > 1).select("entity", "word", (F.log2(told) / F.log2(known)).alias("share")).where(
        F.col("share") >= LEAST_SHARE
    )


def find_personal_data(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, with ``base_spans`` and all ``personal_spans``.

    Spans are (start, place of the kind, end, kind), ordered by start and then kind.  The base
    ones are those of the patterns.
    """
    checkpoint_root(docs.sparkSession)
    kinds = PATTERN_KINDS + WORD_KINDS

    def describe(texts: list[str | None]) -> Iterator[tuple]:
        for content in texts:
            spans = pattern_spans(content or "")
            yield [(a, k, b, kinds[k]) for a, k, b in spans], list(_sightings(content, spans)) if spans else []

    near = "array<struct<entity: string, word: string, before: long, after: long, new: long, start: int, place: int, end: int>>"
    packed = docs.select(F.struct(*keep).alias("kept"), text)  # whatever the kept columns are called
    found = add_columns(packed, text, describe, f"spans {SPANS}, near {near}", ["kept"])
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    sightings = found.select("row", F.inline("near"))
    telling = sightings.join(disclosing_words(docs, sightings, text), ["entity", "word"])
    kind = F.element_at(F.array(*map(F.lit, kinds)), F.col("place") + 1)
    more = telling.groupBy("row").agg(F.collect_set(F.struct("start", "place", "end", kind.alias("kind"))).alias("more"))
    every = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(SPANS))))
    return found.join(more, "row", "left").select(
        *[F.col("kept")[c].alias(c) for c in keep], F.col("spans").alias("base_spans"), every.alias("personal_spans")
    )


def sanitise(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data and numbers and names that disclose it replaced by their kind.

    Other disclosing words are removed.
    """
    found = find_personal_data(docs, docs.columns, text)
    content = F.col("content")

    def step(state: Column, x: Column) -> Column:
        between = F.substring(content, state["at"] + 1, x["start"] - state["at"])
        mark = F.when(x["kind"] == WORD_KINDS[-1], "").otherwise(F.concat(F.lit("["), x["kind"], F.lit("]")))
        new = x["start"] >= state["at"]
        return F.struct(
            F.greatest(state["at"], x["end"]).alias("at"),
            F.when(new, F.concat(state["out"], between, mark)).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate("spans", start, step, lambda s: F.concat(s["out"], F.substring(content, s["at"] + 1, F.length(content))))
    packed = found.select(F.struct(*docs.columns).alias("kept"), F.col(text).alias("content"), F.col("personal_spans").alias("spans"))
    return packed.select(*[clean.alias(c) if c == text else F.col("kept")[c].alias(c) for c in docs.columns])


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _counted(kind: str) -> Column:
    return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts per pattern, a digest of their spans, and all spans."""
    found = find_personal_data(documents(spark, tables_dir), ["doc_id"])
    return found.select(
        "doc_id", *map(_counted, PATTERN_KINDS), F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("personal_spans").alias("spans")
    )
