"""Column expressions over status objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.text import letter_digit_words


def full_text() -> Column:
    """The full text of a status: the extended text, else ``full_text``, else ``text``."""
    return F.coalesce(F.col("extended_tweet.full_text"), F.col("full_text"), F.col("text"))


def or_none(c) -> Column:
    """Render a missing value as the text ``'None'``; other values are cast to text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit("None"))


def lon() -> Column:
    return F.try_element_at(F.col("coordinates.coordinates"), F.lit(1))


def lat() -> Column:
    return F.try_element_at(F.col("coordinates.coordinates"), F.lit(2))


def is_original_in(lang: str = "en") -> Column:
    """An original post (neither a repost nor a reply) in the given language."""
    return (
        (F.col("lang") == F.lit(lang))
        & F.col("retweeted_status").isNull()
        & F.col("in_reply_to_status_id").isNull()
    )


def phrase_words(phrase: str) -> list[str]:
    """The words of a tracked phrase, split as texts are (letters and digits only)."""
    import re

    return [w for w in re.split(r"[\W_]+", phrase.lower()) if w]


def matches_any_phrase(text: Column, phrases) -> Column:
    """True when, for some phrase, every word of it occurs among the words of ``text``."""
    words = letter_digit_words(text)
    cond = F.lit(False)
    for phrase in phrases:
        ws = phrase_words(phrase)
        if not ws:
            continue
        each = F.lit(True)
        for w in ws:
            each = each & F.array_contains(words, F.lit(w))
        cond = cond | each
    return F.coalesce(cond, F.lit(False))


def tracked(phrases=("global warming",), langs=("en",)) -> Column:
    """Status filter of the tracking stream: a listed language and a matching phrase."""
    return F.col("lang").isin(list(langs)) & matches_any_phrase(full_text(), phrases)
