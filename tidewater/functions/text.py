"""Text cleaning and tokenising as column expressions.

The jobs define white space and word characters the way Python's ``re`` module does
(Unicode-aware), while Java regular expressions are ASCII by default.  The classes
below spell the Unicode sets out so that every expression runs inside the JVM:

* white space: tab to CR, the four information separators, NEL and every separator
  of category Z (space, no-break space, the ``U+2000`` family, line and paragraph
  separators, ideographic space);
* word character: any letter, any number, or underscore.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Contents of the Unicode white-space class, for splicing into other classes.
WS_CHARS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
WS = f"[{WS_CHARS}]"
NOT_WS = f"[^{WS_CHARS}]"
WORD_CHARS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARS}]"
NOT_WORD = f"[^{WORD_CHARS}]"
# A word boundary in the Unicode sense, written with look-arounds.
WORD_BOUNDARY = f"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"

LINK = f"http{NOT_WS}*"
# Everything except ASCII letters, digits, the apostrophe and white space.
SYMBOL = f"[^a-zA-Z0-9'{WS_CHARS}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_archive_text(c) -> Column:
    """Cleaning of archived posts before lexicon scoring.

    In order: a link (``http`` and the non-space run after it) becomes a space, CR and
    LF become spaces, ``&amp;`` becomes ``and``, the mis-decoded apostrophe ``â€™``
    becomes ``'``, and every remaining symbol is deleted.  Nothing is trimmed.
    """
    c = _col(c)
    c = F.regexp_replace(c, LINK, " ")
    c = F.regexp_replace(c, r"[\r\n]", " ")
    c = F.regexp_replace(c, "&amp;", "and")
    c = F.regexp_replace(c, "â€™", "'")
    return F.regexp_replace(c, SYMBOL, "")


def clean_stream_text(c) -> Column:
    """Cleaning of posts on their way to the live scorer.

    A link becomes a space, tab, CR and LF become spaces, and every symbol is deleted
    (so ``&amp;`` leaves ``amp``).  Nothing is trimmed.
    """
    c = _col(c)
    c = F.regexp_replace(c, LINK, " ")
    c = F.regexp_replace(c, r"[\t\r\n]", " ")
    return F.regexp_replace(c, SYMBOL, "")


def clean_training_text(c) -> Column:
    """Cleaning of annotated posts for model training.

    In order: a bracketed span (``[`` to the last ``]`` on its line) becomes a space; a
    link (``http://`` or ``https://`` to the last word boundary on its line) becomes a
    space; every non-word character becomes a space; a run of ASCII digits ending at a
    word boundary becomes a space; runs of white space collapse to one space.  ``(?d)``
    makes ``.`` stop only at LF, as a line is meant here.
    """
    c = _col(c)
    c = F.regexp_replace(c, r"(?d)\[.*\]", " ")
    c = F.regexp_replace(c, f"(?d)https?://.*{WORD_BOUNDARY}", " ")
    c = F.regexp_replace(c, NOT_WORD, " ")
    c = F.regexp_replace(c, f"[0-9]+(?!{WORD})", " ")
    return F.regexp_replace(c, f"{WS}+", " ")


def word_count(c) -> Column:
    """Number of white-space separated words."""
    return F.regexp_count(_col(c), F.lit(f"{NOT_WS}+")).cast("int")


def split_nonempty(c, pattern: str) -> Column:
    """Split on ``pattern`` and drop empty pieces."""
    return F.filter(F.split(_col(c), pattern), lambda x: x != "")


# Contractions the lexicon tokeniser splits after their third letter.
CONTRACTIONS = ["cannot", "gimme", "gonna", "gotta", "lemme", "wanna"]


def lexicon_tokens(c) -> Column:
    """Word tokens of cleaned text for lexicon lookup, case preserved.

    The text is split on white space; then ``n't``, ``'s``, ``'m``, ``'d``, ``'ll``,
    ``'re``, ``'ve`` and a final apostrophe are split off a word, and the words listed
    in ``CONTRACTIONS`` are split after their third letter.
    """
    c = _col(c)
    padded = F.concat(F.lit(" "), F.regexp_replace(c, f"{WS}+", " "), F.lit(" "))
    s = F.regexp_replace(padded, r"([^' ])('[sS]|'[mM]|'[dD]|') ", "$1 $2 ")
    s = F.regexp_replace(s, r"([^' ])('ll|'LL|'re|'RE|'ve|'VE|n't|N'T) ", "$1 $2 ")
    s = F.regexp_replace(
        s, r"(?i)(?<= )(can(?=not )|gim(?=me )|lem(?=me )|gon(?=na )|wan(?=na )|got(?=ta ))", "$1 "
    )
    return split_nonempty(s, " ")


def nonword_tokens(c) -> Column:
    """Lower-cased tokens split at every character other than ASCII letters, digits, ``_``."""
    return split_nonempty(F.lower(F.coalesce(_col(c), F.lit(""))), r"[^a-zA-Z0-9_]")


def whitespace_tokens(c) -> Column:
    """Lower-cased tokens split at runs of ASCII white space; punctuation stays."""
    return split_nonempty(F.lower(_col(c)), r"[ \t\n\x{0B}\f\r]+")


def letter_digit_words(c) -> Column:
    """Lower-cased words split at every character that is not a letter or digit."""
    return split_nonempty(F.lower(_col(c)), r"[^\p{L}\p{N}]+")


def hashtags(c) -> Column:
    """Distinct lower-cased hashtags: ``#`` followed by ASCII letters, digits or ``_``."""
    tags = F.regexp_extract_all(_col(c), F.lit(r"#([A-Za-z0-9_]+)"), 1)
    return F.array_distinct(F.transform(tags, lambda t: F.lower(F.concat(F.lit("#"), t))))


def trim_ws(c) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def starts_with_word_char(c) -> Column:
    return _col(c).rlike(f"^{WORD}")
