"""Edge cases of the text expressions, and property checks against Python's ``re``."""

import re
from datetime import datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions import text as tx
from tidewater.operators.places import with_country


def _one(spark, fn, value):
    return spark.createDataFrame([(value,)], "t string").select(fn("t")).first()[0]


def _py_archive(t):
    t = re.sub(r"http[^\s]*", " ", t)
    t = re.sub(r"[\n\r]", " ", t)
    t = t.replace("&amp;", "and").replace("â€™", "'")
    return re.sub(r"[^a-zA-Z0-9'\s]", "", t)


def _py_stream(t):
    t = re.sub(r"http[^\s]*", " ", t)
    t = re.sub(r"[\n\t\r]", " ", t)
    return re.sub(r"[^a-zA-Z0-9'\s]", "", t)


def test_cleaning_edge_cases(spark):
    assert _one(spark, tx.clean_archive_text, "R&amp;D back-end http://x.y/z") == "RandD backend  "
    assert _one(spark, tx.clean_stream_text, "R&amp;D back-end http://x.y/z") == "RampD backend  "
    assert _one(spark, tx.clean_archive_text, "it’s it's café") == "its it's caf"


# Made-up text mixing words, links, entities, Unicode spaces, emoji and mojibake.
PIECES = st.sampled_from(
    ["word", "Café", " ", "\t", "\n", "\r", " ", " ", "　", "\x1c", "\x85", "http://a.b/c?d",
     "https", "&amp;", "â€™", "'", "’", "😀", "#tag", "@user", "[x]", "co2", "12", "_", "-", ".", "é"]
)
TEXTS = st.lists(PIECES, max_size=12).map("".join)


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_cleaning_matches_python_re(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t",
        tx.clean_archive_text("t").alias("a"),
        tx.clean_stream_text("t").alias("s"),
        tx.word_count("t").alias("w"),
    ).collect()
    for r in got:
        assert r.a == _py_archive(r.t)
        assert r.s == _py_stream(r.t)
        assert r.w == len(r.t.split())


@settings(max_examples=40, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_tracking_words_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", tx.letter_digit_words("t").alias("w")).collect()
    for r in got:
        assert r.w == [w for w in re.split(r"[\W_]+", r.t.lower()) if w]


def test_lexicon_tokens_split_contractions(spark):
    got = _one(spark, tx.lexicon_tokens, "I can't   gonna cannot dogs' it's")
    assert got == ["I", "ca", "n't", "gon", "na", "can", "not", "dogs", "'", "it", "'s"]


def test_country_rules(spark):
    aliases = spark.createDataFrame([("Canada", "Canada"), ("Halifax", "Canada"), ("UK", "United Kingdom")],
                                    "alias string, country string")
    df = spark.createDataFrame(
        [("Halifax, Canada",), ("the moon",), (None,), ("",), (" uk , nowhere",), ("canada, UK",)], "loc string"
    )
    got = [r.country for r in with_country(df, aliases, "loc", "country").collect()]
    assert got == ["Canada", "Other", "None", "Other", "United Kingdom", "United Kingdom"]


def test_utc_fields_ignore_session_time_zone(spark):
    from tidewater.functions.clock import utc_date, utc_hour

    df = spark.createDataFrame([(datetime(2026, 3, 1, 23, 45, 10),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Kolkata", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            r = df.select(
                F.date_format(utc_hour("ts"), "yyyy-MM-dd HH:mm").alias("h"),
                utc_date("ts").cast("string").alias("d"),
                F.unix_seconds(utc_hour("ts")).alias("s"),
            ).first()
            assert r.d == "2026-03-01"
            assert r.s % 3600 == 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _py_training(t):
    t = re.sub(r"\[.*\]", " ", t)
    t = re.sub(r"https?://.*\b", " ", t)
    t = re.sub(r"\W", " ", t)
    t = re.sub(r"[0-9]+\b", " ", t)
    return re.sub(r"\s+", " ", t)


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.lists(TEXTS, min_size=1, max_size=20))
def test_training_clean_and_word_start_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        "t", tx.clean_training_text("t").alias("c"), tx.starts_with_word_char("t").alias("w")
    ).collect()
    for r in got:
        assert r.c == _py_training(r.t)
        assert r.w == bool(re.match(r"\w", r.t))
