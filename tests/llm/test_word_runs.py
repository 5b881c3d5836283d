"""Periodic runs of words against a direct search, on small made-up texts."""

import hashlib
import random

from tidewater.llm.word_runs import find_word_runs, summarise_runs


def direct_runs(words):
    """(start, length, period) by comparing every word with the one a period later."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repeating(draw):
    words = [str(draw.randrange(draw.choice([1, 2, 3, 50]))) for _ in range(draw.choice([1, 7, 40, 150]))]
    start = draw.randrange(len(words))
    period = 1 + (len(words) - start) // draw.randint(3, 9)
    return [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]


def test_runs_and_collapsed_texts_against_direct_search(spark):
    draw = random.Random(4)
    texts = [" ".join(repeating(draw)) for _ in range(300)]
    texts += ["", " \t\n", "one", "a b " * 7, "x\x0by\x0c" * 9, "w " * 100_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, runs_before string")
    for r in find_word_runs(docs, ["doc_id", "runs_before"]).collect():
        words = [w for w in texts[r.doc_id].encode().split()]
        want = direct_runs(words) if len(words) < 1000 else [(0, len(words), 1)]
        assert sorted(map(tuple, r.runs)) == want
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert r.runs_before == "kept"


def test_summary_names_the_longest_run(spark):
    texts = ["a b " * 4 + "c " * 8 + "end", None, "no repeats here"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    one, two, three = summarise_runs(find_word_runs(docs, ["doc_id"])).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 0, 8, 2, 4000)
    assert one.runs_sha256 == hashlib.sha256(b"0,8,2\n8,8,1\n").hexdigest()
    assert one.collapsed_sha256 == hashlib.sha256(b"a b c end").hexdigest()
    assert (two.n_runs, two.start, two.exponent_milli) == (0, None, None)
    assert two.collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert three.collapsed_sha256 == hashlib.sha256(b"no repeats here").hexdigest()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert summarise_runs(find_word_runs(docs, ["doc_id"])).count() == 0
