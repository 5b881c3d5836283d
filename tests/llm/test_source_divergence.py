"""The source divergence audit against exact integer arithmetic on small made-up rows."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tidewater.llm.source_divergence import audit_sources, count_terms, price_pairs


def divergence(p, q):
    return (p - q) ** 2 // q


def direct_audit(rows, ranks):
    count, documents, out = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        count[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    for lang, found in documents.items():
        kept = [t for t, n in found.items() if n >= 3]
        held = {s: c for (name, s), c in count.items() if name == lang}
        held[None] = sum(held.values(), Counter())  # the whole language
        share = {}
        for s, c in held.items():
            size = sum(c[t] for t in kept) + len(kept)
            share[s] = {t: 1 + 10**9 * (c[t] + 1) // size for t in kept}
        whole = share.pop(None)
        for s, own in share.items():
            pairs = [(-sum(divergence(own[t], q[t]) for t in kept), o.encode(), o) for o, q in share.items() if o != s]
            marks = [(-divergence(own[t], whole[t]), t.encode(), t) for t in kept if held[s][t] and own[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:ranks])):
                out |= {(lang, s, part, item, -value, i) for i, (value, _, item) in enumerate(found, 1)}
    return out


def test_audit_against_direct_count(spark):
    draw = random.Random(7)
    words = ["The", "the", "été", "x", "Zürich", "a1b", "don't", "漢字", "\x7f", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [
        (draw.choice(["en", "de", None]), draw.choice(["one", "two", "three", "", None]), " ".join(draw.choices(words, k=draw.randint(0, 30))))
        for _ in range(150)
    ]
    rows += [("en", "bare", None), ("en", "bare", "1 2 3"), ("fr", "alone", "too few"), ("fr", "other", "")]
    rows += [("en", "hot", "x " * 5000)] * 3
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "lang string, source string, text string, item string")
    for block_terms in (4096, 3):
        got = [tuple(r) for r in audit_sources(docs, block_terms, term_ranks=7).collect()]
        assert len(got) == len(set(got))
        assert set(got) == direct_audit(rows, 7)


def test_quadtree_prices_equal_a_full_matrix():
    draw = np.random.default_rng(3)
    for height, width, filled in ((1, 1, 1.0), (5, 40, 0.1), (17, 3, 0.3), (9, 200, 0.02)):
        rest = draw.integers(1, 1000, height)
        used = draw.random((height, width)) < filled
        used[0, width - 1] = True
        shares = np.where(used, draw.integers(1, 10**9, (height, width)), rest[:, None])
        rows, terms = np.nonzero(used)
        want = [[sum(divergence(int(p), int(q)) for p, q in zip(a, b)) for b in shares] for a in shares]
        assert price_pairs(rest, rows, terms, shares[rows, terms]).tolist() == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert audit_sources(docs).count() == 0


def test_counts_of_a_term_meet_in_one_shuffle(spark):
    docs = spark.createDataFrame([("en", "one", "a b"), ("en", "two", "a")], "lang string, source string, text string")
    by_term = count_terms(docs).groupBy("lang", "term").sum("n")
    assert {tuple(r) for r in by_term.collect()} == {("en", "a", 2), ("en", "b", 1)}
    assert by_term._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange ") == 1
