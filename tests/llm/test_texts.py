"""Text operators against brute force, library calls and held-out labels, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tidewater.llm import byte_bpe, components, language_id, ngram_join, packing, quality, secret_scan

SCHEMA = "doc_id long, text string, lang string, score string"
FOLDER = os.environ["TOKENIZER_DIR"]
WORDS = {
    "en": "the quick brown fox jumps over lazy dogs while they sleep under green trees".split(),
    "de": "der schnelle braune fuchs springt über faule hunde während sie schlafen müssen".split(),
}


def rows(spark, texts, langs=None):
    """Documents with a column whose name clashes with an output column."""
    return spark.createDataFrame([(i, t, (langs or {}).get(i), "x") for i, t in enumerate(texts)], SCHEMA)


def prose(lang, seed, n=40):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=n))


def test_language_of_held_out_texts(spark):
    langs = {i: ("en", "de")[i % 2] for i in range(40)}
    docs = rows(spark, [prose(langs[i], i) for i in range(40)] + [None, "", "123 !?"], langs)
    profiles = language_id.fit_profiles(docs.where("doc_id < 20"))
    found = {r.doc_id: r for r in language_id.identify(docs, profiles, docs.columns).collect()}
    assert all(found[i].lang_pred == langs[i] for i in range(40))
    assert [(found[i].lang_pred, found[i].score) for i in (40, 41, 42)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_language_without_training_rows(spark):
    docs = rows(spark, ["some text"])
    assert language_id.identify(docs, language_id.fit_profiles(docs), ["doc_id"]).first().lang_pred == "und"


def test_long_texts_encode_as_whole_ones():
    encoding = byte_bpe.load_encoding(os.path.join(FOLDER, byte_bpe.RANK_FILE))
    draw = random.Random(3)
    parts = ["a", "'s", " ", "  ", "\n", "\xa0", "12", "!?", "é", "don't"]
    for _ in range(500):
        text = "".join(draw.choices(parts, k=draw.randint(0, 60)))
        assert byte_bpe.encode(encoding, text, 7) == encoding.encode_ordinary(text)
    for text in ("a" + " " * 5000 + "b", " " * 3000 + "\n12", "\n" * 4000 + "'s"):
        assert byte_bpe.encode(encoding, text) == encoding.encode_ordinary(text)


def test_byte_bpe_round_trip(spark):
    texts = ["plain words", "", None, "<|endoftext|> é 漢字 🙂", "x" * 5000, "y" + " " * 1_500_000 + "z"]
    ranks = os.path.join(FOLDER, byte_bpe.RANK_FILE)
    encoded = byte_bpe.encode_texts(rows(spark, texts), ranks, ["doc_id"])
    decoded = {r.doc_id: bytes(r.data) for r in byte_bpe.decode_ids(encoded, ranks).collect()}
    assert decoded == {i: (t or "").encode() for i, t in enumerate(texts)}
    for r in byte_bpe.round_trip_digests(rows(spark, texts), ranks, ["doc_id"]).collect():
        assert r.decoded_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def word_sets(texts, width):
    out = []
    for text in texts:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(width, len(words))
        out.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    return out


@pytest.mark.parametrize("threshold", [85, 50])
def test_ngram_join_against_all_pairs(spark, threshold):
    draw = random.Random(5)
    base = [[f"w{draw.randrange(400)}" for _ in range(draw.choice([3, 12, 60]))] for _ in range(12)]
    texts = [None, "", " \n", "one two", "ONE Two", "one two three"]
    for words in base:
        for changes in (0, 0, 1, 1, 2, 3, 6):
            copy = list(words)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = f"v{draw.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets, root = word_sets(texts, 4), list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= threshold * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    found = ngram_join.link_documents(rows(spark, texts), threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_ngram_join_of_no_rows(spark):
    assert ngram_join.link_documents(rows(spark, ["x"]).where("false")).count() == 0


def test_ngram_join_broadcasts_no_single_texts(spark, monkeypatch):
    sent = []
    mark = ngram_join.bounded_broadcast
    monkeypatch.setattr(ngram_join, "bounded_broadcast", lambda df: sent.append(df.count()) or mark(df))
    texts = [prose("en", i) for i in range(30)] + [prose("en", 0), None, ""]
    found = {r.doc_id: r.component_id for r in ngram_join.link_documents(rows(spark, texts)).collect()}
    assert found == {i: i for i in range(33)} | {30: 0}
    assert max(sent) == 1


def test_components_of_stars_and_chains(spark):
    stars, chain = [(9, 1), (8, 1), (7, 2)], [(i + 1, i) for i in range(20, 40)]
    held = [spark.createDataFrame(x, "a long, b long") for x in (stars, stars + chain)]
    assert [components._all_stars(x) for x in held] == [True, False]
    assert {tuple(r) for r in components.connected_components(held[1]).collect()} == {
        (1, 1), (8, 1), (9, 1), (2, 2), (7, 2), *((i, 20) for i in range(20, 41))
    }


def test_ranking_passes_run_few_tasks(spark, monkeypatch):
    parts = []
    fit = quality.LogisticRegression.fit
    monkeypatch.setattr(
        quality.LogisticRegression, "fit", lambda self, df: parts.append(df.rdd.getNumPartitions()) or fit(self, df)
    )
    docs = rows(spark, [prose("en", i) if i % 2 else "x " * 40 for i in range(40)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, quality int")
    held = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in held}
    try:
        for k, v in held.items():
            spark.conf.set(k, v)
        quality.fit_ranking(docs, labels)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert parts == [spark.sparkContext.defaultParallelism]


def test_quality_of_held_out_texts(spark):
    good = [prose("en", i) + "." for i in range(60)]
    poor = [" ".join(w.upper() + "!!" for w in prose("en", i).split()) for i in range(30)]
    docs = rows(spark, good + poor + [None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(90) if i % 3], "doc_id long, quality int")
    weights, cut = quality.fit_ranking(docs, labels)
    found = {r.doc_id: r for r in quality.score_quality(docs, weights, cut, docs.columns).collect()}
    assert len(found) == 92 and all(0 <= r.score <= 1 for r in found.values())
    assert all(found[i].predicted == int(i < 60) for i in range(0, 90, 3))


def test_quality_learns_from_every_label(spark):
    n = 30_001
    docs = spark.range(n).selectExpr("id AS doc_id", "if(id = 4, 'BAD!! BAD!! BAD!!', concat('a plain text of number ', id)) AS text")
    labels = docs.selectExpr("doc_id", "int(doc_id != 4) AS quality")  # a single poor document among many
    weights, cut = quality.fit_ranking(docs, labels)
    found = quality.score_quality(docs.where("doc_id < 8"), weights, cut, ["doc_id"]).collect()
    assert {r.doc_id for r in found if not r.predicted} == {4}


def test_quality_with_one_label_only(spark):
    docs = rows(spark, ["a text", "another"])
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    weights, cut = quality.fit_ranking(docs, labels)
    assert {r.predicted for r in quality.score_quality(docs, weights, cut, ["doc_id"]).collect()} == {1}


# The credentials below are made up for these tests.
KEY = "q7Zk2Lm9Xv4Tb8Rn1Wc6Yd3H"


def test_secret_spans(spark):
    texts = [
        f"é token = '{'ab12' * 3}' and AKIA{'Q7' * 8}", "password: short", f"see {KEY} here", "0f" * 20,
        "internationalisation/of/long/paths", "4f2b9c1e-7a3d-4e5f-8b6a-0c1d2e3f4a5b", None, "token: token: abcdefgh",
    ]
    found = [r.secret_spans for r in secret_scan.find_secrets(rows(spark, texts)).orderBy("doc_id").collect()]
    kinds = [[s.kind for s in spans] for spans in found]
    assert kinds == [["assign", "access"], [], ["entropy_base64"], ["hex"], [], [], [], []]
    assert texts[0][found[0][0].start : found[0][0].end] == "token = '" + "ab12" * 3
    clean = [r.text for r in secret_scan.redact_secrets(rows(spark, texts)).orderBy("doc_id").collect()]
    assert clean[0] == "é [secret]' and [secret]" and clean[3] == "[secret]" and clean[6] is None and clean[1] == texts[1]
    assert KEY not in clean[2] or len(clean[2]) < len(texts[2])


def test_secrets_beside_names_paths_and_other_secrets(spark):
    key, uuid = "4f2b9c1e7a3d4e5f8b6a0c1d", "4f2b9c1e-7a3d-4e5f-8b6a-0c1d2e3f4a5b"
    before = ["id=", "key=", "/v1/files/", "sample/", "EXAMPLE_", f"/files/{uuid}/", f"AKIA{'Q7' * 8}/", "n=12345678901234567890/"]
    texts = [f"see {b}{k} here" for b in before for k in (key, key.upper(), KEY)]
    texts += [f"/files/{uuid}/{uuid}", "id=12345678901234567890", "x" * 30 + "1"]
    found = secret_scan.find_secrets(rows(spark, texts)).orderBy("doc_id").collect()
    for text, r in zip(texts[:-3], found):
        at = text.index(" here") - 24
        hidden = {i for s in r.secret_spans for i in range(s.start, s.end)}
        assert len(hidden & set(range(at, at + 24))) >= 20, (text, r.secret_spans)
    assert [r.secret_spans for r in found[-3:]] == [[], [], []]


def test_window_entropy_against_direct_counts(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices("aabbcdef0123", k=draw.randint(20, 45))) for _ in range(40)]

    def entropy(part):
        shares = np.array([part.count(c) for c in set(part)]) / len(part)
        return -(shares * np.log2(shares)).sum()

    frame = rows(spark, texts).select("doc_id", secret_scan.window_entropy(F.col("text"), F.lit(2.9)).alias("at"))
    for r in frame.collect():
        t = texts[r.doc_id]
        hits = [i for i in range(len(t) - 19) if entropy(t[i : i + 20]) >= 2.9 - 1e-9]
        assert (r["at"]["first"], r["at"]["last"]) == ((hits[0], hits[-1]) if hits else (None, None))


def test_packing(spark):
    texts = [None, "", "word " * 50, "word " * 900, "Don't stop. İ_ ΟΔΟΣ x́ <|endoftext|>"] + ["some more words " * k for k in range(1, 60)]
    path = os.path.join(FOLDER, packing.TOKENIZER_FILE)
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    frame = packing.pack(packing.token_pieces(rows(spark, texts), path, 256), 256)
    packed = frame.toPandas().sort_values(["sequence_id", "offset"])
    sums = {(r.doc_id, r.piece): r.ids_crc32 for r in packing.with_checksums(frame).collect()}
    for r in packed.itertuples():
        ids = np.array(plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        part = ids[r.start : r.start + r.length]
        assert list(r.ids) == part.tolist() and r.start == 256 * r.piece and len(part) == r.length
        assert sums[r.doc_id, r.piece] == zlib.crc32(part.tobytes())
    before = packed.groupby("sequence_id").length.cumsum() - packed.length
    assert (before == packed.offset).all() and (packed.offset + packed.length <= 256).all()
    assert packed.sequence_id.nunique() <= -(-packed.length.sum() // 256) + 1


def test_best_fit_places_every_rank_once():
    counts = {7: 5, 5: 9, 4: 3, 3: 11, 1: 20}
    places, used = packing.best_fit(counts, 10), set()
    for length, n in counts.items():
        own = sorted(p[1:] for p in places if p[0] == length)
        for rank in range(n):
            first, sequence, each, offset = max(p for p in own if p[0] <= rank)
            turn, side = divmod(rank - first, each)
            spots = {(sequence + turn, offset + side * length + i) for i in range(length)}
            assert not used & spots and max(s for _, s in spots) < 10
            used |= spots
    assert len(used) == sum(a * b for a, b in counts.items())


def test_whole_texts_are_not_shuffled_to_their_labels(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None), (3, "no label")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, None), (4, 1)], "doc_id long, quality int")
    found = quality.labelled_features(docs, labels, "text", "doc_id", "quality")
    assert {(r.k, r.label): r.f for r in found.collect()} == {
        ("1", 1): quality.features("a text").tolist(), ("2", 0): quality.features(None).tolist()
    }
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("MapInArrow")  # described below the join
