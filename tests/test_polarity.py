import math
from collections import Counter

from pyspark.sql import functions as F

from tests.oracle import assert_same
from tidewater.operators.textfeatures import chi2_survival
from tidewater.plans import polarity as po
from tidewater.sources.tables import read_table

CASES = [
    (po.polarity_tokens_from_tables, po.POLARITY_TOKENS_SQL),
    (po.polarity_vocabulary_from_tables, po.POLARITY_VOCABULARY_SQL),
    (po.label_index_frequency_from_tables, po.LABEL_INDEX_FREQUENCY_SQL),
    (po.repeated_texts_from_tables, po.REPEATED_TEXTS_SQL),
    (po.polarity_class_counts_from_tables, po.POLARITY_CLASS_COUNTS_SQL),
]


def test_queries_match_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        for fn, sql in CASES:
            try:
                assert_same(fn(spark, folder), folder, sql)
            except AssertionError as e:
                raise AssertionError(f"{fn.__name__} on {folder}: {e}") from None


def test_tokens_split_non_ascii(spark):
    df = spark.createDataFrame([("1", "Don't café http://t.co/X RT the")], "id string, text string")
    assert po.polarity_tokens(df).first().tokens == ["don", "caf", "co", "x"]


def test_chi2_matches_brute_force(spark, sf001):
    corpus = read_table(spark, sf001, "polarity_corpus")
    got = {r.term: (r.statistic, r.dof) for r in po.polarity_chi2_features(corpus, k=10).collect()}
    data = corpus.select("polarity", "text").collect()
    toks = [(r.polarity, r2.tokens) for r, r2 in zip(data, po.polarity_tokens(
        spark.createDataFrame([("x", r.text or "") for r in data], "id string, text string")).collect())]
    vocab = {r.term for r in po.polarity_vocabulary(corpus).collect()}
    classes = Counter(p for p, _ in toks)
    n = len(toks)
    for term, (stat, dof) in got.items():
        assert term in vocab
        cells = Counter((t.count(term), p) for p, t in toks)
        values = Counter()
        for (v, p), o in cells.items():
            values[v] += o
        want = sum((cells.get((v, c), 0) - values[v] * classes[c] / n) ** 2 / (values[v] * classes[c] / n)
                   for v in values for c in classes)
        assert math.isclose(stat, want, rel_tol=1e-9, abs_tol=1e-9)
        assert dof == (len(values) - 1) * (len(classes) - 1)


def test_chi2_survival_known_values():
    assert math.isclose(chi2_survival(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi2_survival(5.991464547107979, 2), 0.05, rel_tol=1e-9)
    assert math.isclose(chi2_survival(0.5, 3), 0.9188914116, rel_tol=1e-8)


def test_training_beats_majority(spark, sf001):
    row = po.polarity_training_from_tables(spark, sf001).first()
    corpus = read_table(spark, sf001, "polarity_corpus")
    assert row.train_rows + row.test_rows == corpus.count()
    shares = [r["count"] / corpus.count() for r in po.value_counts(corpus, "polarity").collect()]
    majority = max(shares)
    # weighted F1 of always predicting the majority class
    assert row.weighted_f1 > majority * 2 * majority / (majority + 1)


def test_reloaded_model_predicts_the_same(spark, sf0001, scratch):
    from pyspark.ml import PipelineModel
    from pyspark.sql import functions as F

    corpus = read_table(spark, sf0001, "polarity_corpus")
    model = po.polarity_pipeline(vocab_size=1000, min_df=1).fit(corpus.select("polarity", "text"))
    model.write().overwrite().save(f"{scratch}/m")
    again = PipelineModel.load(f"{scratch}/m")
    a = model.transform(corpus).select("id", F.col("prediction").alias("p1"))
    b = again.transform(corpus).select("id", F.col("prediction").alias("p2"))
    assert a.join(b, "id").filter("p1 <> p2").count() == 0
