"""Stages of the corpus pipeline on small made-up documents."""

import random

from pyspark.sql import functions as F

from corpus_pipeline import keep_good_quality, keep_known_languages, keep_one_of_each_group, redact_secrets, run


def test_one_row_of_each_group_with_repeated_and_missing_ids(spark, scratch):
    draw = random.Random(2)
    one, two, three, four = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(80)) for _ in range(4))
    held = [
        (7, one), (7, one), (5, one + " more"),  # delivered again, and a near copy
        (5, two), (9, two + " more"),  # an id that another kept row has
        (None, three), (None, three), (None, four), (8, four),
        (1, ""), (2, None), (None, " "),  # nothing to compare
    ]
    spark.createDataFrame(held, "doc_id long, text string").write.parquet(f"{scratch}/documents")
    docs = spark.read.parquet(f"{scratch}/documents")
    kept = keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    want = [(5, one + " more"), (5, two), (None, three), (8, four), (1, ""), (2, None), (None, " ")]
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(map(repr, want))


def write_labels(spark, folder, quality):
    labels = spark.createDataFrame([(i, q, 0) for i, q in quality.items()], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{folder}/labels.parquet")


def test_stages_keep_columns_of_any_name(spark, scratch):
    good = "The quick brown fox jumps over the lazy dog while others sleep under green trees. " * 3
    held = [(i, good + f"Story {i}.", "en", 0.5, "old", 7, "x") for i in range(30)]
    held += [(i, "qq qq ## qq " * (i % 7 + 3), "en", 0.5, "old", 7, "x") for i in range(30, 60)]
    held += [(60, None, None, 0.5, "old", 7, "x"), (61, "12 34", None, 0.5, "old", 7, "x")]
    schema = "doc_id long, text string, lang string, score double, lang_pred string, predicted int, secret_spans string"
    docs = spark.createDataFrame(held, schema)
    spoken = keep_known_languages(spark, docs, scratch)
    assert sorted(map(tuple, spoken.collect())) == held[:60]
    write_labels(spark, scratch, {i: int(i < 30) for i in range(0, 60, 2)})
    kept = keep_good_quality(spark, spoken, scratch)
    assert sorted(map(tuple, kept.collect())) == held[:30]
    # A made-up password.
    marked = docs.limit(1).withColumn("text", F.lit("password = 'k3yk3yk3yk3y' stays out"))
    assert redact_secrets(spark, marked, scratch).first() == (0, "[secret]' stays out", *held[0][2:])


def test_quality_with_three_labels(spark, scratch):
    docs = spark.createDataFrame([(1, "A fine and long sentence."), (2, "@@ @@"), (3, "%% %% %%")], "doc_id long, text string")
    write_labels(spark, scratch, {1: 1, 2: 0, 3: 0})
    assert [r.doc_id for r in keep_good_quality(spark, docs, scratch).collect()] == [1]


def test_run_packs_every_kept_document(spark, scratch):
    draw = random.Random(4)
    words = "the quick brown fox jumps over lazy dogs while they sleep under green trees".split()
    held = [(i, " ".join(draw.choices(words, k=60)), "en") for i in range(40)]
    held += [(40, "", None), (41, "the fox sleeps " * 20, "en"), (42, "the fox sleeps " * 20, "en")]
    docs = spark.createDataFrame(held, "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    write_labels(spark, scratch, {})
    packed = run(spark, scratch)
    ids = {r.doc_id for r in packed.collect()}
    assert ids == set(range(40)) | {41}
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
