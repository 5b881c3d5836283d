import math
import re
from tidewater.sources.tables import read_table


def _terms(text):
    return re.findall(r"[^\W]{2,}", (text or "").lower())


def test_unicode_terms_keep_accents(spark):
    from pyspark.sql import functions as F
    from tidewater.operators.textfeatures import unicode_terms

    df = spark.createDataFrame([("Ça va, l'été 2026 a b_c!",)], "t string")
    assert df.select(unicode_terms("t")).first()[0] == ["ça", "va", "été", "2026", "b_c"]
