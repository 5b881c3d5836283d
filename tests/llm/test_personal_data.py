"""Personal data against the plain patterns, and words that disclose it.  All people are made up for the test."""

import random
import re
import time

from tidewater.llm.personal_data import find_personal_data, pattern_spans, sanitise


def plain_search(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(d) for d in re.sub("[^0-9]", "", m[0])][::-1]
        total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits))
        if 14 <= len(digits) <= 19 and total % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def test_patterns_against_plain_search():
    draw = random.Random(1)
    alphabets = ["a@.b", "0123.@5", "0 -1+9(8)", "+12 345678901234-.()", "é@a.1+ -", "0.1.2.255.256.00001"]
    for _ in range(30_000):
        text = "".join(draw.choices(draw.choice(alphabets), k=draw.randint(0, 40)))
        assert pattern_spans(text) == plain_search(text)


def test_long_runs_take_linear_time():
    start = time.time()
    for part in ("a", "1", "+1", "a@", "1.", "1-", "@", "a.@"):
        pattern_spans(part * 300_000)
    assert time.time() - start < 30


def test_words_that_disclose_an_address(spark):
    draw = random.Random(2)
    common = [f"word{chr(97 + i)}" for i in range(26)]

    def prose(n=25):
        return " ".join(draw.choices(common, k=n))

    texts = [f"{prose()} write to Quentin Zylstra jobs@mill.example today {prose()}" for _ in range(8)]
    texts += [f"{prose()} write today to whom you like {prose()}" for _ in range(40)]
    copied = f"{prose()} unusual phrase about lone@mill.example and Wilhelmina {prose()}"
    texts += [copied] * 20 + [copied + f" {i}" for i in range(20)]
    texts += [None, "", "Quentin Zylstra alone", "card 4111 1111 1111 1111, host 10.0.0.1"]
    docs = spark.createDataFrame([(None, t, "kept", i) for i, t in enumerate(texts)], "doc_id long, text string, spans string, row int")
    clean = {r["row"]: r for r in sanitise(docs).collect()}
    assert len(clean) == len(texts)
    for i, text in enumerate(texts):
        assert (clean[i].doc_id, clean[i].spans) == (None, "kept")
        want = text and text.replace("Quentin Zylstra jobs@mill.example", "[name] [name] [email]")
        want = want and want.replace("lone@mill.example", "[email]").replace("4111 1111 1111 1111", "[card]").replace("10.0.0.1", "[ip]")
        assert clean[i].text == want


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_personal_data(docs, ["doc_id"]).count() == 0
