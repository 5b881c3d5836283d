"""Find and redact secrets in texts with column expressions only.

Three patterns find assignments to telling names, access keys and long hexadecimal strings.
Beyond them, candidate strings of at least ``WINDOW`` key characters are judged by Shannon
entropy in a sliding window, against a threshold for their character class (hexadecimal or
base 64).  The entropy comes from the sum of c*log2(c) over the counts c of the window's
characters; each step updates the counts and the sum for the character that leaves and the one
that enters.
A run of key characters may join names, path parts and several keys.  So harmless parts, and those
that a pattern matched, are blanked out of it and the rest is judged; hexadecimal strings in
it are also judged on their own, by their own threshold.  Spans of both classes may overlap.

Positions count code points from 0, ends exclusive.  A null text is read as empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.texts import documents

# Kind, pattern, group whose length counts, shortest length.
PATTERNS = [
    ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{%d,}"
HEX = r"[0-9a-fA-F]{%d,}"
THRESHOLDS = {"entropy_hex": 3.0, "entropy_base64": 3.8}
ALLOWED = r"^([^0-9]*|[0-9_=+/-]*)$"  # words and paths without a digit, numbers and dates
# Harmless parts of a candidate, each with its length.
HARMLESS = [
    (r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", 36),  # UUIDs
    ("(?i)example", 7), ("(?i)sample|x{6}", 6), ("(?i)placeholder", 11), ("(?i)changeme", 8),
]
SPAN = "array<struct<start:int,place:int,end:int,kind:string>>"


def _located(text: Column, pattern: str) -> Column:
    """Every match of ``pattern`` with its start: array<struct<start, match>>.

    The pieces between the matches give the starts, since splitting and extracting find the
    same matches.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    empty = F.lit(None).cast("array<struct<start:int,match:string>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array().cast("array<struct<start:int,match:string>>")).alias("out"))

    def step(state: Column, x: Column) -> Column:
        at = state["at"] + x["gap"]
        return F.struct(
            (at + F.length(x["match"])).alias("at"),
            F.concat(state["out"], F.array(F.struct(at.alias("start"), x["match"].alias("match")))).alias("out"),
        )

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, m: F.struct(gap.alias("gap"), m.alias("match")))
    none = F.array().cast("array<struct<start:int,match:string>>")
    return F.when(F.size(found) == 0, none).otherwise(F.aggregate(pairs, start, step, lambda s: s["out"]))


def _pattern_spans(text: Column, place: int) -> Column:
    kind, pattern, group, shortest = PATTERNS[place]
    value = (lambda m: F.regexp_extract(m, pattern, group)) if group else (lambda m: m)
    kept = F.filter(_located(text, pattern), lambda x: F.length(value(x["match"])) >= shortest)
    return F.transform(kept, lambda x: _span(x["start"], x["start"] + F.length(x["match"]), place, kind))


def _span(start: Column, end: Column, place: int | Column, kind: str | Column) -> Column:
    place, kind = (x if isinstance(x, Column) else F.lit(x) for x in (place, kind))
    return F.struct(start.alias("start"), place.alias("place"), end.alias("end"), kind.alias("kind"))


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def window_entropy(text: Column, threshold: Column, window: int = WINDOW) -> Column:
    """First and last place (from 0) at which a window of an ASCII ``text`` reaches ``threshold`` bits.

    A struct (first, last), null in both when no window does or the text is shorter.

    The counts of the window's characters are kept as a text, with one character for each of the
    128 possible ones, and each step changes two of them.
    """
    least = F.lit(window).cast("double") * (F.log2(F.lit(float(window))) - threshold) + 1e-9

    def scan(chars: Column) -> Column:
        def step(state: Column, event: Column) -> Column:
            # Even events take the character before the window out, odd ones the next character in.
            at, enters = F.floor(event / 2).cast("int"), event % 2 == 1
            code = F.ascii(F.get(chars, F.when(enters, at).otherwise(at - window))) + 1
            count = F.ascii(F.substring(state["counts"], code, F.lit(1))) - 65
            change = F.when(enters, 1).otherwise(-1)
            total = state["total"] - _weight(count) + _weight(count + change)
            hit = F.when(enters & (at >= window - 1) & (total <= least), at - window + 1)
            return F.when(enters | (at >= window), F.struct(
                total.alias("total"), F.overlay(state["counts"], F.char(65 + count + change), code).alias("counts"),
                F.coalesce(state["first"], hit).alias("first"), F.coalesce(hit, state["last"]).alias("last"),
            )).otherwise(state)

        none = F.lit(None).cast("int")
        state = F.struct(F.lit(0.0).alias("total"), F.lit("A" * 128).alias("counts"), none.alias("first"), none.alias("last"))
        events = F.sequence(F.lit(0), 2 * F.size(chars) - 1)
        return F.aggregate(events, state, step, lambda s: F.struct(s["first"].alias("first"), s["last"].alias("last")))

    # As an array's element the characters are split once, not at each step.
    return F.when(F.length(text) >= window, F.transform(F.array(F.split(text, "")), scan)[0])


def _blanked(x: Column, base: Column) -> Column:
    """The candidate's text with spaces for its harmless parts and for what ``base`` spans of it."""
    text = x["match"]
    for pattern, length in HARMLESS:
        text = F.regexp_replace(text, pattern, " " * length)
    size = F.length(x["match"])
    known = F.filter(base, lambda b: (b["start"] < x["start"] + size) & (b["end"] > x["start"]))

    def blank(held: Column, b: Column) -> Column:
        first, end = F.greatest(b["start"] - x["start"], F.lit(0)), F.least(b["end"] - x["start"], size)
        return F.concat(F.substring(held, F.lit(1), first), F.repeat(F.lit(" "), end - first), F.substring(held, end + 1, size))

    return F.aggregate(known, text, blank)


def _within(parts: Column, pattern: str) -> Column:
    """Every match of ``pattern`` in the parts, with its start in the whole text."""
    return F.flatten(F.transform(parts, lambda x: F.transform(
        _located(x["match"], pattern),
        lambda m: F.struct((x["start"] + m["start"]).alias("start"), m["match"].alias("match")),
    )))


def _entropy_spans(text: Column, base: Column) -> Column:
    """Spans of candidate strings whose windows reach their class's threshold."""
    kinds = list(THRESHOLDS)
    runs = F.transform(
        _located(text, CANDIDATE % WINDOW), lambda x: F.struct(x["start"].alias("start"), _blanked(x, base).alias("match"))
    )
    mixed = F.filter(_within(runs, CANDIDATE % WINDOW), lambda x: ~F.rlike(x["match"], F.lit(f"^{HEX % WINDOW}$")))
    candidates = F.filter(F.concat(_within(runs, HEX % WINDOW), mixed), lambda x: ~F.rlike(x["match"], F.lit(ALLOWED)))

    def judge(x: Column) -> Column:
        is_hex = F.rlike(x["match"], F.lit(f"^{HEX % WINDOW}$"))
        limit = F.when(is_hex, THRESHOLDS[kinds[0]]).otherwise(THRESHOLDS[kinds[1]])
        return F.struct(x["start"].alias("start"), is_hex.alias("is_hex"), window_entropy(x["match"], limit).alias("at"))

    hits = F.filter(F.transform(candidates, judge), lambda x: x["at"]["first"].isNotNull())
    return F.transform(
        hits,
        lambda x: _span(
            x["start"] + x["at"]["first"], x["start"] + x["at"]["last"] + WINDOW,
            F.when(x["is_hex"], len(PATTERNS)).otherwise(len(PATTERNS) + 1),
            F.when(x["is_hex"], kinds[0]).otherwise(kinds[1]),
        ),
    )


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (pattern matches) and ``secret_spans`` (all) to the rows of ``docs``.

    Spans are (start, place of the kind, end, kind), ordered by start and then kind.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    base = F.array_sort(F.concat(*[_pattern_spans(content, k) for k in range(len(PATTERNS))]).cast(SPAN))
    found = docs.withColumn("base_spans", base)
    added = _entropy_spans(content, F.col("base_spans")).cast(SPAN)
    return found.withColumn("secret_spans", F.array_sort(F.concat("base_spans", added)))


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones become one."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(text).alias("content"))  # whatever its columns are called
    found = find_secrets(packed, "content")
    content = F.col("content")

    def step(state: Column, x: Column) -> Column:
        new = x["start"] >= state["at"]
        between = content.substr(state["at"] + 1, x["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], x["end"]).alias("at"),
            F.when(new, F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    clean = F.aggregate(
        "secret_spans", state, step,
        lambda s: F.concat(s["out"], content.substr(s["at"] + 1, F.length(content))),
    )
    replaced = F.when(F.size("secret_spans") > 0, clean).otherwise(content)
    return found.select(*[replaced.alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))


def secrets_by_document_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of their spans, and all spans."""
    found = find_secrets(documents(spark, tables_dir).select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind, *_ in PATTERNS
    ]
    digest = F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, digest, _listed(F.col("secret_spans")).alias("spans"))
