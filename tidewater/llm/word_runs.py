"""Find and collapse stretches of words that repeat with a short period.

A run is a stretch of words that equals itself shifted by its period, as far as it can go in
both directions.  Many texts are searched together, as one sequence of word codes:

1. The sequence is compressed level by level into a run-length grammar, in turns by blocks (equal
   neighbours become one symbol) and by pairs (symbols are dealt to two sides; each left one
   merges with a right one after it).  Equal stretches are compressed alike but for their edges.
2. A run of four periods or more covers four neighbouring points of the grid of its period, so
   only places where those words are equal are candidates.  All grids together have about
   n log n points.
3. How far two places agree is read from the grammar: up its levels while whole symbols agree,
   then down to the first word that differs.  This gives each candidate's exact ends.

A null text has no words.  Words are what stands between ASCII white space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import add_columns

LEAST_WORDS = 6
LEAST_PERIODS = 4  # the grid needs this many
BLOCK_WORDS = 1 << 19  # searched together
_TOP = 32  # symbols on the grammar's last level, at most


class Level(NamedTuple):
    """One level of the grammar; the last one has nothing above it."""

    symbols: np.ndarray
    equal: np.ndarray  # how many equal symbols follow from each place on, itself included
    first: np.ndarray  # where each symbol of the next level begins
    above: np.ndarray  # the next level's symbol that begins at each place, or -1


def _level(symbols: np.ndarray, first: np.ndarray) -> Level:
    n = len(symbols)
    heads = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
    ends = np.append(heads[1:], n)
    above = np.full(n, -1)
    above[first] = np.arange(len(first))
    return Level(symbols, np.repeat(ends, ends - heads) - np.arange(n), first, above)


def build_grammar(symbols: np.ndarray) -> list[Level]:
    """Compress the symbols level by level."""
    levels: list[Level] = []
    sides = np.random.default_rng(0)
    while len(symbols) > _TOP:
        n = len(symbols)
        if len(levels) % 2:
            left = sides.random(symbols.max() + 1)[symbols] < 0.5
            second = np.append(False, left[:-1] & ~left[1:])
            first = np.flatnonzero(~second)
            more = np.where(np.append(second[1:], False)[first], np.append(symbols[1:], 0)[first] + 1, 0)
        else:
            first = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            more = np.diff(first, append=n)
        levels.append(_level(symbols, first))
        symbols = pd.factorize(symbols[first] * (int(more.max()) + 1) + more)[0]
    return [*levels, _level(symbols, np.zeros(0, np.int64))]


def mirrored(grammar: list[Level]) -> list[Level]:
    """The grammar of the same sequence read backwards."""
    return [
        _level(x.symbols[::-1], (len(x.symbols) - np.append(x.first[1:], len(x.symbols)))[::-1]) for x in grammar[:-1]
    ] + [_level(grammar[-1].symbols[::-1], grammar[-1].first)]


def common_extension(grammar: list[Level], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """How many symbols from each place in ``one`` on equal those from its partner in ``two`` on.

    The sequence must end with a symbol that occurs once.
    """
    x, y = one.copy(), two.copy()

    def advance(which: np.ndarray, level: Level) -> None:
        step = np.minimum(level.equal[x[which]], level.equal[y[which]])
        x[which] += step
        y[which] += step

    stopped = []
    rising = np.arange(len(x))
    for level in grammar[:-1]:
        inside = rising[np.minimum(level.above[x[rising]], level.above[y[rising]]) < 0]
        advance(inside[level.symbols[x[inside]] == level.symbols[y[inside]]], level)
        whole = np.minimum(level.above[x[rising]], level.above[y[rising]]) >= 0
        stopped.append(rising[~whole])
        rising = rising[whole]
        x[rising], y[rising] = level.above[x[rising]], level.above[y[rising]]

    falling = rising
    for place in reversed(range(len(grammar))):
        level = grammar[place]
        falling = np.concatenate((falling, *stopped[place : place + 1]))
        equal = falling
        while len(equal := equal[level.symbols[x[equal]] == level.symbols[y[equal]]]):
            advance(equal, level)
        if place:
            first = grammar[place - 1].first
            x[falling], y[falling] = first[x[falling]], first[y[falling]]
    return x - one


def _grid_points(codes: np.ndarray, sizes: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) with four equal words at steps of a period from ``low`` up to ``high``.

    Texts stand in order of falling size, so that each period meets only those long enough.
    """
    ends = np.cumsum(sizes + 1)
    places, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for period in range(low, min(high, int(sizes[0]) // LEAST_PERIODS + 1)):
        texts = int(np.searchsorted(-sizes, -LEAST_PERIODS * period, side="right"))
        grid = codes[: ends[texts - 1] + 1 : period]
        same = grid[1:] == grid[:-1]
        hits = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * period
        places.append(hits)
        periods.append(np.full(len(hits), period))
    return np.concatenate(places), np.concatenate(periods)


def periodic_runs(codes: np.ndarray, sizes: np.ndarray, least_words: int = LEAST_WORDS) -> np.ndarray:
    """Rows (start, end, period) of all runs of at least ``least_words`` and ``LEAST_PERIODS`` periods.

    ``codes`` holds texts of ``sizes`` words, largest first, with a code of its own before, between
    and after them.
    """
    n = len(codes)
    forward = build_grammar(codes)
    backward = mirrored(forward)
    runs = [np.zeros((0, 3), np.int64)]
    inside, step = np.zeros(n, np.int64), np.ones(n, np.int64)  # end and period of a run over each place
    low = 1
    while len(sizes) and LEAST_PERIODS * low <= sizes[0]:
        place, period = _grid_points(codes, sizes, low, 2 * low)
        # Within a run, a multiple of its period leads to the same run again.
        new = (inside[place] <= place + 3 * period) | (period % step[place] != 0)
        place, period = place[new], period[new]
        end = place + period + common_extension(forward, place, place + period)
        start = place - common_extension(backward, n - place, n - place - period)
        whole = end - start >= np.maximum(least_words, LEAST_PERIODS * period)
        found = np.unique(np.stack((start, end, period), axis=1)[whole], axis=0)
        for first, last, every in found.tolist():
            inside[first:last], step[first:last] = last, every
        runs.append(found)
        low *= 2
    found = np.concatenate(runs)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    again = (found[1:, :2] == found[:-1, :2]).all(axis=1)  # the same stretch with a larger period
    return found[np.append(np.ones(min(len(found), 1), bool), ~again)]


def _search(texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs (start, length, period) of each text's words, and the text without their repeats."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    names: dict[bytes, int] = defaultdict(count(len(texts) + 1).__next__)
    codes = [0]
    for place, i in enumerate(order):
        codes += map(names.__getitem__, texts[i])
        codes.append(place + 1)
    sizes = np.array([len(texts[i]) for i in order], np.int64)
    begins = np.cumsum(sizes + 1) - sizes
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    found = periodic_runs(np.array(codes, np.int64), sizes)
    for place, (start, end, period) in zip(np.searchsorted(begins, found[:, 0], side="right") - 1, found.tolist()):
        runs[order[place]].append((start - int(begins[place]), end - start, period))
    out = []
    for words, held in zip(texts, runs):
        held.sort(key=lambda r: (r[0], r[2]))
        if held:
            kept = np.ones(len(words), bool)
            for start, length, period in held:
                kept[start + period : start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        out.append((held, b" ".join(words)))
    return out


def find_word_runs(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with the ``runs`` of its text and the ``collapsed`` text.

    Runs are (start, length, period) in words from 0, by start and then period.  The collapsed
    text joins the words by a space and keeps only the first period of each run.
    """

    def describe(texts: list[str | None]) -> Iterator[tuple]:
        held, words = [], 0
        for content in texts:
            held.append((content or "").encode().split())
            words += len(held[-1])
            if words >= BLOCK_WORDS:
                yield from _search(held)
                held, words = [], 0
        yield from _search(held)

    schema = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return add_columns(docs, text, describe, schema, keep)


def summarise_runs(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per row of ``find_word_runs``: number of runs, the longest one, and digests of both results."""
    longest = F.element_at(F.array_sort(F.transform(
        "runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))
    )), 1)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *[r[c].cast("string") for c in ("start", "length", "period")]), F.lit("\n")))
    counted = found.withColumn("longest", F.when(F.size("runs") > 0, longest))
    length = -F.col("longest.less")
    return counted.select(
        key, F.size("runs").cast("long").alias("n_runs"), "longest.start", length.alias("length"), "longest.period",
        F.floor(1000 * length / F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

