"""Pack tokenised documents into as few fixed-length sequences as possible, by best fit.

Documents are tokenised and closed with an end id.  Only those longer than a sequence are cut.
All pieces are sorted by length over the cluster, which gives each piece its rank within its
length.  Lengths then meet gaps in sweeps from the longest to the shortest: each sweep finds,
for all pieces of a length at once, the sequences with the smallest gap that holds them, deals
the pieces out by rank, updates the gaps, and goes on until the pieces of that length are
placed, opening new sequences when no gap is large enough.  A sweep works on lengths and gaps
with their counts, of which there are no more than a sequence has places, however many
documents there are; single pieces stay in the cluster and look up their place by rank.
Every piece keeps its token ids, so that the rows of a sequence, in order of offset, hold all of it.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidewater.llm.texts import documents, map_rows
from tidewater.operators.ids import with_row_ids
from tidewater.workspace import run_folder

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 200_000
LONGEST_CACHED = 100


class WordEncoder(dict):
    """Encode texts with a tokenizer that treats words apart by white space independently.

    Maps a word to its ids, as little-endian 32-bit integers.  Words are encoded once and kept
    until there are ``CACHED_WORDS``.
    """

    def __init__(self, tokenizer_file: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # special strings in a text are ordinary text
        self.byte_level = ByteLevel(add_prefix_space=False, use_regex=False)

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text (null: none)."""
        if len(self) > CACHED_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(string.punctuation)
        low = stem.lower()
        if stem != word and stem.isalpha() and low.isalpha():  # the tokenizer parts letters from what follows
            ids = self[stem if "\u03a3" in stem else low] + self[word[len(stem) :]]
        elif low == word and low.isalpha() and is_normalized("NFC", low):
            # Only letters, as the tokenizer would normalise them: one word for its model.
            letters = low if low.isascii() else self.byte_level.pre_tokenize_str(low)[0][0]
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(letters)]).tobytes()
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST_CACHED:
            self[word] = ids
        return ids


@lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str) -> WordEncoder:
    return WordEncoder(tokenizer_file)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """(key, piece, start, length, ids): each document's ids and end id, cut at ``capacity``."""
    end = np.array([END_ID], "<u4").tobytes()

    def cut(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = load_encoder(tokenizer_file)
        for k, content in rows:
            ids = np.frombuffer(encoder.encode(content) + end, "<i4")
            for piece, at in enumerate(range(0, len(ids), capacity)):
                part = ids[at : at + capacity]
                yield k, piece, at, len(part), part
        encoder.clear()  # the process may go on to other work

    schema = f"{key} {dict(docs.dtypes)[key]}, piece int, start long, length long, ids array<int>"
    return map_rows(docs.select(key, text), cut, schema, 1000)


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, longest first.

    Each entry (length, rank, sequence, each, offset) holds from that rank on: the next pieces
    go to successive sequences from ``sequence``, ``each`` of them side by side from ``offset``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, how many)
    sizes: list[int] = []  # the gaps in order
    opened = 0
    places = []

    def leave(gap: int, first: int, many: int) -> None:
        if gap and many:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, many))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, many = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = gap // length
            placed = min(left, many * each)
            full, rest = divmod(placed, each)
            places.append((length, rank, first, each, capacity - gap))
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, 1 if rest else 0)
            leave(gap, first + full + bool(rest), many - full - bool(rest))
            rank, left = rank + placed, left - placed
    return places


def pack(pieces: DataFrame, capacity: int = CAPACITY, key: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences filled without gaps from 0.

    ``pieces`` needs the columns key, piece and length, with lengths from 1 to ``capacity``; all
    its columns are kept.  Only these three are sorted, and the places then meet the whole rows.
    """
    spark = pieces.sparkSession
    path = f"{run_folder(spark, 'packing')}/pieces.parquet"
    pieces.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    held = spark.read.parquet(path)
    counts = {r["length"]: r["count"] for r in held.groupBy("length").count().collect()}
    ranked = with_row_ids(held.select("_row", "length", key, "piece"), ["length", key, "piece"], "at", 0)
    before, total = {}, 0
    for length in sorted(counts):
        before[length], total = total, total + counts[length]
    places = np.array(sorted((before[p[0]] + p[1], *p) for p in best_fit(counts, capacity)), np.int64).reshape(-1, 6)

    def place(rows):
        while some := list(islice(rows, 10_000)):
            at = np.array([r[0] for r in some], np.int64)
            found = places[np.searchsorted(places[:, 0], at, side="right") - 1]
            turn, side = np.divmod(at - found[:, 0], found[:, 4])
            yield from (
                (r[1], s, o)
                for r, s, o in zip(some, (found[:, 3] + turn).tolist(), (found[:, 5] + side * found[:, 1]).tolist())
            )

    placed = map_rows(ranked.select("at", "_row"), place, "_row long, sequence_id long, offset long", 10_000)
    return held.join(placed, "_row").select(*pieces.columns, "sequence_id", "offset")


def with_checksums(packed: DataFrame) -> DataFrame:
    """``packed`` with ``ids_crc32``, of the ids as little-endian 32-bit integers, in place of ``ids``."""
    others = [c for c in packed.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(batch.num_columns - 1)
            values = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in pairwise(ids.offsets.to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], names=[*others, "ids_crc32"])

    schema = packed.select(*others).schema.add("ids_crc32", "long")
    return packed.select(*others, "ids").mapInArrow(run, schema)


def packed_documents_from_tables(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Place and checksum of every document piece, with the tokenizer file in ``folder`` (or TOKENIZER_DIR)."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = with_checksums(pack(token_pieces(documents(spark, tables_dir), path)))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
