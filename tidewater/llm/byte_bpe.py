"""Byte-level BPE encoding and decoding with tiktoken and a rank file on each machine.

Texts go through tiktoken as ordinary text.  Long texts are first cut at boundaries where the
split pattern always begins a new match, so that the pieces encode exactly as the whole text:
before white space that follows another character.  A very long run of white space would
exhaust the pattern's stack; the pattern takes all but its last character as one match, which
is encoded directly.  Decoding joins the raw bytes of the ids, so any cut of the ids decodes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.texts import add_columns, documents, map_rows

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 100_000
# White space as the pattern's \s has it (Unicode's White_Space property).
_WHITE_POINTS = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_WHITE = "".join(map(chr, _WHITE_POINTS))
_LONG_WHITE = re.compile(f"[{_WHITE}]{{2000,}}")
_BOUNDARY = re.compile(f"(?<=[^{_WHITE}])[{_WHITE}]")


@lru_cache(maxsize=2)
def load_encoding(rank_file: str) -> tiktoken.Encoding:
    """The encoding of a local rank file (base64 token and rank per line)."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _pieces(text: str, size: int):
    """(piece, whether it is one match of white space), together the text."""
    start = 0
    for run in _LONG_WHITE.finditer(text):
        last = run.end() if run.end() == len(text) else run.end() - 1
        yield from _cut(text[start : run.start()], size)
        yield text[run.start() : last], True
        start = last
    yield from _cut(text[start:] if start else text, size)


def _cut(text: str, size: int):
    start = 0
    while len(text) - start > size:
        boundary = _BOUNDARY.search(text, start + size)
        if not boundary:
            break
        yield text[start : boundary.start()], False
        start = boundary.start()
    yield text[start:] if start else text, False


def encode(encoding: tiktoken.Encoding, text: str | None, size: int = PIECE_CHARS) -> list[int]:
    """Ids of a whole text (null: none), as one call over the text gives them."""
    if not text:
        return []
    if len(text) <= size and not _LONG_WHITE.search(text):
        return encoding.encode_ordinary(text)
    ids: list[int] = []
    for piece, white in _pieces(text, size):
        ids += encoding._encode_single_piece(piece) if white else encoding.encode_ordinary(piece)
    return ids


def decode(encoding: tiktoken.Encoding, ids: list[int]) -> bytes:
    return encoding.decode_bytes(ids)


def encode_texts(docs: DataFrame, rank_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with its ids; ``rank_file`` must exist on every machine."""

    def run(texts):
        encoding = load_encoding(rank_file)
        return ((encode(encoding, content),) for content in texts)

    return add_columns(docs, text, run, "ids array<int>", keep)


def decode_ids(encoded: DataFrame, rank_file: str, ids: str = "ids", key: str = "doc_id") -> DataFrame:
    """(key, data binary) of every row of ids; null ids decode to no bytes."""

    def run(rows):
        encoding = load_encoding(rank_file)
        for k, values in rows:
            yield k, decode(encoding, values or [])

    return map_rows(encoded.select(key, ids), run, f"{key} {dict(encoded.dtypes)[key]}, data binary", 200)


def round_trip_digests(docs: DataFrame, rank_file: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` with n_tokens, ids_sha256 and decoded_sha256 of every row.

    The digests are of the ids as little-endian 32-bit integers and of the bytes they decode to.
    Encoding and decoding share a task, so that the ids themselves never leave it.
    """

    def run(texts):
        encoding = load_encoding(rank_file)
        for content in texts:
            ids = encode(encoding, content)
            raw = np.array(ids, "<u4").tobytes()
            yield len(ids), hashlib.sha256(raw).hexdigest(), hashlib.sha256(decode(encoding, ids)).hexdigest()

    return add_columns(docs, text, run, "n_tokens long, ids_sha256 string, decoded_sha256 string", keep)


def token_digests_from_tables(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Token count and digests of every document, with the rank file in ``folder``.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    rank_file = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)
    return round_trip_digests(documents(spark, tables_dir), rank_file, ["doc_id"])
