"""Byte-level byte-pair encoding in linear time, and its inverse.

Merging pairs by rank one after the other is quadratic in the length of a
word.  A sequence of tokens equals the merged result exactly when each two
neighbours would stay apart if they were encoded together, so the encoder takes
the longest token that matches at each position and steps back to a shorter
one when it doesn't get along with its left neighbour.  Longest matches come
from an Aho-Corasick automaton; it holds text, so bytes are mapped to the
Latin-1 characters of the same numbers.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ownerpulse.llm.batches import map_texts

#: Splits a text into words that are encoded separately.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTES = "surrogateescape"  # invalid bytes stay what they are
RANKS_FILE = "byte_bpe_50k.tiktoken"
_WORDS_KEPT = 150_000  # new words that a worker remembers before it forgets those not seen since the last time


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file (lines of base64 token and rank); by default the one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class _Words(dict):
    """Token ids by word, four bytes each; a missing word is encoded when it is looked up."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self.encode(word.encode("utf-8", _BYTES))
        if len(word) <= 64:
            if len(self) >= _WORDS_KEPT:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found


class BytePairCodec:
    """Encode texts to token ids and back by a table of ranks.

    Inside, tokens and words are Latin-1 text with one character per byte.
    """

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.tokens = pa.array([token for token, _ in sorted(ranks.items(), key=lambda x: x[1])], pa.large_binary())
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.ids = {token: np.int32(rank).tobytes() for token, rank in self.ranks.items()}
        self.split = regex.compile(split).findall
        self.reach = max(map(len, ranks))
        self.apart = lru_cache(maxsize=1 << 17)(self._apart)
        self.words = _Words(self.encode_word)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds tokens in text; decoding does without it."""
        found = ahocorasick.Automaton()
        for token in self.ranks:
            found.add_word(token, token)
        found.make_automaton()
        return found

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text."""
        return np.frombuffer(b"".join(map(self.words.__getitem__, self.split(text))), np.int32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of token ids stands for; a null list stands for none."""
        ends = ids.offsets.to_numpy()
        tokens = self.tokens.take(ids.values.slice(ends[0], ends[-1] - ends[0]))
        _, offsets, data = tokens.buffers()
        starts = np.frombuffer(offsets, np.int64)[ends - ends[0]] if len(tokens) else np.zeros(len(ends), np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(starts), data or pa.py_buffer(b"")]).cast(pa.binary())

    def encode_word(self, word: bytes) -> bytes:
        text = word.decode("latin-1")
        if text in self.ids:
            return self.ids[text]
        taken = [token for _, token in self.automaton.iter_long(text)]
        for i, (left, right) in enumerate(zip(taken, taken[1:]), 1):
            if not self.apart(left, right):
                taken = self.backtrack(text, taken[:i], right)
                break
        return b"".join([self.ids[token] for token in taken])

    def backtrack(self, text: str, taken: list[str], token: str) -> list[str]:
        """The one sequence of tokens in which all neighbours stay apart, tried from the longest tokens down.

        ``taken`` are the tokens so far, and ``token`` is the longest one after them.
        """
        end = len(text)
        dead = bytearray(end + 1)  # positions from which the rest can't be encoded
        at = sum(map(len, taken))
        while at < end:
            while token and (dead[at + len(token)] or taken and not self.apart(taken[-1], token)):
                token = self.shorter(token)
            if token:
                taken.append(token)
                at += len(token)
                token = self.longest(text, at) if at < end else ""
            else:
                dead[at] = 1
                token = taken.pop()
                at -= len(token)
        return taken

    def longest(self, text: str, at: int) -> str:
        """The longest token at a position; there is one, as every single byte is a token."""
        if len(text) - at > 16:
            return next(self.automaton.iter_long(text[at : at + self.reach]))[1]
        rest = text[at:]
        return rest if rest in self.ranks else self.shorter(rest)

    def shorter(self, token: str) -> str:
        """The longest token that is a proper prefix of this one, or nothing."""
        token = token[:-1]
        while token and token not in self.ranks:
            token = token[:-1]
        return token

    def _apart(self, left: str, right: str) -> bool:
        """Whether two tokens stay as they are when their bytes are merged by rank."""
        return self.merge(left + right) == [left, right]

    def merge(self, word: str) -> list[str]:
        """The definition: join the neighbours of lowest rank, the first of equals, until none can be joined."""
        parts, none = list(word), len(self.ranks)
        rank_of = self.ranks.get
        while len(parts) > 1:
            joined = [rank_of(a + b, none) for a, b in zip(parts, parts[1:])]
            lowest = min(joined)
            if lowest == none:
                break
            i = joined.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


@lru_cache(maxsize=2)
def codec(ranks: bytes) -> BytePairCodec:
    """One codec per worker process and rank file."""
    return BytePairCodec(parse_ranks(ranks))


def encode(df: DataFrame, ranks: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Replace ``text_col`` by its token ids; a null or empty text has none.

    Bytes that aren't valid UTF-8 are encoded like symbols and come back as they were.  Repeated rows stay.
    """

    def encoder():
        encode_text = codec(ranks).encode
        return lambda text: (encode_text(text.decode("utf-8", _BYTES) if text else ""),)

    return map_texts(df, text_col, encoder, f"{ids_col} array<int>")


def decode(df: DataFrame, ranks: bytes, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids of each row stand for; null ids give empty bytes."""
    df = df.drop(bytes_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_ids = codec(ranks).decode
        for batch in batches:
            decoded = of_ids(batch.column(batch.schema.get_field_index(ids_col)))
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=[*batch.schema.names, bytes_col])

    return df.mapInArrow(run, T.StructType(list(df.schema.fields)).add(bytes_col, "binary"))
