"""Byte-level BPE encoding and decoding by longest match and backtracking.

Applying merges one by one costs more than linear time on long pieces.  Here
an Aho-Corasick automaton over the vocabulary finds the longest token that
starts at every byte, and the encoder takes longest tokens from left to right,
stepping back to a shorter one wherever two neighbours could not have come out
of the merges side by side.  A sequence in which all neighbours are compatible
is exactly what the merges produce, and each byte position is given up at most
once, so the work is linear in the piece's length.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.memo import Memo

#: How texts are cut into pieces before merging: contractions, words, numbers,
#: other symbols (each with one leading space) and runs of white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to id, from the lines ``<base64 token> <id>`` of a rank file."""
    pairs = (line.split() for line in data.splitlines() if line.strip())
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


class ByteBpe:
    """Encoder and decoder for one vocabulary of token bytes and merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._split = regex.compile(pattern).findall
        # The automaton searches strings: Latin-1 maps every byte to one character.
        self._automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self._automaton.make_automaton()
        self._shorter: dict[int, int] = {}
        self._parts = {rank: self._halves(rank) for rank in self.tokens}
        self._compatible = Memo(self._stay_apart, limit=1_000_000)
        self._packed = Memo(self._pack)

    def _pack(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        parts = [self.tokens[token][i:i + 1] for i in range(len(self.tokens[token]))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, token) for a, b in pairwise(parts)]
            at = ranks.index(min(ranks))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether the merges leave these neighbours as they are.

        Goes back in time from the finished tokens, undoing the latest merge
        next to the boundary each time.  If at some moment the tokens on the
        two sides could merge with each other before the merge just undone,
        the boundary would not have survived.
        """
        left, right = pair
        tokens, rank, halves = self.tokens, self.ranks.get, self._parts
        never = until = len(self.ranks) + 1
        while rank(tokens[left] + tokens[right], never) >= until:
            made_left, made_right = halves[left], halves[right]
            if made_left and (left > right or not made_right):
                until, left = left, made_left[1]
            elif made_right:
                until, right = right + 1, made_right[0]  # of equal merges the left one comes first
            else:
                return True
        return False

    def _next_shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of ``token``; -1 for a single byte."""
        found = self._shorter.get(token)
        if found is None:
            data = self.tokens[token]
            found = next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), -1)
            self._shorter[token] = found
        return found

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece, equal to applying all merges to it."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        size = len(piece)
        longest = [-1] * size
        for end, (token, length) in self._automaton.iter(piece.decode("latin-1")):
            longest[end - length + 1] = token  # later ends are longer matches
        usable = bytearray(b"\1") * (size + 1)
        ids: list[int] = []
        at, token = 0, longest[0] if size else -1
        while at < size:
            while token >= 0:
                end = at + len(self.tokens[token])
                if usable[end] and (not ids or self._compatible[ids[-1], token]):
                    break
                token = self._next_shorter(token)
            if token >= 0:
                ids.append(token)
                at = end
                token = longest[at] if at < size else -1
            else:
                # No token continues from here: take back the one that led here.
                usable[at] = 0
                if not ids:
                    raise ValueError("the vocabulary lacks single bytes of the text")
                token = ids.pop()
                at -= len(self.tokens[token])
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, each match of the split pattern encoded on its own."""
        return np.frombuffer(b"".join(map(self._packed.__getitem__, self._split(text))), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def encode_texts(df: DataFrame, ranks_file: bytes, id_col: str = "doc_id", text_col: str = "text",
                 pattern: str = SPLIT_PATTERN, keep_ids: bool = True) -> DataFrame:
    """Encode each row's text and decode it again.

    ``ranks_file`` is the content of a rank file (about a megabyte, fixed).
    Returns one row per input row: ``id_col``, ``n_tokens``, ``ids_sha256``
    (of the ids as little-endian unsigned 32-bit integers), ``decoded_sha256``
    and, with ``keep_ids``, the ``token_ids`` themselves.  A null text counts
    as empty: no tokens.  Other columns of ``df`` are not read, so their names
    cannot clash; repeated rows are encoded each.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(read_ranks(shared.value), pattern)
        for batch in batches:
            counts, ids_hash, text_hash, kept = [], [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py() or "")
                counts.append(len(ids))
                ids_hash.append(hashlib.sha256(ids).hexdigest())
                text_hash.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                if keep_ids:
                    kept.append(ids.astype(np.int32))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()),
                       pa.array(text_hash, pa.string())]
            if keep_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"] + ["token_ids"] * keep_ids
    id_type = df.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    rows = df.select(F.col(id_col), F.col(text_col).cast("string"))
    return rows.mapInArrow(run, schema + ", token_ids array<int>" * keep_ids)
