"""Byte-level BPE by prefix dynamic programming.

For every prefix of a byte string, exactly one token can end its encoding.
Storing that token for each prefix gives the encoding of any prefix by walking
back from its end.  More bytes can be appended without encoding the start anew,
and after an edit only the prefixes near it have to be computed again.

A token may end a prefix when it fits the token that ends what stands before
it: BPE, given the bytes of both, would produce just these two tokens.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.chunks import ChunkEncoder, kept_encoders
from clickmart.llm.tables import corpus_table

_MAX_PAIRS = 1_000_000


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens and ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class PrefixBpe:
    """The tokens that may end each prefix, for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        # The ends of all tokens, with the token's rank where the end is a token.
        self._ends = {token[at:]: None for token in ranks for at in range(1, len(token))} | ranks
        self._fits: dict[tuple[int | None, int], bool] = {}

    def merge(self, data: bytes) -> list[int]:
        """Plain BPE: join the neighbours of lowest rank until none is left."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(parts[i] + parts[i + 1], len(self.ranks) + 1 << 32), i)
                           for i in range(len(parts) - 1))
            if rank > len(self.ranks) + 1 << 31:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def fits(self, before: int | None, token: int) -> bool:
        """Whether ``token`` may follow ``before`` (None: start a text)."""
        key = (before, token)
        found = self._fits.get(key)
        if found is None:
            if len(self._fits) > _MAX_PAIRS:
                self._fits.clear()
            if before is None:
                found = self.merge(self.tokens[token]) == [token]
            else:
                found = self.merge(self.tokens[before] + self.tokens[token]) == [before, token]
            self._fits[key] = found
        return found

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The token that ends ``data[:end]``, given those of all shorter prefixes."""
        ends, fits, found, start = self._ends, self._fits, [], end - 1
        while start >= 0 and (piece := data[start:end]) in ends:
            found.append(ends[piece])
            start -= 1
        for token in reversed(found):
            start += 1
            if token is not None:
                before = last[start - 1] if start else None
                known = fits.get((before, token))
                if known or known is None and self.fits(before, token):
                    return token
        raise ValueError("the vocabulary lacks a byte")

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece; a piece that is a token is that token."""
        token = self.ranks.get(piece)
        return [token] if token is not None else PrefixEncoding(self, piece).ids() if piece else []


class PrefixEncoding:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, bpe: PrefixBpe, data: bytes = b""):
        self._bpe, self.data, self.last = bpe, b"", []
        self.append(data)

    def append(self, data: bytes) -> None:
        """Extend the string; what is stored for it so far stays valid."""
        start, self.data = len(self.data), self.data + data
        last_token, whole, last = self._bpe.last_token, self.data, self.last
        for end in range(start + 1, len(whole) + 1):
            last.append(last_token(whole, end, last))

    def become(self, data: bytes) -> None:
        """Hold ``data`` instead; what is stored for a common start stays."""
        same, most = 0, min(len(data), len(self.data))
        while same < most and data[same] == self.data[same]:
            same += 1
        del self.last[same:]
        self.data = data[:same]
        self.append(data[same:])

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of ``[start:stop]``; returns how many prefixes
        were computed again.  Once as many prefixes in a row as a token has
        bytes end as before, so do all that follow."""
        rest = self.last[stop:]
        self.data = self.data[:start] + data + self.data[stop:]
        del self.last[start:]
        changed, same = start + len(data), 0
        while len(self.last) < len(self.data) and same < self._bpe.longest:
            end = len(self.last) + 1
            self.last.append(self._bpe.last_token(self.data, end, self.last))
            same = same + 1 if end > changed and self.last[-1] == rest[end - changed - 1] else 0
        done = len(self.last)
        self.last.extend(rest[done - changed:] if done < len(self.data) else [])
        return done - start

    def ids(self, end: int | None = None) -> list[int]:
        """The encoding of the first ``end`` bytes, or of all."""
        end, out = len(self.data) if end is None else end, []
        while end:
            out.append(self.last[end - 1])
            end -= len(self._bpe.tokens[out[-1]])
        return out[::-1]


def _encoder(ranks_file: bytes) -> ChunkEncoder:
    if ranks_file not in kept_encoders:
        kept_encoders[ranks_file] = _new_encoder(ranks_file)
    return kept_encoders[ranks_file]


def _new_encoder(ranks_file: bytes) -> ChunkEncoder:
    bpe = PrefixBpe(parse_ranks(ranks_file))

    held = PrefixEncoding(bpe)

    def encode_many(pieces: list[str]) -> list[bytes]:
        # In sorted order, most of a piece is encoded with the one before it.
        coded = {}
        for data in sorted({piece.encode() for piece in pieces}):
            token = bpe.ranks.get(data)
            if token is None:
                held.become(data)
            ids = held.ids() if token is None else [token]
            coded[data] = struct.pack(f"<{len(ids)}I", *ids)
        return [coded[piece.encode()] for piece in pieces]
    return ChunkEncoder(encode_many)


@cache
def _tokens(ranks_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in parse_ranks(ranks_file).items()}


def _encoded(batches: Iterator[pa.RecordBatch], ranks_file: bytes) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(ranks_file)
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            ids = pa.array(list(encoder.encode(part.column(1).to_pylist())), pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), ids], ["doc_id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], ranks_file: bytes) -> Iterator[pa.RecordBatch]:
    token = _tokens(ranks_file).__getitem__
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            texts = [b"".join(map(token, np.frombuffer(ids or b"", "<u4").tolist()))
                     for ids in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                             [*part.schema.names, "decoded"])


def encode_texts(documents: DataFrame, ranks_file: bytes, id_column: str = "doc_id",
                 text_column: str = "text", decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, each whole text's token ids as little-endian
    32-bit integers.  A null or empty text has no ids; rows keep their number,
    repeated ones included.

    ``decode`` adds ``decoded`` as ``decode_ids`` does, in the same Python
    process: one that only decodes would later encode as well, and each that
    encodes keeps hundreds of megabytes of known words."""
    ranks = documents.sparkSession.sparkContext.broadcast(ranks_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encoded(batches, ranks.value)
        return _decoded(encoded, ranks.value) if decode else encoded

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")
                            ).mapInArrow(encode, "doc_id long, ids binary" + ", decoded binary" * decode)


def decode_ids(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for."""
    ranks = encoded.sparkSession.sparkContext.broadcast(ranks_file)
    fields = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes)
    return encoded.mapInArrow(lambda batches: _decoded(batches, ranks.value), f"{fields}, decoded binary")


def _ranks_file(tokenizer_dir: str | None) -> bytes:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def encoding_digests(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every text; per document its number of ids and the
    digests of the ids and of the decoded bytes."""
    ranks = _ranks_file(tokenizer_dir)
    return encode_texts(documents, ranks, decode=True).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoding_digests_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return encoding_digests(corpus_table(spark, root, "documents"))
