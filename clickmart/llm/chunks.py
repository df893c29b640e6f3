"""Byte-level BPE over whole texts through a bounded memory of seen words.

A byte-level tokenizer first splits a text into pieces (a word with the space
before it, a run of digits, a run of marks) and encodes each piece by itself.
Pieces repeat so often that most ids come from memory, and the tokenizer only
sees a piece when it is new.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# How byte-level tokenizers split a text: English contractions, then letters,
# digits or marks with at most one space before them, then white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                       r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")


class Recent:
    """Remembers what was looked up lately, at most twice ``limit`` entries."""

    def __init__(self, limit: int):
        self._limit = limit
        self._old: dict = {}
        self.known: dict = {}

    def missing(self, keys: set) -> set:
        """The keys that are not remembered; all others are now in ``known``."""
        if len(self.known) > self._limit:
            self._old, self.known = self.known, {}
        missing = keys.difference(self.known)
        new = missing.difference(self._old)
        again = missing.difference(new)
        self.known.update(zip(again, map(self._old.__getitem__, again)))
        return new


# Encoders that this process keeps for its later tasks, by vocabulary.  Tasks that
# remember much themselves clear them first, so that the two do not add up.
kept_encoders: dict[bytes, ChunkEncoder] = {}


class ChunkEncoder:
    """Encodes texts; ``encode_many`` maps pieces to their ids as bytes.

    A single space between two visible characters always opens a piece, so a
    text is first cut there, which is quick, and only chunks that are new are
    split into pieces.  The memory's limit changes the speed, never the ids."""

    def __init__(self, encode_many: Callable[[list[str]], list[bytes]], limit: int = 400_000):
        self._encode_many = encode_many
        self._memory = Recent(limit)
        # White space is cut by what surrounds it, so it is no chunk by itself.
        self._gaps = Recent(limit // 8)

    def encode(self, texts: list[str | None], batch_chars: int = 1 << 22) -> Iterator[bytes]:
        """The ids of every text as bytes, in order; None encodes as empty."""
        batch, chars = [], 0
        for text in texts:
            batch.append(text or "")
            chars += len(batch[-1])
            if chars >= batch_chars:
                yield from self._encode_batch(batch)
                batch, chars = [], 0
        yield from self._encode_batch(batch)

    def _encode_batch(self, texts: list[str]) -> list[bytes]:
        if not texts:
            return []
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), " ", "\0 "), "\0")
        chunks = split.flatten().dictionary_encode()  # each distinct chunk is looked up once
        distinct, at = chunks.dictionary.to_pylist(), chunks.indices.to_numpy()
        self._learn(set(distinct))
        ids = list(map(self._memory.known.get, distinct))
        joined, ends = pa.array(ids, pa.binary()).take(chunks.indices), split.offsets.to_numpy()
        _, places, data = joined.buffers()
        places, data = np.frombuffer(places, np.int32)[ends].tolist(), (data or pa.py_buffer(b"")).to_pybytes()
        out = [data[start:end] for start, end in zip(places, places[1:])]
        unknown = np.flatnonzero(np.array([found is None for found in ids])[at])
        odd = set((np.searchsorted(ends, unknown, "right") - 1).tolist()) | {
            place for place, text in enumerate(texts) if "\0" in text}
        if odd:
            whole = {place: PIECES.findall(texts[place]) for place in odd}
            pieces = set().union(*whole.values())
            gaps = set(filter(str.isspace, pieces))
            self._learn(pieces - gaps)
            new = list(self._gaps.missing(gaps))
            self._gaps.known.update(zip(new, self._encode_many(new)))
            for place, found in whole.items():
                out[place] = b"".join((self._gaps if piece.isspace() else self._memory).known[piece] for piece in found)
        return out

    def _learn(self, chunks: set[str]) -> None:
        """Remember the ids of all chunks but those that white space touches.
        A chunk of letters alone is a piece; others are put together from the
        ids of their pieces."""
        new = self._memory.missing(chunks)
        words, mixed = set(), {}
        for chunk in new:
            word = chunk.rstrip(punctuation)
            if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
                if word == chunk:
                    words.add(chunk)
                else:
                    mixed[chunk] = word, chunk[len(word):]
            elif _stands_alone(chunk):
                mixed[chunk] = PIECES.findall(chunk)
        known = self._memory.known
        pieces = list(words.union(piece for found in mixed.values() for piece in found if piece not in known))
        known.update(zip(pieces, self._encode_many(pieces)))
        known.update({chunk: b"".join(map(known.__getitem__, found)) for chunk, found in mixed.items()})


def _stands_alone(chunk: str) -> bool:
    """Whether no white space touches the cuts on either side of a chunk."""
    return not chunk[-1:].isspace() and not (chunk[:1] == " " and chunk[1].isspace())
