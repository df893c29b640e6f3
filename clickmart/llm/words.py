"""Words of whole texts as bytes, split at machine speed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
# ASCII letters (lower-cased), digits and every byte of a non-ASCII character
# stay; all other characters separate words.
_LETTERS = bytes(_LOWER[byte] if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256))


def letter_words(text: str | None) -> list[bytes]:
    """Lower-cased words of letters, digits and non-ASCII characters."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


def visible_words(text: str | None) -> list[bytes]:
    """Lower-cased words between ASCII white space."""
    return (text or "").encode("utf-8", "replace").translate(_LOWER).split()


def small_batches(batches: Iterator[pa.RecordBatch], max_bytes: int = 4 << 20,
                  max_rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of bounded size (at least one row each)."""
    for batch in batches:
        start = 0
        while start < batch.num_rows:
            rows = min(max_rows, batch.num_rows - start)
            while rows > 1 and batch.slice(start, rows).nbytes > max_bytes:
                rows = rows // 2
            yield batch.slice(start, rows)
            start += rows


