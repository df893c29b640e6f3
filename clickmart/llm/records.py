"""Tokenised documents in length-delimited binary record files.

Every record is framed as

    length of the payload      8 bytes, little-endian
    masked CRC-32 of those 8   4 bytes
    payload                    the document's token ids
    masked CRC-32 of it        4 bytes

Ids take two bytes each where the vocabulary allows it, else four.  A checksum
is masked (rotated right by 15 bits, plus a constant) so that the checksum of
data that itself holds checksums stays useful.  Beside the files lies an offset
index, a Parquet table that locates each record, so a trainer can read records
in any order without scanning the files.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart.llm.chunks import ChunkEncoder
from clickmart.llm.tables import corpus_table
from clickmart.session import run_folder
from clickmart.sources.fs import qualified

MASK_DELTA = 0xA282EAD8
HEADER = struct.Struct("<QI")
FOOTER = struct.Struct("<I")
FRAME_BYTES = HEADER.size + FOOTER.size
# How byte-level vocabularies write a space.
_SPACE = "\u0120"
INDEX_SCHEMA = ("doc_id long, shard int, file string, offset long, payload_bytes int, "
                "id_bytes int, first_token long, n_tokens long")


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    """One record: length, its checksum, payload, its checksum."""
    length = struct.pack("<Q", len(payload))
    return length + FOOTER.pack(masked_crc(length)) + payload + FOOTER.pack(masked_crc(payload))


def unframe(data: memoryview) -> memoryview:
    """The payload of the record that starts ``data``; ValueError if damaged."""
    length, check = HEADER.unpack_from(data)
    if masked_crc(data[:8]) != check or len(data) < length + FRAME_BYTES:
        raise ValueError("damaged record length")
    payload = data[HEADER.size:HEADER.size + length]
    if masked_crc(payload) != FOOTER.unpack_from(data, HEADER.size + length)[0]:
        raise ValueError("damaged record payload")
    return payload


def _open_folder(folder: str):
    """The file system and path of a folder that is named with its scheme."""
    from pyarrow import fs
    scheme, _, path = folder.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{path}")


def write_token_records(documents: DataFrame, folder: str, tokenizer_json: bytes, end_id: int = 2,
                        file_bytes: int = 256 << 20, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Tokenise every document, append ``end_id`` and write record files under
    ``folder`` in ascending id order; returns the offset index.

    Rows are dealt to tasks by ranges of the id, so file after file holds
    ascending ids, and each task streams its rows: memory holds one batch.
    A task that is run again writes files of a new name, and the index names
    only the files of the attempt that succeeded.  A null text is a document
    of ``end_id`` alone; rows with a null id come first; rows that share an id
    are all written, ordered by text."""
    spark = documents.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    ordered = (documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    data_folder = f"{qualified(spark, folder)}/records"  # the store that the index goes to

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer
        model = Tokenizer.from_buffer(tokenizer.value)
        model.encode_special_tokens = True
        dtype = np.dtype("<u2" if max(model.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        end = np.array([end_id], dtype).tobytes()
        encoder = _remembered(model, dtype)
        filesystem, root = _open_folder(data_folder)
        filesystem.create_dir(root, recursive=True)
        shard, out, name, offset, first_token = TaskContext.get().partitionId(), None, "", 0, 0
        for batch in batches:
            payloads = [ids + end for ids in encoder.encode(batch.column(1).to_pylist())]
            located = []
            for payload in payloads:
                if out is None or offset >= file_bytes:
                    if out is not None:
                        out.close()
                    name, offset = f"{shard:06d}-{uuid.uuid4().hex}.rec", 0
                    out = filesystem.open_output_stream(f"{root}/{name}")
                out.write(frame(payload))
                n_tokens = len(payload) // dtype.itemsize
                located.append((shard, name, offset, len(payload), dtype.itemsize, first_token, n_tokens))
                offset += len(payload) + FRAME_BYTES
                first_token += n_tokens
            kinds = (pa.int32(), pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            names = ["doc_id", "shard", "file", "offset", "payload_bytes", "id_bytes", "first_token", "n_tokens"]
            columns = zip(*located) if located else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values, kind) for values, kind in zip(columns, kinds))], names)
        if out is not None:
            out.close()

    index_folder = f"{folder}/index"
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(index_folder)
    return spark.read.parquet(index_folder)


# One encoder for each tokenizer in a worker process, which serves many tasks.
_ENCODERS: dict[tuple, ChunkEncoder] = {}


def _remembered(model, dtype: np.dtype) -> ChunkEncoder:
    key = (hash(model.to_str()), dtype.str)
    if key not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use every core

        letter = "H" if dtype.itemsize == 2 else "I"
        # Marks ids of tokens that begin with a space.
        vocabulary = model.get_vocab()
        opens = np.zeros(max(vocabulary.values()) + 1, bool)
        opens[[at for token, at in vocabulary.items() if token.startswith(_SPACE)]] = True

        def encode_each(pieces: list[str]) -> Iterator[bytes]:
            for found in model.encode_batch_fast(pieces, add_special_tokens=False):
                ids = found.ids
                yield struct.pack(f"<{len(ids)}{letter}", *ids)

        def encode_words(words: list[str], at_once: int = 200) -> Iterator[bytes]:
            """Words after a space stay apart in one text, which saves most calls."""
            texts = ["".join(words[start:start + at_once]) for start in range(0, len(words), at_once)]
            for at, found in enumerate(model.encode_batch_fast(texts, add_special_tokens=False)):
                ids = np.array(found.ids, dtype)
                starts = (np.flatnonzero(opens[ids]) * dtype.itemsize).tolist()
                part = words[at * at_once:(at + 1) * at_once]
                if len(starts) == len(part):
                    data = ids.tobytes()
                    yield from map(data.__getitem__, map(slice, starts, [*starts[1:], None]))
                else:
                    yield from encode_each(part)

        def encode_many(pieces: list[str]) -> list[bytes]:
            words = [piece for piece in pieces if piece[:1] == " " and piece[1:].isalpha()]
            known = dict(zip(words, encode_words(words)))
            others = [piece for piece in pieces if piece not in known]
            known.update(zip(others, encode_each(others)))
            return list(map(known.__getitem__, pieces))

        _ENCODERS.clear()
        _ENCODERS[key] = ChunkEncoder(encode_many)
    return _ENCODERS[key]


def read_token_records(index: DataFrame, folder: str, run_bytes: int = 16 << 20) -> DataFrame:
    """Read the records that ``index`` lists, in any subset or order; returns
    its rows with ``ids``, the token ids as little-endian 32-bit integers.

    Neighbouring records are fetched in one read of up to ``run_bytes``.
    Every checksum is verified; a damaged record fails the job."""
    data_folder = f"{qualified(index.sparkSession, folder)}/records"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_folder(data_folder)
        opened, source = None, None
        for batch in batches:
            files, offsets = batch.column("file").to_pylist(), batch.column("offset").to_pylist()
            ends = [at + size + FRAME_BYTES for at, size in zip(offsets, batch.column("payload_bytes").to_pylist())]
            widths = batch.column("id_bytes").to_pylist()
            row = 0
            while row < batch.num_rows:
                last = row
                while (last + 1 < batch.num_rows and files[last + 1] == files[row] and offsets[last + 1] == ends[last]
                       and ends[last + 1] - offsets[row] <= run_bytes):
                    last += 1
                if files[row] != opened:
                    opened, source = files[row], filesystem.open_input_file(f"{root}/{files[row]}")
                data = memoryview(source.read_at(ends[last] - offsets[row], offsets[row]))
                ids = [np.frombuffer(unframe(data[offsets[i] - offsets[row]:]), f"<u{widths[i]}").astype("<u4").tobytes()
                       for i in range(row, last + 1)]
                part = batch.slice(row, last + 1 - row)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(ids, pa.binary())],
                                                 [*part.schema.names, "ids"])
                row = last + 1

    return index.mapInArrow(read, f"{INDEX_SCHEMA}, ids binary")


def with_global_start(index: DataFrame) -> DataFrame:
    """Add ``start``, the number of tokens in all records before each one.

    Shards ascend with the id, so only one total per shard is summed up."""
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("shard_tokens"))
    before = totals.select("shard", F.coalesce(F.sum("shard_tokens").over(
        Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("tokens_before"))
    return index.join(before, "shard").withColumn("start", F.col("tokens_before") + F.col("first_token"))


def token_record_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the whole ``documents`` table as token records, read the files
    back, and report each document's place, length and checksum."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        tokenizer = file.read()
    folder = run_folder(spark, "token-records")
    index = write_token_records(corpus_table(spark, root, "documents"), folder, tokenizer)
    return with_global_start(read_token_records(index, folder).select(
        "doc_id", "shard", "first_token", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))).select("doc_id", "start", "n_tokens", "ids_crc32")
