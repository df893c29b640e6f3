"""Token records and prefix BPE against the tokenizer libraries."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from helpers import by_id, empty_documents, odd_documents
from tokenizers import Tokenizer

from clickmart.llm import prefix_bpe, records, toxicity
from clickmart.llm.chunks import PIECES, kept_encoders
from clickmart.llm.tables import ship_package
from clickmart.session import run_folder


def tokenizer_file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def ranks():
    return prefix_bpe.parse_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_records_round_trip_and_order(spark):
    ship_package(spark)
    documents, folder = odd_documents(spark), run_folder(spark, "records-test")
    data = tokenizer_file("byte_bpe_50k.json")
    index = records.write_token_records(documents, folder, data, file_bytes=20_000)
    found = by_id(records.with_global_start(records.read_token_records(index, folder)))
    model, start = Tokenizer.from_buffer(data), 0
    for row in sorted(documents.collect(), key=lambda row: row["doc_id"]):
        ids = np.array([*model.encode(row["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        assert bytes(found[row["doc_id"]]["ids"]) == ids.tobytes()
        assert found[row["doc_id"]]["start"] == start
        start += len(ids)
    one = records.read_token_records(index.where("doc_id = 6"), folder).first()
    assert one["n_tokens"] * 4 == len(one["ids"])


def test_damaged_records_are_noticed():
    framed = records.frame(b"payload")
    assert bytes(records.unframe(memoryview(framed))) == b"payload"
    for at in range(len(framed)):
        damaged = bytearray(framed)
        damaged[at] ^= 1
        with pytest.raises(ValueError):
            records.unframe(memoryview(bytes(damaged)))


def test_no_documents_give_no_records(spark):
    ship_package(spark)
    folder = run_folder(spark, "records-empty")
    index = records.write_token_records(empty_documents(spark), folder, tokenizer_file("byte_bpe_50k.json"))
    assert records.with_global_start(records.read_token_records(index, folder)).count() == 0


def test_encoding_equals_the_library_and_decodes(spark, ranks):
    ship_package(spark)
    library = tiktoken.Encoding("own", pat_str=PIECES.pattern.replace(r"\p{White_Space}", r"\s").replace(
        r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})
    documents = odd_documents(spark)
    found = by_id(prefix_bpe.encoding_digests(documents))
    for row in documents.collect():
        text = row["text"] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        got = found[row["doc_id"]]
        assert (got["n_tokens"], got["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert got["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert prefix_bpe.encoding_digests(empty_documents(spark)).count() == 0


def test_one_process_encodes_and_decodes(spark):
    ship_package(spark)
    plan = prefix_bpe.encoding_digests(odd_documents(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_encoders_make_room_for_other_work():
    """Scoring in a process that has encoded before leaves no encoder there."""
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array(["some words"])], ["doc_id", "text"])
    data = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    assert next(prefix_bpe._encoded(iter([batch]), data)).num_rows == 1 and data in kept_encoders
    model = toxicity.train_model([("some words", 0), ("other words", 1)] * 6)
    assert sum(scored.num_rows for scored in toxicity.score_batches(iter([batch]), model)) == 1
    assert not kept_encoders


def test_appends_and_edits_equal_encoding_anew(ranks):
    bpe, chance = prefix_bpe.PrefixBpe(ranks), random.Random(4)
    for _ in range(300):
        data = bytes(chance.choice(b"abthe aing") for _ in range(60))
        encoding = prefix_bpe.PrefixEncoding(bpe, data[:30])
        encoding.append(data[30:])
        assert encoding.ids() == bpe.merge(data)
        start, new = chance.randrange(60), bytes(chance.choice(b"thea") for _ in range(chance.randrange(5)))
        stop = chance.randrange(start, 60)
        encoding.replace(start, stop, new)
        assert encoding.data == data[:start] + new + data[stop:]
        assert encoding.ids() == bpe.merge(encoding.data)


def test_masked_checksum_is_reversible():
    masked = (records.masked_crc(b"abc") - records.MASK_DELTA) & 0xFFFFFFFF
    assert (masked << 15 | masked >> 17) & 0xFFFFFFFF == zlib.crc32(b"abc")
