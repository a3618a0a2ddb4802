import gc
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from pettyledger.llm import byte_bpe

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})


def odd_texts():
    letters = random.Random(5)
    mixed = ["".join(letters.choices("ab \n\t'sthe1éß中😀_-\x1c ", k=letters.randint(1, 300))) for _ in range(300)]
    return [None, "", " ", "the", "a" * 3000, " " * 700, "abc" * 400, "é" * 600, "<|endoftext|>", *mixed, mixed[0]]


def test_ids_equal_the_tokenizer_library_and_decode_to_the_text(spark, library):
    texts = odd_texts()
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, N_Tokens string")
    encoded = byte_bpe.encode(rows, RANKS)
    out = {r.doc_id: r for r in byte_bpe.decode(encoded, RANKS).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        ids = np.frombuffer(out[i].token_ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text or "")
        assert out[i].n_tokens == len(ids)
        assert bytes(out[i].decoded) == (text or "").encode()


def test_encoding_and_verifying_in_one_step(spark, library):
    rows = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id long, text string")
    out = byte_bpe.encode_verified(rows, RANKS).collect()
    assert all(r.decodes_to_text and r.n_tokens == len(library.encode_ordinary(r.text or "")) for r in out)


def test_digests_of_a_stored_table(spark, library, tmp_path):
    spark.createDataFrame([(1, "Two words"), (2, None)], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in byte_bpe.token_digests(spark, str(tmp_path)).collect()}
    ids = np.array(library.encode_ordinary("Two words"), "<u4").tobytes()
    assert (rows[1].n_tokens, rows[1].ids_sha256) == (len(ids) // 4, hashlib.sha256(ids).hexdigest())
    assert rows[1].decoded_sha256 == hashlib.sha256(b"Two words").hexdigest()
    assert (rows[2].n_tokens, rows[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(none, RANKS), RANKS).count() == 0


def test_workers_keep_no_encoder_after_their_task(spark):
    def encoders(batches):
        for _ in batches:
            gc.collect()
            yield pa.RecordBatch.from_pydict({"n": [sum(isinstance(o, byte_bpe.Encoder) for o in gc.get_objects())]})

    rows = spark.createDataFrame([(1, "the cat")], "doc_id long, text string").coalesce(1)
    for encoded in (byte_bpe.encode(rows, RANKS), byte_bpe.encode_verified(rows, RANKS)):
        assert encoded.count() == len(encoded.collect()) == 1
        assert [r.n for r in rows.mapInArrow(encoders, "n long").collect()] == [0]
