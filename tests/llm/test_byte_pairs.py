"""Byte-pair encoding against the tiktoken library, and back to the same text.  All texts are made up."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from ledgerline.llm import byte_pairs as B
from ledgerline.llm.queries import default_ranks
from tests.llm.support import SCHEMA, frame, odd_rows, prose

tiktoken = pytest.importorskip("tiktoken")


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def ranks_file(request):
    return os.path.join(os.path.dirname(default_ranks()), request.param)


@pytest.fixture(scope="module")
def library(ranks_file):
    return tiktoken.Encoding("test", pat_str=B.SPLIT_PATTERN, mergeable_ranks=B.read_ranks(B.read_table(ranks_file)), special_tokens={})


def test_random_texts_have_the_ids_of_the_library(ranks_file, library):
    r, codec = random.Random(3), B.BytePairCodec(B.read_table(ranks_file))
    signs = "aeiountrsABé漢字🙂́\x1c\x85\xa0​  \t\r\n'sdl019.,!-٠²Ⅷß"
    texts = ["".join(r.choices(signs, k=r.randint(0, 60))) for _ in range(5000)]
    texts += ["a" * 5000, "".join(r.choices("etaoin", k=3000)), "<|endoftext|>", " " * 300, prose(1, 500)]
    for text in texts:
        ids = library.encode_ordinary(text)
        assert codec.encode(text) == b"".join(k.to_bytes(4, "little") for k in ids), repr(text)
        assert codec.decode(pa.array([[], ids], pa.list_(pa.int32()))).to_pylist() == [b"", text.encode()]


def test_documents_are_encoded_whole_and_decoded_again(spark, ranks_file, library, monkeypatch):
    monkeypatch.setattr(B, "REMEMBERED", 10)
    rows = odd_rows()
    encoded = B.encode_documents(frame(spark, rows), ranks_file)
    back = [(r.doc_id, r.tokens, bytes(r.decoded)) for r in B.decode_documents(encoded, ranks_file).collect()]
    want = [(i, library.encode_ordinary(text or ""), (text or "").encode()) for i, text, *_ in rows]
    assert sorted(back, key=repr) == sorted(want, key=repr)


def test_no_documents(spark, ranks_file):
    encoded = B.encode_documents(spark.createDataFrame([], SCHEMA), ranks_file)
    assert B.id_digests(B.decode_documents(encoded, ranks_file)).collect() == []
