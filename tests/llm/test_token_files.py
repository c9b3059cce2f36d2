import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm.packed_ids import pack, unpack
from quarry.llm.token_files import read_token_files, write_token_files


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**52) | st.integers(0, 5) | st.integers(0, 50_000), max_size=300), max_size=6))
def test_packed_ids_round_trip(sequences):
    lengths = np.array([len(s) for s in sequences], np.int64)
    ids = np.array([i for s in sequences for i in s], np.uint64)
    assert (unpack(*pack(ids, lengths), lengths) == ids).all()


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_files_hold_the_tokenizer_ids_in_order(spark, documents, prose, scratch, tokenizer_json):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [None, "", "don't 's a<|endoftext|>b x.Y,z", "́e é \x0bÉTÉ Straße ΑΣ İ 日本語", prose(1, 5000), "a", "a"]
    ids = [5, 3, 9, 1, 7, 2, 2]
    folder = os.path.join(scratch, "tokens")
    write_token_files(documents(texts, ids), folder, tokenizer_json, 1)
    got = sorted(read_token_files(spark, folder, with_ids=True).collect(), key=lambda r: r.start)
    start = 0
    for row, (i, text) in zip(got, sorted(zip(ids, texts), key=lambda r: r[0]), strict=True):
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.id, row.start, row.n_tokens, row.token_ids) == (i, start, len(want), want)
        assert row.ids_crc32 == zlib.crc32(np.array(want, "<u4"))
        start += len(want)


def test_no_documents(spark, documents, scratch, tokenizer_json):
    folder = os.path.join(scratch, "tokens")
    write_token_files(documents([]), folder, tokenizer_json, 1)
    assert read_token_files(spark, folder).count() == 0
