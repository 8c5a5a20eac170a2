"""Token files and packed sequences against the tokenizer's own output; all texts are made up for the test."""

import os
import random
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinelytics.llm.packing import pack_documents, pack_patterns
from cinelytics.llm.token_files import read_token_files, write_token_files


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    bits = [" ", "  ", "\n", "\n\n", "a", "the", "'s", "1", "é", ".", ",", "\t", " ", "<|endoftext|>", "Haus", "ñ"]
    rows = [(1, None), (2, ""), (3, " "), (5, "same"), (5, "same"), (4, "long " * 3000)]
    return rows + [(i, "".join(pick.choice(bits) for _ in range(pick.randint(1, 400)))) for i in range(6, 90)]


def ids_of(text, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def checksum(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_token_files_give_back_the_ids(spark, texts):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    write_token_files(spark.createDataFrame(texts, "doc_id long, text string"), folder, end_id=2)
    start = 0
    rows = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert len(rows) == len(texts)
    for row, (doc_id, text) in zip(rows, sorted(texts, key=lambda r: r[0])):
        ids = ids_of(text, 2)
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == ids
        start += len(ids)


def test_every_id_is_packed_once(spark, texts):
    rows = pack_documents(spark.createDataFrame(texts, "doc_id long, text string"), capacity=64).collect()
    want = sorted((i, at, checksum(ids[at : at + 64])) for i, t in texts for ids in [ids_of(t, 0)] for at in range(0, len(ids), 64))
    assert sorted((r.doc_id, r.start, r.ids_crc32) for r in rows) == want
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)]).tolist()
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64


def test_patterns_use_every_length_as_often_as_it_occurs():
    pick = random.Random(3)
    for _ in range(200):
        wanted = {n: pick.randint(1, 9) for n in range(1, 33) if pick.random() < 0.6}
        used = {}
        for lengths, count in pack_patterns(wanted, 32):
            assert sum(lengths) <= 32
            for n in lengths:
                used[n] = used.get(n, 0) + count
        assert used == wanted


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    write_token_files(none, folder, end_id=2)
    assert read_token_files(spark, folder).count() == 0
    assert pack_documents(none).count() == 0
