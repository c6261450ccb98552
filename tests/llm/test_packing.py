import os

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from factorlab.llm.batches import chunks
from factorlab.llm.packing import WordTokenizer, _tokenizer, binary_pieces, pack

from tests.llm.data import docs

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_join_to_the_tokenizers_ids(spark):
    texts = [
        "It's a test, isn't it?  Don't!", "é É ΑΣ ς\u0085x y \x1c z", "a.b,c d'S 'll ''s !'t 12 3.5", "<|endoftext|> and <|startoftext|>x, <|ENDOFTEXT|> a.<|startOfText|>x",
        "日本語 テスト, русский.Текст", "", None, "long words " * 3000, "\ttabs\r\nand lines\x0b",
    ]
    tokenizer = Tokenizer.from_file(PATH)
    rows = pack(docs(spark, texts), PATH).collect()
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["tokens"], "<u4") for r in own]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert all(r["length"] in [1 << k for k in range(12)] and r["doc_tokens"] == len(ids) for r in own)


def test_binary_pieces():
    assert binary_pieces(5000, 2048) == [(0, 2048), (2048, 2048), (4096, 512), (4608, 256), (4864, 128), (4992, 8)]
    assert binary_pieces(0, 8) == []


def test_longest_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack(docs(spark, ["a"]), PATH, longest=1000)


def test_words_beyond_ascii_stay_whole_in_every_part():
    texts = pa.array([f"à la façon {i}, ça Été." for i in range(50)])
    tokenizer = WordTokenizer(open(PATH, "rb").read())
    got = [ids.tolist() for _, part in chunks(texts, 200) for ids in tokenizer.encode(part)]
    assert got == [e.ids for e in tokenizer.tokenizer.encode_batch(texts.to_pylist(), add_special_tokens=False)]


def test_workers_keep_no_words_after_a_task(spark):
    assert pack(docs(spark, ["some words to keep"] * 64), PATH).count() == 2 * 64
    with open(PATH, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def kept(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(_tokenizer(vocabulary.value).place)]})

    assert {r["n"] for r in spark.range(0, 64, 1, 16).mapInArrow(kept, "n long").collect()} == {0}
