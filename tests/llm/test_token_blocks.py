import zlib

import numpy as np
import pytest

from selleratlas.llm import token_blocks
from selleratlas.llm.rans import Coder, FrequencyTable
from selleratlas.llm.subwords import SubwordEncoder
from selleratlas.llm.token_blocks import read_token_blocks, write_token_blocks


@pytest.mark.parametrize("n", [0, 1, 5, 1024, 131072, 131073, 400_001])
def test_codes_and_decodes_any_length(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 49_000).astype("<u4")
    symbols, counts = np.unique(np.append(ids, 48_999), return_counts=True)
    table = FrequencyTable.from_counts(symbols, counts)
    assert table.freqs.sum() == 1 << table.bits and table.freqs.min() >= 1
    coder = Coder(table)
    coded = coder.encode(ids)
    assert (coder.decode(coded) == ids).all()
    if n > 400_000:
        share = counts / counts.sum()
        entropy = -(share * np.log2(share)).sum() * n / 8
        assert coded.words.nbytes < 1.03 * entropy + 20_000


def test_single_symbol_and_unknown_symbol():
    coder = Coder(FrequencyTable.from_counts(np.array([7]), np.array([3])))
    ids = np.full(5000, 7, "<u4")
    assert (coder.decode(coder.encode(ids)) == ids).all()
    with pytest.raises(ValueError):
        coder.encode(np.array([8], "<u4"))


def test_word_memo_equals_whole_text_encoding(tokenizer_file):
    encoder = SubwordEncoder(tokenizer_file)
    assert encoder.by_word
    texts = [
        "", " ", "One two, two.\nTHREE's  café é!", "a\x1cb c\x1fd", "x y z\u0085w", "nul\x00 ́mark", "literal <|endoftext|> here",
        "日本語の文", "w" * 500 + " tail", "\U0001f600 \U0001f600ok 123 4.5",
    ]
    for text in texts * 2:
        assert encoder.encode(text) == encoder._plain(text), text


def test_round_trip_with_odd_rows(spark, tokenizer_file, tmp_path, monkeypatch):
    monkeypatch.setattr(token_blocks, "BLOCK_TOKENS", 50)
    texts = {5: "one two three", 2: None, 9: "", 7: "long words " * 3000, None: "no id", 1: "one two three"}
    rows = [(k, v, 1) for k, v in texts.items()] + [(5, "one two three", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(3)
    write_token_blocks(docs, str(tmp_path / "out"), 1, tokenizer_file)
    found = sorted(read_token_blocks(spark, str(tmp_path / "out")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, 1, 2, 5, 5, 7, 9]
    encoder, start = SubwordEncoder(tokenizer_file), 0
    for r in found:
        want = np.append(np.frombuffer(encoder._plain(texts[r.doc_id] or ""), "<u4"), 1).astype("<u4").tobytes()
        assert (r.start, r.n_tokens, zlib.crc32(r.token_ids)) == (start, len(want) // 4, zlib.crc32(want))
        start += r.n_tokens


def test_empty_table(spark, tokenizer_file, tmp_path):
    write_token_blocks(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), 1, tokenizer_file)
    assert read_token_blocks(spark, str(tmp_path / "none")).count() == 0
