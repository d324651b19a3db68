"""Byte-pair ids against the tokenizers library, on texts made up to be awkward and on whole documents."""

import os

import numpy as np
import pytest
import regex

from marquee.llm.byte_pair_codec import BytePairCodec, PairMerger, encode_texts, piece_starts

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
ODD = ["", " ", "  a  b ", "\ttab\n x  \n  y \n\n z", "x\r\ny", "<|endoftext|>a<|endoftext|> <|endoftext|><|endoftext|", "\x00a",
       "日本語 text", "👍🏽 ok", "===== aaaaaaaa     -", "don't we'll I'M 's", "q\x1c\x1d r\x85 s　 ​t", "a" * 3000, " " * 77 + "q"]


def merged_step_by_step(symbols, pairs, merged):
    symbols = list(symbols)
    while True:
        ranked = [(pairs.index(p), i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in pairs]
        if not ranked:
            return symbols
        rank, at = min(ranked)
        symbols[at:at + 2] = [merged[rank]]


def test_merging_takes_the_leftmost_pair_of_the_lowest_rank():
    draw = np.random.default_rng(5)
    pairs, merged = [(0, 0), (1, 0), (3, 0), (0, 1), (4, 3), (3, 3), (7, 1)], [3, 4, 5, 6, 7, 8, 9]
    merger = PairMerger(np.array(pairs), np.array(merged))
    words = [draw.integers(0, 3, n) for n in [1, 2, 3, 40, *draw.integers(1, 12, 300)]]
    ids, counts = merger.merge(np.concatenate(words), np.array([len(w) for w in words]))
    got = np.split(ids, np.cumsum(counts)[:-1])
    assert [g.tolist() for g in got] == [merged_step_by_step(w.tolist(), pairs, merged) for w in words]


def test_pieces_begin_where_the_pattern_of_byte_level_tokenizers_matches():
    pattern = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    draw = np.random.default_rng(7)
    letters = [*"  \n\t'''strevmlldx12²é日👍́\x1c\x85　.,_", "'re", "'ll", " '"]
    texts = ODD + ["".join(draw.choice(letters, n)) for n in draw.integers(0, 12, 3000)]
    ends = np.cumsum([0, *map(len, texts)])
    expected = [at + m.start() for at, text in zip(ends.tolist(), texts) for m in pattern.finditer(text)]
    assert piece_starts("".join(texts), ends).tolist() == expected


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_each_distinct_piece_is_merged_once(monkeypatch):
    codec, merged = BytePairCodec(TOKENIZER), []
    merge = codec.merger.merge
    monkeypatch.setattr(codec.merger, "merge", lambda symbols, sizes: merged.extend(sizes.tolist()) or merge(symbols, sizes))
    codec.encode(["a river, a river. a river\n", "a river!"])
    codec.encode(["a river; a river"])
    # "a", " a", " river", ",", ".", a line break, "!" and ";".
    assert sorted(merged) == [1, 1, 1, 1, 1, 1, 2, 6]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a tokenizer file")
def test_ids_and_texts_equal_the_library(spark, data_root):
    from tokenizers import Tokenizer
    texts = ODD + [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect()]
    rows = [(i, t, -1, "kept out") for i, t in enumerate(texts)]
    # Ids may repeat or be null, and other columns may have the names of results.
    docs = spark.createDataFrame([*rows, (None, "a b", 0, ""), (-1, None, 0, ""), (0, "", 0, "")],
                                 "doc_id long, text string, n_tokens int, decoded string")
    got = encode_texts(docs, TOKENIZER).collect()
    library = Tokenizer.from_file(TOKENIZER)
    assert len(got) == len(texts) + 3
    for row in got:
        text = texts[row.doc_id] if row.doc_id is not None and row.doc_id >= 0 else "a b" if row.doc_id is None else ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.token_ids == ids and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False) == text
    assert encode_texts(docs.where("false"), TOKENIZER).collect() == []
