"""Language, mixing, tokens, chat and scoring on small rows made up for the tests."""

import math
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm.chat import format_conversations, read_turns, unescape
from marquee.llm.language_id import predict_languages, train_language_model
from marquee.llm.lm_scoring import score_texts, sequence_codes, train_suffix_tree
from marquee.llm.repeats import word_codes
from marquee.llm.mixing import mix_sources
from marquee.llm.sentencepiece_codec import Codec, encode_texts
from marquee.session import work_dir

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
ODD = ["", " ", "  a  b ", "\ttab\n x", "x\r\ny", "<s> </s> <0x41>", "\x00a", "日本語 text", "👍🏽 ok", "===== aaaaaaaa     -"]


def test_languages_are_told_apart(spark):
    draw = np.random.default_rng(1)
    sounds = {"aa": ["tion", "ing", "the", "ed"], "bb": ["ung", "sch", "ein", "ü"]}
    rows = [(i, "".join(draw.choice(sounds[lang], 30)), lang) for i in range(80) for lang in sounds]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", None), (902, "½ 5 ²", None)], "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id % 4 != 2"))
    got = predict_languages(docs, model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got if r.doc_id < 900)
    assert {r.lang_pred for r in got if r.doc_id >= 900} == {"und"}
    none = docs.where("lang = 'zz'")
    assert {r.lang_pred for r in predict_languages(docs, train_language_model(none)).collect()} == {"und"}


def test_copies_do_not_crowd_out_other_texts(spark):
    draw = np.random.default_rng(1)
    sounds = {"aa": ["tion", "ing", "the", "ed"], "bb": ["ung", "sch", "ein", "ü"]}
    rows = [(i, "".join(draw.choice(sounds[lang], 30)), lang) for i in range(80) for lang in sounds]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    copied = docs.withColumn("copy", F.explode(F.expr("sequence(1, if(doc_id = 0, 6000, 1))")))
    got = predict_languages(docs, train_language_model(copied, per_language=40)).collect()
    assert all(r.lang_pred == r.lang for r in got)


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (i % 17), f"s{i % 4}" if i % 9 else None) for i in range(3000)] + [(9999, None, "s0")]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    words = sum(r.size for r in got)
    targets = {r.source: r.target for r in got}
    assert len(got) == len(rows) and sum(targets.values()) == pytest.approx(1.5 * words)
    for source, target in targets.items():
        mine = [r for r in got if r.source == source]
        assert sum(r.taken for r in mine) == pytest.approx(target, rel=0.01)
        assert target <= 2 * mine[0].source_size and all(r.taken <= 2 * r.size for r in mine)


@pytest.mark.skipif(not os.path.exists(MODEL), reason="needs a tokenizer file")
def test_ids_equal_the_library_and_decode(spark, data_root):
    from sentencepiece import SentencePieceProcessor
    texts = ODD + [r.text for r in spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).collect()]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in encode_texts(docs, MODEL).collect()}
    library = SentencePieceProcessor(model_file=MODEL)
    assert all(got[i].token_ids == library.encode(t) and got[i].decoded == t for i, t in enumerate(texts))
    assert got[-1].token_ids == [] and got[-1].decoded is None


def test_unigram_paths_have_the_best_sum():
    scores = {"▁": -3.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -2.2, "ba": -3.5, "bab": -5.6}
    codec = Codec({p: i for i, p in enumerate(scores)}, scores, [], merges=False, unknown=99)

    def best(text):
        paths = [(0.0, [])] if not text else [
            (scores[text[:n]] + best(text[n:])[0], [list(scores).index(text[:n]), *best(text[n:])[1]])
            for n in range(1, len(text) + 1) if text[:n] in scores]
        return max(paths)

    for word in ("abab", "babab", "aabba", "b"):
        assert codec.encode([word]).to_pylist()[0] == best("▁" + word)[1]


def test_reply_trees(spark):
    # A made-up tree: message 1 has replies 2 and 3, and 3 has reply 4; texts imitate the template.
    tricky = r"\### <turn>x<\text> </turn> ok"
    rows = [(7, 1, None, "user", tricky, 0.0), (7, 2, 1, "assistant", "low", 0.1), (7, 3, 1, "assistant", tricky, 0.9),
            (7, 4, 3, "user", None, 0.8), (8, 5, 99, None, "alone", None)]
    replies = spark.createDataFrame(rows, "conv_id long, message long, parent long, role string, text string, score double")
    got = {(r.conv_id, r.branch): r for r in format_conversations(replies, branches=2).collect()}
    assert read_turns(got[7, 1].formatted) == [("user", tricky), ("assistant", tricky), ("user", "")]
    assert read_turns(got[7, 2].formatted) == [("user", tricky), ("assistant", "low")]
    assert read_turns(got[8, 1].formatted) == [("", "alone")] and len(got) == 3
    span, = got[7, 1].mask
    assert unescape(got[7, 1].formatted[span.start:span.start + span.length]) == tricky


def test_scores_are_probabilities_and_contexts_help(spark):
    texts = ["a b a b a b c", "a b a b", "A b c a b", "b a", None, ""] * 5
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    tree = train_suffix_tree(docs)
    words = [[*(t or "").lower().split(), None] for t in [*texts, texts[0]]]
    seen = Counter(w for t in words for w in t)
    got = score_texts(docs, tree).collect()
    assert len(got) == len(words) and all(r.n_known == r.n_tokens for r in got)
    base = sum(math.log10((seen[w] + 1) / (seen.total() + len(seen) + 1)) for t in words for w in t)
    assert sum(r.base_score for r in got) == pytest.approx(base)
    assert sum(r.score for r in got) > base
    # After any context the chances of all known words and of an unseen one add up to one.
    table = {r.code: r for r in tree.table.collect()}

    def chance(words):
        """Of the last word after the others; the codes of a text end with those of its end token."""
        codes = [c.view(np.int64).tolist() for c in sequence_codes(" ".join(w for w in words if w), tree.depth)]
        last = -1 if words[-1] is None else -2
        word = table.get(codes[0][last])
        total = (word.base if word else 0) - math.log10(seen.total() + len(seen) + 1)
        for n in range(1, len(words)):
            before, whole = table.get(codes[n - 1][last - 1]), table.get(codes[n][last])
            total += (before and before.spare or 0) + (whole and whole.gain or 0)
        return 10 ** total

    for context in ([], ["a"], ["b", "a"], ["a", "b"], ["b", "c"]):
        assert sum(chance([*context, w]) for w in [*seen, "unseen"]) == pytest.approx(1)


def test_equal_words_have_equal_codes_wherever_they_stand():
    # Made-up words of all lengths up to 40 bytes, with zero bytes and bytes beyond ASCII.
    words = [bytes(b"a\0\xc3b\x1f"[(i * j + j * j) % 5] for j in range(n)) for n in range(1, 41) for i in range(7)] * 3
    text = b"".join(word + b" \t\n\x0b\r"[i % 5:i % 5 + 1 + i % 3 // 2] + b" " for i, word in enumerate(words))
    codes = word_codes(text).tolist()
    assert len(codes) == len(words)
    assert len(set(words)) == len(set(codes)) == len(set(zip(words, codes)))
    assert not len(word_codes(b"")) and not len(word_codes(b" \n"))


def test_a_large_corpus_teaches_rare_sequences_too(spark):
    texts = ["x " * 2_500_000, "a b", "a b"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, train_suffix_tree(docs)).collect()}
    assert got[1].score > got[1].base_score + 5


def test_counted_sequences_leave_the_disk(spark):
    def shuffled():
        disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f: f.stat().st_size for folder in disk.localDirs() for f in Path(folder.getPath()).rglob("shuffle_*.data")}

    texts = [" ".join(f"w{i * j % 997}" for j in range(2000)) for i in range(1, 40)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    before = shuffled()
    got = score_texts(docs, train_suffix_tree(docs))
    assert sum(size for f, size in shuffled().items() if f not in before) < 20_000
    assert got.count() == len(texts)
    assert not [*Path(work_dir(spark).removeprefix("file:")).glob("suffix-tree-steps-*")]
