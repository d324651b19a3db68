"""Score texts with a probabilistic suffix tree over words.

The tree is a Spark table.  Each sequence of words in it carries what it adds to a text's log
probability wherever it occurs, so a text's score is a sum over its sequences.  Sequences are
dealt out by their codes, many in a row, and counted or looked up a partition at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.common import release_memory
from marquee.llm.repeats import U, _mix, word_codes
from marquee.session import fresh_path
from marquee.sources.versioned import remove_folder

#: The code of the token that ends every text.
END = 1
_FACTOR = U(0x9E3779B97F4A7C15)
#: A word that no text holds, since it is not valid UTF-8; it stands for the end.
_END_WORD = b" \xff "
_END_CODE = word_codes(_END_WORD)[0]
#: Texts whose words are coded at once, and tokens whose sequences are dealt out at once.
_TEXTS = 100
_TOKENS = 1_500_000
#: Sequences are counted, and texts scored, in so many parts one after the other: the shuffled
#: rows of only one part are on disk at a time.
_PARTS = 4
#: Bytes of text to count, and rows of the tree to look up, in each partition.
_TEXT_BYTES = 32 << 20
_TREE_ROWS = 2_000_000


def _joined(context: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Codes of sequences, from those of all their words but the last and of all but the first."""
    return _mix(context * _FACTOR + rest)


def _token_codes(texts: list[str | None]) -> np.ndarray:
    """Codes of the tokens of all texts in a row."""
    codes = word_codes(b"".join((text or "").encode().lower() + _END_WORD for text in texts))
    codes[codes == _END_CODE] = END
    return codes


def sequence_codes(text: str | None, depth: int) -> list[np.ndarray]:
    """Codes of the sequences of 1, 2, ... ``depth`` + 1 tokens that start at each token."""
    codes = [_token_codes([text])]
    for _ in range(depth):
        codes.append(_joined(codes[-1][:-1], codes[-1][1:]))
    return codes


def _levels(tokens: np.ndarray, depth: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For sequences of 2, 3, ... tokens: their starts, and codes of all sequences and of the next shorter ones.

    No sequence goes on after the end of a text.
    """
    inner, codes = tokens != END, tokens
    whole = inner
    for length in range(2, depth + 2):
        shorter, codes = codes, _joined(codes[:-1], codes[1:])
        whole = whole[:-1] if length == 2 else whole[:-1] & inner[length - 2:-1]
        yield np.flatnonzero(whole), codes, shorter


def _partition(codes: np.ndarray, partitions: int) -> np.ndarray:
    """The partition of each code; it grows with the code."""
    return ((codes >> U(32)) * U(partitions) >> U(32)).astype(np.int32)


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of ``values``, a row for those between each two ``ends``: passed on whole, not one by one."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((ends * values.itemsize).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(values: pa.Array, row: int, kind: type = np.int64) -> np.ndarray:
    return np.frombuffer(values[row].as_buffer(), kind)


def _write(df: DataFrame, folder: str, *folders_by: str) -> DataFrame:
    """Add rows to ``folder`` and read it back; what was shuffled for them is removed from the executors' disks."""
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        df.write.mode("append").partitionBy(*folders_by).parquet(folder)
    finally:
        conf.set(setting, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@dataclass
class SuffixTree:
    """What was learned from ``tokens`` tokens, ``distinct`` of them different.

    ``dealt`` holds the tree by ``partitions`` of the codes, many rows in one.  ``table`` has a row
    for each ``code`` of a word or sequence: ``base``, for words only, is the log10 of their count
    plus one; ``gain`` is what the last word's log10 probability gains by the words before it, and
    ``spare`` what the next word's changes by if it is not among those that the sequence predicts
    (``gain`` makes up for it where it is).
    """

    tokens: int
    distinct: int
    depth: int
    partitions: int
    dealt: DataFrame

    @property
    def table(self) -> DataFrame:
        rows = self.dealt.mapInArrow(_tree_rows, "code long, base double, gain double, spare double")
        return rows.groupBy("code").agg(*[F.max(c).alias(c) for c in ("base", "gain", "spare")])


def train_suffix_tree(docs: DataFrame, text_col: str = "text", depth: int = 2, divergence: float = 0.02,
                      discount: float = 0.5) -> SuffixTree:
    """Learn from whole texts.

    Every sequence that occurs twice counts, however large the corpus is.  A context of up to
    ``depth`` words is retained if its next-word distribution diverges from that of the next
    shorter one by at least ``divergence`` (in nats).  Distributions are smoothed: each count
    gives ``discount`` to the shorter context, the shortest adds one to every word's count and
    keeps a share for unseen words.
    """
    spark = docs.sparkSession
    steps = fresh_path(spark, "suffix-tree-steps")
    counts = _counted(docs.select(F.col(text_col).alias("text")), depth, f"{steps}/counts")
    partitions = min(max(spark.sparkContext.defaultParallelism, counts.count() // _TREE_ROWS), 1 << 16)
    words = counts.where("length = 1")
    total = words.agg(F.sum("n").alias("tokens"), F.count("*").alias("distinct")).first()
    tokens, distinct = total["tokens"] or 0, total["distinct"]
    none = F.lit(None).cast("double")
    parts = [words.select("code", F.log10(F.col("n") + 1).alias("base"), none.alias("gain"), none.alias("spare"))]
    known = words.select("code", "n", ((F.col("n") + 1) / F.lit(float(tokens + distinct + 1))).alias("chance"))
    # A context has at most as many rows as there are different words, so a window can hold them.
    context = Window.partitionBy("context")
    for length in range(2, depth + 2):
        shorter = known.select(F.col("code").alias("rest"), F.col("chance").alias("below"))
        before = known.select(F.col("code").alias("context"), F.col("n").alias("times"))
        counts = spark.read.schema(counts.schema).parquet(f"{steps}/counts")
        level = (counts.where(F.col("length") == length).join(shorter, "rest").join(before, "context")
                 .withColumn("own", (F.col("n") - discount) / F.col("times"))
                 .withColumn("left", 1 - F.sum("own").over(context))
                 .withColumn("chance", F.col("own") + F.col("left") * F.col("below"))
                 .withColumn("kept", F.sum(F.col("n") / F.col("times") * F.log(F.col("chance") / F.col("below")))
                             .over(context) >= divergence))
        if length > depth:
            level = level.where("kept")
        level = _write(level.select("code", "context", "n", "left", "below", "chance", "kept"), f"{steps}/contexts-{length}")
        remove_folder(spark, f"{steps}/counts/length={length}")
        kept = level.where("kept")
        parts.append(kept.select("code", none, F.log10(F.col("chance") / F.col("below")) - F.log10("left"), none))
        parts.append(kept.groupBy("context").agg(F.max("left").alias("left")).select("context", none, none, F.log10("left")))
        known = level.select("code", "n", F.when(F.col("kept"), F.col("chance")).otherwise(F.col("below")).alias("chance"))
    table = parts[0]
    for part in parts[1:]:
        table = table.union(part)
    dealt = _write(table.mapInArrow(_deal_tree(partitions), "to int, code binary, base binary, gain binary, spare binary"),
                   fresh_path(spark, "suffix-tree"))
    remove_folder(spark, steps)
    return SuffixTree(tokens, distinct, depth, partitions, dealt)


def _counted(texts: DataFrame, depth: int, folder: str) -> DataFrame:
    """``length``, ``context``, ``rest``, ``n`` and ``code`` of all words and all repeated sequences."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(texts.sparkSession.sparkContext.defaultParallelism, size // _TEXT_BYTES)
    for part in range(_PARTS):
        dealt = texts.mapInArrow(_deal_sequences(depth, part, partitions),
                                 "to int, length int, context binary, rest binary, n binary")
        counts = _write(dealt.repartitionById(partitions, "to").mapInArrow(
            _add_up, "length int, context long, rest long, n long, code long"), folder, "length")
    return counts


def _chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The tokens of many texts at once, and the place of the first of these."""
    first, codes = 0, []
    for at in range(0, len(texts), _TEXTS):
        codes.append(_token_codes(texts.slice(at, _TEXTS).to_pylist()))
        if sum(map(len, codes)) >= _TOKENS:
            yield first, np.concatenate(codes)
            first, codes = at + _TEXTS, []
    if codes:
        yield first, np.concatenate(codes)


def _deal_sequences(depth: int, part: int, partitions: int) -> Callable:
    """The different sequences of many texts, with their counts, in a row for each partition."""
    def deal(length: int, codes: np.ndarray, context: np.ndarray, rest: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(codes)
        codes = codes[order]
        first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][:len(codes)])
        ends = np.searchsorted(_partition(codes[first], partitions), np.arange(partitions + 1))
        some = order[first]
        return pa.record_batch({
            "to": np.arange(partitions, dtype=np.int32), "length": np.full(partitions, length, np.int32),
            "context": _packed(context[some], ends), "rest": _packed(rest[some], ends),
            "n": _packed(np.diff(first, append=len(codes)).astype(np.int32), ends)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens in _chunks(batch["text"]):
                words = tokens[tokens % U(_PARTS) == part]
                yield deal(1, words, np.zeros_like(words), words)
                for length, (starts, codes, shorter) in enumerate(_levels(tokens, depth), 2):
                    starts = starts[codes[starts] % U(_PARTS) == part]
                    yield deal(length, codes[starts], shorter[starts], shorter[starts + 1])
        release_memory()

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the sequences dealt to a partition; those that occur once are left out, but for words."""
    found: dict[int, list[list[np.ndarray]]] = {}
    for batch in batches:
        for i, length in enumerate(batch["length"].to_pylist()):
            found.setdefault(length, []).append([
                _unpacked(batch["context"], i), _unpacked(batch["rest"], i), _unpacked(batch["n"], i, np.int32)])
    for length in sorted(found):
        context, rest, n = (np.concatenate(c) for c in zip(*found.pop(length)))
        codes = rest if length == 1 else _joined(context.view(U), rest.view(U)).view(np.int64)
        order = np.argsort(codes)
        first = np.flatnonzero(np.diff(codes[order], prepend=~codes[order[:1]]))
        n = np.add.reduceat(n[order], first, dtype=np.int64) if len(first) else n.astype(np.int64)
        kept = (n > 1) | (length == 1)
        some, n = order[first[kept]], n[kept]
        for at in range(0, len(some), 100_000):
            rows = some[at:at + 100_000]
            yield pa.record_batch({"length": np.full(len(rows), length, np.int32), "context": context[rows], "rest": rest[rows],
                                   "n": n[at:at + 100_000], "code": codes[rows]})
    release_memory()


def score_texts(docs: DataFrame, tree: SuffixTree, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    Tokens are the words, ASCII letters in lower case, and one end; a null text has only that.
    ``n_known`` counts tokens seen in training.  ``base_score`` is the log10 probability by
    add-one word counts, ``score`` that by the tree.  Other columns are not read.
    """
    text = F.coalesce(text_col, F.lit(""))
    texts = docs.select(F.xxhash64(id_col, text).alias("key"), text.alias("text"))
    folder = fresh_path(docs.sparkSession, "text-sums")
    for part in range(_PARTS):
        dealt = texts.where(F.pmod("key", F.lit(_PARTS)) == part).mapInArrow(
            _deal_texts(tree.depth, tree.partitions),
            "to int, codes binary, words boolean, keys binary, sizes binary")
        found = tree.dealt.unionByName(dealt, allowMissingColumns=True).repartitionById(tree.partitions, "to").mapInArrow(
            _look_up, "key long, rows long, tokens long, known long, base double, more double")
        sums = _write(found.groupBy("key").agg(*[F.sum(c).alias(c) for c in found.columns[1:]]), folder)
    # Rows equal in id and text have added up; each has one end.
    base = F.col("base") - F.col("tokens") * float(np.log10(tree.tokens + tree.distinct + 1))
    return docs.select(id_col, F.xxhash64(id_col, text).alias("key")).join(
        sums, "key").select(
        id_col, (F.col("tokens") / F.col("rows")).cast("long").alias("n_tokens"),
        (F.col("known") / F.col("rows")).cast("long").alias("n_known"),
        (base / F.col("rows")).alias("base_score"), ((base + F.col("more")) / F.col("rows")).alias("score"))


def _deal_tree(partitions: int) -> Callable:
    """The tree's rows, many in one for each partition; a code may have several."""
    def deal(rows: pa.Table) -> pa.RecordBatch:
        to = _partition(rows["code"].to_numpy().view(U), partitions)
        order = np.argsort(to.astype(np.uint16), kind="stable")
        ends = np.searchsorted(to[order], np.arange(partitions + 1))
        return pa.record_batch({"to": np.arange(partitions, dtype=np.int32),
                                **{c: _packed(rows[c].to_numpy()[order], ends) for c in ("code", "base", "gain", "spare")}})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if len(held) == 100:
                yield deal(pa.Table.from_batches(held))
                held = []
        if sum(batch.num_rows for batch in held):
            yield deal(pa.Table.from_batches(held))

    return run


def _tree_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            yield pa.record_batch({"code": _unpacked(batch["code"], row), **{
                c: pa.array(_unpacked(batch[c], row, np.float64), from_pandas=True) for c in ("base", "gain", "spare")}})


def _deal_texts(depth: int, partitions: int) -> Callable:
    """The words and sequences of each text, those of many texts in a row for each partition.

    ``sizes`` says how many of the row's codes belong to each of its ``keys``.
    """
    def deal(codes: np.ndarray, text: np.ndarray, keys: np.ndarray, words: bool) -> pa.RecordBatch:
        to = _partition(codes, partitions)
        order = np.argsort(to.astype(np.uint16), kind="stable")
        text, to = text[order], to[order]
        runs = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (to[1:] != to[:-1])][:len(codes)])
        ends = np.searchsorted(to, np.arange(partitions + 1))
        run_ends = np.searchsorted(runs, ends)
        return pa.record_batch({
            "to": np.arange(partitions, dtype=np.int32), "codes": _packed(codes[order], ends), "words": np.full(partitions, words),
            "keys": _packed(keys[text[runs]], run_ends),
            "sizes": _packed(np.diff(runs, append=len(codes)).astype(np.int32), run_ends)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, 1 << 16) for at in range(0, whole.num_rows, 1 << 16)):
                for place, tokens in _chunks(batch["text"]):
                    keys = batch["key"].to_numpy()[place:]
                    text = np.cumsum(tokens == END) - (tokens == END)
                    yield deal(tokens, text, keys, True)
                    for starts, codes, _ in _levels(tokens, depth):
                        yield deal(codes[starts], text[starts], keys, False)
        release_memory()

    return run


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the partition's part of the tree adds to each text."""
    tree, texts = [(np.zeros(0, np.int64), *np.zeros((3, 0)))], []
    for batch in batches:
        for row in range(batch.num_rows):
            if batch["keys"][row].is_valid:
                texts.append((batch["words"][row].as_py(), _unpacked(batch["codes"], row), _unpacked(batch["keys"], row),
                              _unpacked(batch["sizes"], row, np.int32)))
            else:
                tree.append((_unpacked(batch["code"], row), *(_unpacked(batch[c], row, np.float64) for c in ("base", "gain", "spare"))))
    codes, base, gain, spare = (np.concatenate(c) for c in zip(*tree))
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
    codes = codes[first]
    # A last row that adds nothing is for what the tree does not hold.
    base, more = (np.append(how.reduceat(values[order], first) if len(first) else values, last) for how, values, last in (
        (np.fmax, base, np.nan), (np.add, np.nan_to_num(gain) + np.nan_to_num(spare), 0.0)))
    known, base = ~np.isnan(base), np.nan_to_num(base)
    padded = np.append(codes, 0)
    all_keys, sums = [np.zeros(0, np.int64)], [np.zeros((5, 0))]
    for words, wanted, keys, sizes in texts:
        if not len(keys):
            continue
        # Looked up nearly in order, neighbours are found close together; the low bits hold the place.
        low = (1 << len(wanted).bit_length()) - 1
        order = np.sort((wanted & ~low) | np.arange(len(wanted))) & low
        ordered = wanted[order]
        found = np.searchsorted(codes, ordered)
        found[padded[found] != ordered] = len(codes)
        at = np.empty_like(found)
        at[order] = found
        own = [more[at]]
        if words:
            own = [wanted == END, np.ones(len(at)), known[at], base[at], *own]
        first = np.cumsum(sizes) - sizes
        added = np.zeros((5, len(keys)))
        added[-len(own):] = [np.add.reduceat(values, first, dtype=np.float64) for values in own]
        all_keys.append(keys)
        sums.append(added)
    keys, text = np.unique(np.concatenate(all_keys), return_inverse=True)
    total = [np.bincount(text, values, len(keys)) for values in np.concatenate(sums, axis=1)]
    yield pa.record_batch({"key": keys, **{c: values.astype(np.int64) for c, values in zip(("rows", "tokens", "known"), total)},
                           "base": total[3], "more": total[4]})
    release_memory()
