"""Language identification by sparse multinomial logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.common import release_memory, save

#: Slots that n-grams are hashed to.
_SLOTS = 1 << 16
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def _slots(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 2- and 3-grams of the text in lower case, with their counts."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    pairs = points[:-1] * _FACTORS[0] + points[1:] * _FACTORS[1]
    grams = np.concatenate([pairs, pairs[:-1] + points[2:] * _FACTORS[2]])
    counts = np.bincount((grams ^ (grams >> np.uint32(15))) * _FACTORS[1] >> np.uint32(16), minlength=_SLOTS)
    used = np.flatnonzero(counts)
    return used, counts[used]


class LanguageModel:
    """Predicts a language and a calibrated probability from a text alone."""

    def __init__(self, languages: list[str], rarity: np.ndarray, weights: np.ndarray, temperature: float):
        self.languages, self.rarity, self.weights, self.temperature = languages, rarity, weights, temperature

    def predict(self, text: str | None) -> tuple[str, float]:
        """``("und", 0)`` for a null text or one without letters, or if nothing was learned."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return "und", 0.0
        slots, value = _weighted(text, self.rarity)
        chance = _softmax(value @ self.weights[slots] / self.temperature)
        return self.languages[int(chance.argmax())], float(chance.max())


def _weighted(text: str, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """TF-IDF values of length one."""
    slots, counts = _slots(text)
    value = (1 + np.log(counts)) * rarity[slots]
    return slots.astype(np.int32), (value / max(np.linalg.norm(value), 1e-9)).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         per_language: int = 800, seed: int = 0) -> LanguageModel:
    """Learn the values of ``lang_col`` from texts.

    How rare each n-gram is comes from all rows.  The regression learns from about
    ``per_language`` different texts of each language, picked by hash, which bounds its work however
    often texts are copied; a fifth of them sets the temperature instead.  Rows without text or language teach nothing.  Without
    any labelled row the model answers ``und``.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null")
    found = known.select("text").mapInArrow(_document_counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    table = found.toPandas()
    seen = np.zeros(_SLOTS + 1)
    seen[table["slot"]] = table["n"]
    rarity = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    mark = F.xxhash64("text", F.lit(seed))
    kinds = known.select("lang", mark.alias("mark")).distinct()
    sizes = {r["lang"]: r["count"] for r in kinds.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], rarity, np.zeros((_SLOTS, 0)), 1.0)
    texts = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("lang"))
    chosen = known.where(F.pmod(mark, texts) < per_language).distinct()
    fitted = save(chosen.repartition(1).mapInArrow(_fit(languages, rarity, seed), "weights binary, temperature double"),
                  "language-model").first()
    weights = np.frombuffer(fitted["weights"], np.float32).reshape(_SLOTS, len(languages))
    return LanguageModel(languages, rarity, weights, fitted["temperature"])


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """All columns of ``docs``, then ``lang_pred`` and ``score`` (0 to 1) from the whole text.

    Columns of these two names are replaced.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts):
        import pandas as pd
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return (docs.drop("lang_pred", "score").select("*", predict(F.col(text_col)).alias("__guess"))
            .select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")],
                    "__guess.lang_pred", "__guess.score"))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each slot; one slot more counts the texts."""
    seen = np.zeros(_SLOTS + 1, np.int64)
    for batch in batches:
        for text in batch["text"]:
            seen[_slots(text.as_py())[0]] += 1
            seen[-1] += 1
    used = np.flatnonzero(seen)
    release_memory()
    yield pa.record_batch({"slot": used.astype(np.int32), "n": seen[used]})


def _fit(languages: list[str], rarity: np.ndarray, seed: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted({(r["text"], r["lang"]) for b in batches for r in b.to_pylist()})
        order = np.random.default_rng(seed).permutation(len(rows))
        data = [(*_weighted(rows[i][0], rarity), languages.index(rows[i][1])) for i in order]
        held = data[::5] if len(data) >= 50 else data
        weights = follow_the_regularised_leader(
            [d for i, d in enumerate(data) if i % 5 or held is data], len(languages))
        temperature = _temperature(np.array([v @ weights[s] for s, v, _ in held]).reshape(-1, len(languages)),
                                   np.array([y for *_, y in held], int))
        del rows, data, held
        release_memory()
        yield pa.record_batch({"weights": pa.array([weights.astype(np.float32).tobytes()], pa.binary()),
                               "temperature": [temperature]})

    return run


def follow_the_regularised_leader(data: list, classes: int, rate: float = 0.5, smooth: float = 1.0,
                                  l1: float = 0.002, l2: float = 0.01, passes: int = 4) -> np.ndarray:
    """Weights by slot and class from ``(slots, values, class)`` rows, with an elastic-net penalty."""
    lean, square = np.zeros((_SLOTS, classes)), np.zeros((_SLOTS, classes))

    def weights(slots):
        z = lean[slots]
        return np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((smooth + np.sqrt(square[slots])) / rate + l2), 0)

    for _ in range(passes):
        for slots, value, label in data:
            w = weights(slots)
            miss = _softmax(value @ w)
            miss[label] -= 1
            slope = value[:, None] * miss
            total = square[slots] + slope ** 2
            lean[slots] += slope - (np.sqrt(total) - np.sqrt(square[slots])) / rate * w
            square[slots] = total
    return weights(slice(None))


def _temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the scores under which held-out labels are most probable."""
    if not len(labels):
        return 1.0
    tried = np.geomspace(0.02, 20, 121)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])
