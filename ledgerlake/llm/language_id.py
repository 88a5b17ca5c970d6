"""Language identification in two steps: the language family first, then the language within it.

Both steps use linear support vector machines, one for each pair of classes, over frequencies of
three-byte sequences of the lower-cased text. Languages of one family share many such sequences, so
their own machines learn only what separates them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlake.llm.words import text_slices

UNDETERMINED = "und"

# Families of common languages; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "da", "sv", "no", "is"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr"],
}
_FAMILY = {language: family for family, languages in FAMILIES.items() for language in languages}

FEATURE_BITS = 12
#: Documents per language that the machines are trained on, chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 500

# A-Z in lower case; digits, punctuation and white space as a space; bytes of other characters as they are.
_PLAIN = np.full(256, 0x20, dtype=np.uint8)
_PLAIN[0x61:0x7B] = np.arange(0x61, 0x7B)
_PLAIN[0x41:0x5B] = np.arange(0x61, 0x7B)
_PLAIN[0x80:] = np.arange(0x80, 0x100)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all three-byte sequences, and where each row's sequences start.

    Every row is framed by spaces, so a row of n bytes has n sequences.
    """
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    framed = np.full(len(data) + 2 * (len(offsets) - 1), 0x20, dtype=np.uint32)
    framed[np.arange(len(data)) + 2 * rows + 1] = _PLAIN[data]
    sequences = (framed[:-2] << np.uint32(16)) | (framed[1:-1] << np.uint32(8)) | framed[2:]
    own = np.arange(len(data)) + 2 * rows
    return (sequences[own] * np.uint32(2654435769)) >> np.uint32(32 - FEATURE_BITS), offsets


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    ascii_letter = (_PLAIN[data] != 0x20) & (data < 0x80)
    counts = np.concatenate(([0], np.cumsum(ascii_letter)))
    found = counts[offsets[1:]] > counts[offsets[:-1]]
    for i in np.flatnonzero(~found):
        found[i] = any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode(errors="replace")))
    return found


@dataclass
class PairMachine:
    """A linear machine that separates two classes: positive margins mean ``right``."""

    left: str
    right: str
    weights: np.ndarray
    intercept: float


@dataclass
class LanguageModel:
    """Machines between families, and between the languages of each family."""

    families: dict[str, list[str]]
    between_families: list[PairMachine]
    within: dict[str, list[PairMachine]]


def _frequencies(documents: DataFrame) -> DataFrame:
    """Languages and feature frequencies (32-bit floats) of labelled texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = []
            for row in range(len(batch)):
                (_, data, offsets), = text_slices(batch.column("text").slice(row, 1))
                counts = np.bincount(_features(data, offsets)[0], minlength=1 << FEATURE_BITS)
                shares.append((counts / max(1, len(data))).astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(shares, pa.binary())], names=["lang", "shares"])

    return documents.select("lang", "text").mapInArrow(count, "lang string, shares binary")


def fit_machine(features: np.ndarray, right: np.ndarray, steps: int = 150, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept of a linear support vector machine with squared hinge loss.

    ``right`` tells the class of each row. Both classes weigh the same however many rows they have.
    """
    center = features.mean(axis=0)
    x = np.ones((len(features), features.shape[1] + 1), features.dtype)  # the only copy, as this runs on the driver
    scaled = x[:, :-1]
    np.subtract(features, center, out=scaled)
    scale = np.sqrt(np.einsum("ij,ij->j", scaled, scaled) / len(features)) + 1e-4
    scaled /= scale
    sign = np.where(right, 1.0, -1.0).astype(x.dtype)
    share = np.where(right, 0.5 / max(1, right.sum()), 0.5 / max(1, (~right).sum())).astype(x.dtype)
    rate = 1 / (2 * share @ np.einsum("ij,ij->i", x, x) + penalty)
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):  # gradient descent with momentum
        short = np.maximum(0, 1 - sign * (x @ ahead))
        moved = ahead + rate * (2 * (share * sign * short) @ x - penalty * ahead)
        weights, ahead = moved, moved + step / (step + 3) * (moved - weights)
    own = weights[:-1] / scale
    return own.astype(np.float64), float(weights[-1] - own @ center)


def _machines(features: np.ndarray, labels: np.ndarray, classes: list[str]) -> list[PairMachine]:
    machines = []
    for left, right in combinations(classes, 2):
        pair = np.isin(labels, (left, right))
        machines.append(PairMachine(left, right, *fit_machine(features[pair], labels[pair] == right)))
    return machines


def train_language_model(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from documents (doc_id, text, lang), at most ``per_language`` of each language.

    The driver gets 16 KB for each of these. Rows without language or text are left out. Without any row
    left, the model knows no language.
    """
    labelled = documents.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    by_hash = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("n", F.row_number().over(by_hash))
              .where(F.col("n") <= per_language).select("doc_id").distinct())
    rows = _frequencies(labelled.join(F.broadcast(chosen), "doc_id", "left_semi")).toArrow()
    languages = np.array(rows.column("lang").to_pylist(), dtype=object)
    features = np.empty((len(rows), 1 << FEATURE_BITS), np.float32)
    for own, shares in zip(features, rows.column("shares")):
        own[:] = np.frombuffer(shares.as_buffer(), np.float32)
    del rows
    families = {}
    for language in sorted(set(languages)):
        families.setdefault(_FAMILY.get(language, language), []).append(language)
    return LanguageModel(
        families, _machines(features, np.array([_FAMILY.get(x, x) for x in languages], dtype=object), list(families)),
        {family: _machines(features, languages, members) for family, members in families.items()})


def _vote(machines: list[PairMachine], classes: list[str], features: np.ndarray,
          offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row the class with most votes (ties: larger summed margins), and how surely it won (0 to 1)."""
    votes = np.zeros((len(offsets) - 1, len(classes)))
    weakest = np.full(votes.shape, np.inf)
    lengths = np.maximum(np.diff(offsets), 1)
    for m in machines:
        sums = np.concatenate(([0.0], np.cumsum(m.weights[features])))
        margin = (sums[offsets[1:]] - sums[offsets[:-1]]) / lengths + m.intercept
        for name, own in ((m.left, -margin), (m.right, margin)):
            k = classes.index(name)
            votes[:, k] += (own > 0) + 0.5 * np.tanh(own) / len(classes)
            weakest[:, k] = np.minimum(weakest[:, k], own)
    best = votes.argmax(axis=1)
    return best, 1 / (1 + np.exp(-np.clip(weakest[np.arange(len(best)), best], -30, 30)))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score (0 to 1) to documents with a text column; other columns stay.

    A text that is null or has no letter is ``und`` with score 0, as is every text if the model knows
    no language. Columns named lang_pred or score are replaced.
    """
    languages = [language for family in model.families.values() for language in family]

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for _, data, offsets in text_slices(texts):
            features, offsets = _features(data, offsets)
            family, sure = _vote(model.between_families, list(model.families), features, offsets)
            name = np.full(len(family), UNDETERMINED, dtype=object)
            for k, (own, members) in enumerate(model.families.items()):
                best, surely = _vote(model.within[own], members, features, offsets)
                here = family == k
                name[here], sure[here] = np.array(members, dtype=object)[best[here]], np.minimum(sure, surely)[here]
            lettered = _has_letter(data, offsets)
            names.append(np.where(lettered, name, UNDETERMINED))
            scores.append(np.where(lettered, sure, 0.0))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores))],
                                          names=["lang_pred", "score"])

    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("lang_pred", "score", "_found")]
    if not languages:
        return documents.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return documents.select(*kept, predict("text").alias("_found")).select(*kept, "_found.lang_pred", "_found.score")


def language_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Predicted language of every document; a third of them, by a hash of the id, is never learned from."""
    documents = spark.read.parquet(os.path.join(data_root, "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train_language_model(documents.where(~held_out))
    return (identify_language(documents.select("doc_id", "text", held_out.alias("held_out")), model)
            .select("doc_id", "held_out", "lang_pred", "score"))
