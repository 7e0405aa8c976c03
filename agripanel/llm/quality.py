"""Tell good documents from poor ones by attention over their passages.

Every passage of a text is encoded by how its characters follow each other, how much it repeats itself, and how
usual its letters and word pairs are in good documents.  A gated attention network learns from document labels alone
which passages speak for or against a document, and scores the attention-weighted mean of their encodings.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.llm.common import held_out, labelled_sample, read_table, store, text_bytes, text_slices
from agripanel.llm.shingles import FACTOR, mix

PASSAGE_BYTES = 1024
GROUPS = [" ", "\n\r\t", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "'\"-():;?", "!", "#$%&*", "|/\\_~^`<>{}[]=+@"]
KINDS = len(GROUPS) + 1  # the last are bytes of letters beyond ASCII and control characters
KIND = np.array([next((i for i, group in enumerate(GROUPS) if chr(b) in group), len(GROUPS)) for b in range(256)], np.int64)
SLOTS = 1024
FEATURES = KINDS * KINDS + 4
SLICE = 2048 * PASSAGE_BYTES
#: Lower-cased letters count from 1, bytes of letters beyond ASCII from 32; nought parts words.
LETTER = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else b % 32 + 32 if b >= 128 else 0 for b in range(256)], np.int64)
LETTER_RUNS, WORD_PAIRS_BITS = 64**3, 22
POOR, GOOD, SPOILED = range(3)
WEIGHT = np.array([0.4, 0.5, 0.1])  # of all documents of a kind while the network learns


def pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The bytes and borders of a slice of texts; one longer than ``SLICE`` comes in several parts of whole passages."""
    raw, bounds = text_bytes(texts)
    if len(texts) > 1 or len(raw) <= SLICE:
        yield raw, bounds
        return
    for at in range(0, len(raw), SLICE):
        yield raw[at : at + SLICE], np.array([0, min(SLICE, len(raw) - at)])


def places(bounds: np.ndarray) -> np.ndarray:
    """Where each byte lies in its text."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def letters_and_words(raw: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(where, each letter with the two before it in its word) and (where, each word with the one before it in its text), the latter hashed."""
    letter = LETTER[raw]
    one = np.where(place > 0, np.append(0, letter)[:-1], 0)
    two = np.where((place > 1) & (one > 0), np.append([0, 0], letter)[:-2], 0)
    real = np.flatnonzero((letter > 0) | (one > 0))
    runs = (two << 12 | one << 6 | letter)[real]
    starts = np.flatnonzero((letter > 0) & (one == 0))
    if not len(starts):
        return real, runs, starts, starts
    within = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    powers = np.cumprod(np.full(within.max() + 1, FACTOR))
    words = np.add.reduceat(mix(letter[starts[0] :].astype(np.uint64)) * powers[within], starts - starts[0])
    pairs = (mix(words[:-1] * FACTOR + words[1:]) >> np.uint64(64 - WORD_PAIRS_BITS)).astype(np.int64)
    text = np.cumsum(place == 0)[starts]
    together = text[1:] == text[:-1]
    return real, runs, starts[1:][together], pairs[together]


@dataclass
class Usual:
    """What is usual in some documents: the cost of each letter after the two before it, and which word pairs occur."""

    cost: np.ndarray
    pairs: np.ndarray


def learn_usual(docs: DataFrame) -> Usual:
    """Count letters and word pairs of a bounded number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(0), SLICE):
                for raw, bounds in pieces(texts):
                    _, runs, _, pairs = letters_and_words(raw, places(bounds))
                    slots, often = np.unique(np.concatenate([runs, pairs + LETTER_RUNS]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(often)], names=["slot", "n"])

    found = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(LETTER_RUNS + (1 << WORD_PAIRS_BITS), np.float32)
    counts[found["slot"].to_numpy()] = found["n"].to_numpy()
    runs = counts[:LETTER_RUNS].reshape(-1, 64)
    return Usual(-np.log((runs + 0.5) / (runs.sum(axis=1, keepdims=True) + 32)).reshape(-1), counts[LETTER_RUNS:] > 0)


def encode_passages(texts: pa.Array, usual: Usual | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(one row of features per passage, number of passages per text); an empty text has one passage of noughts.

    Features are the shares of all pairs of neighbouring character kinds, the mean cost of letters, the share of
    word pairs that are usual, the share of distinct runs of four bytes and the length.
    """
    found = [_encode(raw, bounds, usual) for raw, bounds in pieces(texts)]
    if len(found) == 1:
        return found[0]
    return np.concatenate([features for features, _ in found]), np.array([sum(int(n[0]) for _, n in found)])


def _encode(raw: np.ndarray, bounds: np.ndarray, usual: Usual | None) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)
    passages = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    first = np.cumsum(passages) - passages
    total = int(passages.sum())
    features = np.zeros((total, FEATURES), np.float32)
    place = places(bounds)
    passage = np.repeat(first, sizes) + place // PASSAGE_BYTES
    length = np.bincount(passage, minlength=total).astype(np.float32)
    kind = KIND[raw]
    pairs = (passage[1:] * KINDS**2 + kind[:-1] * KINDS + kind[1:])[place[1:] > 0]  # none across the border of two texts
    pairs = np.bincount(pairs, minlength=total * KINDS**2)
    features[:, : KINDS**2] = pairs.reshape(total, -1) / np.maximum(length, 1)[:, None]
    if usual is not None:
        letters, runs, words, pairs = letters_and_words(raw, place)
        for column, where, values in ((-4, letters, usual.cost[runs]), (-3, words, usual.pairs[pairs])):
            often = np.bincount(passage[where], minlength=total)
            features[:, column] = np.bincount(passage[where], weights=values, minlength=total) / np.maximum(often, 1)
    wide = raw.astype(np.uint32)
    runs = (wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24) * np.uint32(2654435761) >> np.uint32(22)
    seen = np.zeros(total * SLOTS, bool)
    seen[(passage[:-3] * SLOTS + runs)[place[3:] > 2]] = True
    features[:, -2] = seen.reshape(total, SLOTS).sum(axis=1) / np.maximum(length, 1)
    features[:, -1] = np.log1p(length) / 7
    return features, passages


def spoiled(text: str) -> str:
    """The text with its small letters replaced by random ones, or with its words in random order; the same every time."""
    seed = crc32(text.encode())
    draw = np.random.default_rng(seed)
    if seed % 2:
        raw = np.frombuffer(text.encode(), np.uint8).copy()
        small = (raw >= 97) & (raw <= 122)
        raw[small] = draw.integers(97, 123, int(small.sum()))
        return raw.tobytes().decode()
    words = re.split(r"(\s+)", text)
    words[::2] = [words[2 * i] for i in draw.permutation(len(words[::2]))]
    return "".join(words)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention over passages: weights by name, how features are scaled, and what is usual in good documents."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]
    usual: Usual | None = None

    def forward(self, features: np.ndarray, passages: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(passages) - passages
        x = np.clip((features - self.centre) / self.scale, -8, 8)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(h @ w["content"]), _sigmoid(h @ w["gate"])
        raw = (content * gate) @ w["attend"]
        raw = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), passages))
        attention = raw / np.repeat(np.add.reduceat(raw, starts), passages)
        pooled = np.add.reduceat(h * attention[:, None], starts)
        return {"x": x, "h": h, "content": content, "gate": gate, "attention": attention, "pooled": pooled, "score": _sigmoid(pooled @ w["score"] + w["bias"])}

    def gradients(self, seen: dict[str, np.ndarray], passages: np.ndarray, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log-loss whose derivative by each document's score input is ``error``."""
        w, starts = self.weights, np.cumsum(passages) - passages
        h, attention = seen["h"], seen["attention"]
        pull = np.repeat(error[:, None] * w["score"], passages, axis=0)
        worth = (pull * h).sum(axis=1)
        raw = attention * (worth - np.repeat(np.add.reduceat(attention * worth, starts), passages))
        both = raw[:, None] * w["attend"]
        content = both * seen["gate"] * (1 - seen["content"] ** 2)
        gate = both * seen["content"] * seen["gate"] * (1 - seen["gate"])
        hidden = (pull * attention[:, None] + content @ w["content"].T + gate @ w["gate"].T) * (1 - h**2)
        return {
            "encode": seen["x"].T @ hidden, "encode_bias": hidden.sum(axis=0), "content": h.T @ content, "gate": h.T @ gate,
            "attend": (seen["content"] * seen["gate"]).T @ raw, "score": seen["pooled"].T @ error, "bias": error.sum(),
        }


def fit_attention(features: np.ndarray, passages: np.ndarray, kinds: np.ndarray, hidden: int = 24, gates: int = 12, steps: int = 250) -> AttentionModel:
    """Fit the network by full-batch Adam; all documents of a kind weigh ``WEIGHT`` together."""
    draw = np.random.default_rng(7)
    normal = lambda *shape: (draw.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {
        "encode": normal(FEATURES, hidden), "encode_bias": np.zeros(hidden, np.float32), "content": normal(hidden, gates), "gate": normal(hidden, gates),
        "attend": normal(gates), "score": normal(hidden), "bias": np.float32(0),
    }
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    cost = (WEIGHT / np.maximum(np.bincount(kinds, minlength=len(WEIGHT)), 1))[kinds]
    mean, spread = {k: 0.0 for k in weights}, {k: 0.0 for k in weights}
    for step in range(1, steps + 1):
        seen = model.forward(features, passages)
        found = model.gradients(seen, passages, ((seen["score"] - (kinds == GOOD)) * cost).astype(np.float32))
        for name, gradient in found.items():
            gradient = gradient + 1e-4 * weights[name]
            mean[name] = 0.9 * mean[name] + 0.1 * gradient
            spread[name] = 0.99 * spread[name] + 0.01 * gradient**2
            weights[name] = (weights[name] - 0.02 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def learn_quality(
    docs: DataFrame, labels: DataFrame, most_documents: int = 6000, most_passages: int = 32, id_column: str = "doc_id", text_column: str = "text"
) -> AttentionModel | None:
    """Fit on at most ``most_documents`` labelled documents outside the held-out fold; None without both labels.

    ``most_passages`` of each, evenly spread, bound what the driver gathers.  What is usual in one half of the
    good documents serves to encode the other half, so no document makes itself usual.  Spoiled copies of good
    documents stand beside the poor ones, so that nonsense counts against a text even if no label shows any.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")
    sample = store(labelled_sample(docs, labels, "quality", most_documents, id_column, text_column).withColumn("half", half), "labelled")
    if sample.select("label").distinct().count() < 2:
        return None
    halves = [sample.where(F.col("half") == h) for h in range(2)]
    usual = [learn_usual(some.where(F.col("label") == GOOD)) for some in halves]

    def encoded(some: DataFrame, usual: Usual) -> DataFrame:
        shared = some.sparkSession.sparkContext.broadcast(usual)

        def rows(texts: pa.Array, kinds: np.ndarray) -> pa.RecordBatch:
            features, passages = encode_passages(texts, shared.value)
            ends = np.cumsum(passages)
            spread = [np.unique(np.linspace(end - n, end - 1, min(n, most_passages)).astype(np.int64)) for end, n in zip(ends, passages, strict=True)]
            return pa.RecordBatch.from_arrays([pa.array([features[at].tobytes() for at in spread], pa.binary()), pa.array(kinds, pa.int32())], names=["features", "kind"])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = 0
                for texts in text_slices(batch.column(0), SLICE):
                    kinds = batch.column(1).slice(at, len(texts)).to_numpy()
                    at += len(texts)
                    yield rows(texts, kinds)
                    copies = pa.array([spoiled(text) for text, kind in zip(texts.to_pylist(), kinds) if kind == GOOD and text], pa.large_string())
                    for made in text_slices(copies, SLICE):
                        yield rows(made, np.full(len(made), SPOILED))

        return some.select("text", "label").mapInArrow(run, "features binary, kind int")

    found = encoded(halves[0], usual[1]).unionByName(encoded(halves[1], usual[0])).toArrow()
    features = found["features"].to_pylist()
    passages = np.array([len(row) // (4 * FEATURES) for row in features])
    model = fit_attention(np.frombuffer(b"".join(features), np.float32).reshape(-1, FEATURES), passages, found["kind"].to_numpy())
    model.usual = usual[0]
    return model


def quality_scorer(spark: SparkSession, model: AttentionModel | None) -> Callable[[Column], Column]:
    """The column function that gives whole texts a score from 0 to 1; null texts count as empty.

    Very long texts are encoded part by part.  Without a model nothing is known against any text and all score 1.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        if shared.value is None:
            return pa.array(np.ones(len(texts)))
        found = [shared.value.forward(*encode_passages(some, shared.value.usual))["score"] for some in text_slices(texts, SLICE)]
        return pa.array(np.concatenate([np.empty(0), *found]).astype(float))

    return score


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, and which documents the model could not learn from."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    score = quality_scorer(spark, learn_quality(docs, read_table(spark, data_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
