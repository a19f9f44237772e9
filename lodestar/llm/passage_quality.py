"""Text quality from document labels: gated attention over a document's passages.

A label says whether a document is good, not which part of it decides. Each whole
text is cut into passages, every passage is encoded, and a gated attention layer
learns from the document labels which passages to weigh. The score belongs to the
weighted mean of the passages, so one spoiled passage in a long text can count as
much as it deserves.

The model is a few hundred kilobytes. It is fitted on a bounded sample of labelled
documents and sent to every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shared import arrow_batch, per_text, slices, utf8

PASSAGE_BYTES = 1_024
#: Labelled documents the model is fitted on at most, taken in order of a hash of their text.
FIT_DOCUMENTS = 4_000
#: Passages laid out at once, so that a text of any length needs little memory.
PASSAGES_AT_ONCE = 1_024
ENCODED, ATTENTION = 32, 16
#: Scores from here on count as good; below an even chance, so that doubtful texts stay.
GOOD_SCORE = 0.3

# Kinds of characters: each sign of its own, letters by case, digits, bytes beyond ASCII.
_SIGNS = b" \n.,;:!?'\"()[]{}<>|*#$%&@/\\_-+=~^`"
KIND = np.zeros(256, np.intp)
KIND[list(_SIGNS)] = np.arange(4, 4 + len(_SIGNS))
KIND[ord("a") : ord("z") + 1], KIND[ord("A") : ord("Z") + 1], KIND[ord("0") : ord("9") + 1], KIND[128:] = 1, 2, 3, 1
KINDS = 4 + len(_SIGNS)
FEATURES = KINDS * KINDS + 3


def passage_features(text: bytes, after: bytes = b"") -> np.ndarray:
    """One row for each passage: pairs of character kinds, repetition and length.

    ``after`` is the character that follows the text, if any; it ends the last pair.
    """
    n = max(1, -(-len(text) // PASSAGE_BYTES))
    out = np.zeros((n, FEATURES), np.float32)
    kinds = KIND[np.frombuffer(text + after, np.uint8)]
    if len(kinds) > 1:
        passage = np.arange(len(kinds) - 1) // PASSAGE_BYTES
        cells = (passage * KINDS + kinds[:-1]) * KINDS + kinds[1:]
        out[:, :-3] = np.bincount(cells, minlength=n * KINDS * KINDS).reshape(n, -1)
    for i in range(n):
        part = text[i * PASSAGE_BYTES : (i + 1) * PASSAGE_BYTES]
        size = max(1, len(part))
        out[i, :-3] = np.sqrt(out[i, :-3] / size)
        # How well a passage compresses tells repetition from prose; short ones hardly compress.
        out[i, -3:] = len(zlib.compress(part, 1)) / (size + 60), np.log1p(size) / 7, 1.0
    return out


def text_features(text: bytes) -> Iterator[np.ndarray]:
    """The features of a whole text's passages, some at a time."""
    step = PASSAGES_AT_ONCE * PASSAGE_BYTES
    for at in range(0, max(1, len(text)), step):
        yield passage_features(text[at : at + step], text[at + step : at + step + 1])


def packed(rows: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """A text's passages as their number and the places and values of what is not zero."""
    at = np.flatnonzero(rows)
    return len(rows), at.astype(np.uint32), rows.reshape(-1)[at]


def laid_out(bags: list[tuple[int, np.ndarray, np.ndarray]]) -> np.ndarray:
    """The passages of packed texts, one below the other."""
    out, first = np.zeros((sum(n for n, _, _ in bags), FEATURES), np.float32), 0
    for n, at, values in bags:
        out[first : first + n].reshape(-1)[at] = values
        first += n
    return out


PACKED = "row bigint, id bigint, label int, part int, passages int, places binary, features binary"


@dataclass
class AttentionModel:
    """Passage encoder, gated attention and the classifier on the weighted mean."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, seed: int = 0) -> AttentionModel:
        draw = np.random.default_rng(seed)
        shapes = {"encode": (FEATURES, ENCODED), "view": (ENCODED, ATTENTION), "gate": (ENCODED, ATTENTION),
                  "weigh": (ATTENTION,), "judge": (ENCODED,), "bias": (1,)}
        return cls({k: (draw.normal(0, 1 / np.sqrt(s[0]), s) * (k != "bias")).astype(np.float32) for k, s in shapes.items()})

    def encoded(self, passages: np.ndarray) -> np.ndarray:
        return np.tanh(passages @ self.weights["encode"])

    def attention(self, encoded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """How much each passage asks to be heard, before weighing, and the two sides of its gate."""
        w = self.weights
        view, gate = np.tanh(encoded @ w["view"]), 1 / (1 + np.exp(-(encoded @ w["gate"])))
        return (view * gate) @ w["weigh"], view, gate

    def judged(self, whole: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(whole @ self.weights["judge"] + self.weights["bias"], -30, 30)))

    def gradients(self, parts: list[list[tuple]], starts: np.ndarray, labels: np.ndarray, worth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted log loss over documents whose passages begin at ``starts``.

        ``parts`` has their packed passages; one part is laid out at a time.
        """
        w = self.weights
        encoded = np.concatenate([self.encoded(laid_out(x)) for x in parts])
        raw, view, gate = self.attention(encoded)
        sizes = np.diff([*starts, len(encoded)])
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        whole = np.add.reduceat(encoded * share[:, None], starts)
        d_out = (self.judged(whole) - labels) * worth / worth.sum()
        d_whole = np.repeat(d_out[:, None] * w["judge"], sizes, axis=0)
        d_share = (d_whole * encoded).sum(1)
        d_raw = share * (d_share - np.repeat(np.add.reduceat(share * d_share, starts), sizes))
        d_view = d_raw[:, None] * w["weigh"] * gate * (1 - view**2)
        d_gate = d_raw[:, None] * w["weigh"] * view * gate * (1 - gate)
        d_encoded = (d_whole * share[:, None] + d_view @ w["view"].T + d_gate @ w["gate"].T) * (1 - encoded**2)
        found = {
            "encode": np.zeros_like(w["encode"]), "view": encoded.T @ d_view, "gate": encoded.T @ d_gate,
            "weigh": (view * gate).T @ d_raw, "judge": whole.T @ d_out, "bias": d_out.sum(keepdims=True),
        }
        at = 0
        for part in parts:
            rows = laid_out(part)
            found["encode"] += rows.T @ d_encoded[at : at + len(rows)]
            at += len(rows)
        return found

    def score(self, text: bytes) -> float:
        """How likely a whole text is good, from 0 to 1; its weighted mean is carried from part to part."""
        top, total, whole = -np.inf, 0.0, np.zeros(ENCODED)
        for passages in text_features(text):
            encoded = self.encoded(passages)
            raw = self.attention(encoded)[0]
            highest = max(top, float(raw.max()))
            share, before = np.exp(raw - highest), np.exp(top - highest)
            total, whole, top = total * before + share.sum(), whole * before + share @ encoded, highest
        return float(self.judged(whole / total)[0])


def fit_model(bags: list[list[tuple]], labels: list[int], steps: int = 800, batch: int = 128, rate: float = 0.005) -> AttentionModel:
    """Fit by Adam on shuffled batches of whole texts; both classes weigh the same in total.

    ``bags`` has each text's passages, packed in parts of ``PASSAGES_AT_ONCE`` at most.
    With labels of one class only, or none, every text scores that class's share (0.5 if none).
    """
    model = AttentionModel.new()
    y = np.array(labels, np.float32)
    if not len(y) or y.min() == y.max():
        for x in model.weights.values():
            x[:] = 0
        model.weights["bias"][:] = 0 if not len(y) else 10 * (2 * y[0] - 1)
        return model
    lengths = np.array([sum(n for n, _, _ in parts) for parts in bags])
    worth = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean())).astype(np.float32)
    draw = np.random.default_rng(0)
    mean = {k: np.zeros_like(x) for k, x in model.weights.items()}
    square = {k: np.zeros_like(x) for k, x in model.weights.items()}
    step = 0
    while step < steps:
        order = draw.permutation(len(y))
        for at in range(0, len(y), batch):
            step += 1
            rows = order[at : at + batch]
            packs = [x for i in rows for x in bags[i]]
            part_of = np.cumsum([n for n, _, _ in packs]) // PASSAGES_AT_ONCE
            cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1), len(packs)]
            parts = [packs[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]
            found = model.gradients(parts, np.cumsum(lengths[rows]) - lengths[rows], y[rows], worth[rows])
            for k, g in found.items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                scaled = mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
                model.weights[k] -= (rate * (scaled + 0.001 * model.weights[k])).astype(np.float32)
    return model


def held_out(doc_id: str) -> Column:
    """Whether a document's label is kept from fitting: one in five, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
    fit_documents: int = FIT_DOCUMENTS,
) -> AttentionModel:
    """Fit on at most ``fit_documents`` labelled documents outside the held-out part.

    Only texts enter the model, each with all its passages. Labels other than 0 and 1 are passed over.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label"))
    rows = docs.where(~held_out(doc_id)).select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    # Ids are chosen first, so that only the texts of the sample are sorted or sent.
    chosen = known.where(~held_out("_id")).orderBy(F.xxhash64("_id"), "_id").limit(fit_documents)
    sample = rows.join(F.broadcast(chosen), "_id").select(F.col("_id").cast("long"), "_label", "_text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches, 50):
            made = []
            for row, (n, label, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), strict=True), row + 1):
                for i, rows in enumerate(text_features(text)):
                    count, at, values = packed(rows)
                    made.append((row, n, label, i, count, at.tobytes(), values.tobytes()))
            yield arrow_batch(made, PACKED)

    bags: dict[int, tuple[int, list]] = {}
    for r in sorted(sample.mapInArrow(pack, PACKED).collect(), key=lambda r: (r["id"], r["row"], r["part"])):
        pack_of = r["passages"], np.frombuffer(r["places"], np.uint32), np.frombuffer(r["features"], np.float32)
        bags.setdefault(r["row"], (r["label"], []))[1].append(pack_of)
    return fit_model([x for _, x in bags.values()], [x for x, _ in bags.values()])


def score_documents(docs: DataFrame, model: AttentionModel, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns and the ``score`` of every whole text; null texts are empty."""
    return per_text(docs, keep, text, lambda x: (model.score(x),), "score double")
