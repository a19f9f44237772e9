"""Packing tokenised documents into fixed-length training sequences.

Documents of equal length are interchangeable, so packing is decided on the
histogram of lengths, which never has more bins than a sequence has tokens.
Patterns of a few lengths that fill a sequence are enumerated, non-negative
least squares fits how often each is repeated, the counts are rounded down,
and what remains is packed best fit first. Every document then finds its place
by its rank among the documents of its length.
"""

from __future__ import annotations

import functools
import os
import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.llm.byte_bpe import byte_letters
from lodestar.llm.shared import arrow_batch, slices, utf8, written

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
#: Distinct words whose ids a worker remembers (about 200 bytes each); later ones are encoded each time.
WORDS_REMEMBERED = 300_000
#: A Latin word with signs after it. Letters and signs are encoded apart, as the tokenizer does.
WORD_AND_SIGNS = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+)([.,;:!?)]*)")


class WordIds(dict):
    """Token ids (little-endian 32 bits) by word, filled through the tokenizer.

    The tokenizer drops white space and never joins words across it, so a text's
    ids are its words' ids in a row.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.letters = {b: c for c, b in byte_letters().items()}

    def __missing__(self, word: bytes) -> bytes:
        parts = WORD_AND_SIGNS.fullmatch(word)
        if parts and parts[2]:
            packed = self[parts[1]] + self[parts[2]]
        elif parts and (small := word.decode().lower().encode()) != word:
            packed = self[small]
        else:
            if parts:  # Lower-case letters are one word to the model, so no rule needs to look at them.
                ids = [x.id for x in self.model.tokenize("".join(map(self.letters.__getitem__, word)))]
            else:
                ids = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
            packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < WORDS_REMEMBERED:
            self[word] = packed
        return packed


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def tokenised_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Token counts and checksums of each document's pieces of at most ``capacity``."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_json)
        for batch in slices(batches):
            rows = []
            for doc, whole in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                ids = b"".join(map(known.__getitem__, whole.split())) + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc, n, at // 4, len(part) // 4, zlib.crc32(part)))
            yield arrow_batch(rows, PIECES)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(run, PIECES)


def patterns_of(lengths: np.ndarray, capacity: int, spread: int = 24) -> set[tuple[int, ...]]:
    """Patterns of two to four lengths that nearly fill a sequence.

    For each length, partners are drawn from ``spread`` evenly spaced lengths,
    and the last partner is the largest one that still fits.
    """
    anchors = np.unique(lengths[np.linspace(0, len(lengths) - 1, spread).astype(int)])
    found = set()
    for first in range(len(lengths)):
        for middle in [(), *((a,) for a in anchors), *((a, b) for a in anchors[::3] for b in anchors[::3] if a <= b)]:
            room = capacity - lengths[first] - sum(middle)
            last = np.searchsorted(lengths, room, "right") - 1
            if room >= lengths[0] and last >= 0:
                found.add(tuple(sorted((int(lengths[first]), *map(int, middle), int(lengths[last])))))
    return found


def fit_repeats(patterns: list[tuple[int, ...]], lengths: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Non-negative least squares: how often each pattern occurs in the histogram.

    Multiplicative updates keep the repeats positive. The matrix is sparse (a
    few lengths in each pattern), so each step is two passes over its entries.
    """
    row = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    column = np.searchsorted(lengths, np.concatenate([np.array(p) for p in patterns]))
    target = np.bincount(row, counts[column], len(patterns))
    x = np.full(len(patterns), counts.sum() / max(1, len(row)))
    for _ in range(steps):
        made = np.bincount(column, x[row], len(lengths))
        x *= target / np.maximum(np.bincount(row, made[column], len(patterns)), 1e-12)
    return x


def pack_histogram(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Patterns and repeat counts that hold every length exactly as often as it occurs."""
    left = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    plan = [((capacity,), left.pop(capacity))] if capacity in left else []
    sizes = np.array(sorted(left))
    if len(sizes):
        patterns = sorted(patterns_of(sizes, capacity), key=lambda p: (-sum(p), p))
        repeats = fit_repeats(patterns, sizes, np.array([left[x] for x in sizes])) if patterns else []
        for pattern, times in zip(patterns, repeats, strict=True):
            if sum(pattern) < capacity:
                break
            times = min([int(times), *(left[x] // pattern.count(x) for x in set(pattern))])
            if times > 0:
                plan.append((pattern, times))
                for x in pattern:
                    left[x] -= times
    return plan + best_fit({x: n for x, n in left.items() if n}, capacity)


def best_fit(left: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack the remaining lengths, longest first, each time with the best filling.

    One pattern is repeated as long as its lengths last, so the work follows the
    number of distinct lengths, not of documents.
    """
    plan = []
    while left:
        sizes = np.array(sorted(left))
        used: dict[int, int] = {}
        pattern, room = [], capacity
        while room >= sizes[0]:
            at = np.searchsorted(sizes, room, "right") - 1
            while at >= 0 and used.get(int(sizes[at]), 0) >= left[int(sizes[at])]:
                at -= 1
            if at < 0:
                break
            size = int(sizes[at])
            if pattern and room > size:
                size = exact_pair(sizes, left, used, room) or size
            pattern.append(size)
            used[size] = used.get(size, 0) + 1
            room -= size
        times = min(left[x] // n for x, n in used.items())
        plan.append((tuple(pattern), times))
        for x, n in used.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
    return plan


def exact_pair(sizes: np.ndarray, left: dict[int, int], used: dict[int, int], room: int) -> int | None:
    """The larger of two remaining lengths that together fill ``room`` exactly."""
    partner = room - sizes
    at = np.minimum(np.searchsorted(sizes, partner), len(sizes) - 1)
    for i in np.flatnonzero((sizes[at] == partner) & (sizes >= partner))[::-1]:
        a, b = int(sizes[i]), int(partner[i])
        if left[a] - used.get(a, 0) >= 1 + (a == b) and left[b] - used.get(b, 0) >= 1:
            return a
    return None


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096, end_id: int = 1,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Each document is its token ids and ``end_id``. Only longer ones are cut,
    into full pieces and a rest. Returns one row for each piece: ``doc_id``,
    ``piece``, ``start`` in the document, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset`` in the sequence. Null and empty texts are one
    token, ``end_id``. Repeated rows are packed as often as they occur.
    ``tokenizer_path`` defaults to word_bpe_49k.json in TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = written(tokenised_pieces(docs, path, capacity, end_id, doc_id, text), "pieces")
    ranged = pieces.repartitionByRange("length", "doc_id", "piece", "ids_crc32").sortWithinPartitions("length")
    place = F.monotonically_increasing_id()
    ranked = written(
        ranged.withColumns({"part": F.shiftright(place, 33), "row": place.bitwiseAND(F.lit((1 << 33) - 1))}), "ranked"
    )
    # One row for each partition and length in it; ranges share at most one length with the next.
    held = ranked.groupBy("part", "length").count().orderBy("length", "part").collect()
    lengths, index = np.unique(np.array([r["length"] for r in held], np.int64), return_inverse=True)
    counts = np.bincount(index, [r["count"] for r in held], len(lengths)).astype(np.int64)
    slots = _slots(pack_histogram(lengths, counts, capacity)) if len(held) else {}
    begins: dict[tuple[int, int], int] = {}
    before: dict[int, int] = {}
    in_part: dict[int, int] = {}
    for r in held:
        # A row's rank in its length: its row number, less the shorter rows before it in the
        # partition, plus the rows of that length in earlier partitions.
        begins[r["part"], r["length"]] = before.get(r["length"], 0) - in_part.get(r["part"], 0)
        before[r["length"]] = before.get(r["length"], 0) + r["count"]
        in_part[r["part"]] = in_part.get(r["part"], 0) + r["count"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, part, row = (batch.column(n).to_numpy() for n in ("length", "part", "row"))
            sequence, offset = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
            for p in np.unique(part).tolist():
                for x in np.unique(size[part == p]).tolist():
                    at = np.flatnonzero((part == p) & (size == x))
                    rank = row[at] + begins[p, x]
                    from_rank, first, place = slots[x]
                    i = np.searchsorted(from_rank, rank, "right") - 1
                    sequence[at], offset[at] = first[i] + rank - from_rank[i], place[i]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"]
            )

    return ranked.mapInArrow(run, PIECES + ", sequence_id bigint, offset bigint")


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By length: from which rank on which sequence numbers and offset hold."""
    rows: dict[int, list[tuple[int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for pattern, times in plan:
        offset = 0
        for x in pattern:
            rows.setdefault(x, []).append((taken.get(x, 0), sequence, offset))
            taken[x] = taken.get(x, 0) + times
            offset += x
        sequence += times
    return {x: tuple(np.array(c, np.int64) for c in zip(*r, strict=True)) for x, r in rows.items()}
