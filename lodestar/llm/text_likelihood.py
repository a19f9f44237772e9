"""Log-likelihood of whole documents under models learnt from the corpus itself.

Every word of the training documents is counted. The most frequent ones form the
vocabulary of a recurrent model; all others share one of its outputs and divide that
output's probability by their counts. So every word has a probability, and the counts
alone give a plain baseline to compare with.

The recurrent model is trained where the documents lie: in each round every task trains
a copy on its share of the documents, and the copies are averaged, weighted by what they
read. After the last round every training document was read once.

Frequent words travel to all tasks as one table of bounded size. The remaining words of
each document are looked up by a join, already summed up by document.
"""

from __future__ import annotations

import itertools
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.recurrent_lm import END, OTHER, WORDS, RecurrentModel
from lodestar.llm.shared import arrow_batch, slices, utf8, written

#: Words whose counts every task holds; the others are joined.
FREQUENT_WORDS = 200_000
#: Words counted in one task before their counts are passed on.
COUNTED_AT_ONCE = 500_000
#: Tokens laid out side by side, and what one more document adds.
TOKENS_AT_ONCE = 4_000_000
#: Bytes of a text that are split into words at once.
TEXT_PART = 1 << 20
ROUNDS = 3
#: Weight given to words as if each had been seen so much more often.
SMOOTHING = 0.1
#: Weights of one row while models are averaged.
WEIGHTS_PER_ROW = 8_192
SPACE = re.compile(rb"[\x20\x09-\x0D]")
#: The end of a document as a key among words; a word has at least one byte.
END_KEY = b""


def held_out(doc_id: str) -> Column:
    """Whether nothing is learnt from a document: one in ten, by its id's checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 10 == 0, F.lit(False))


def word_parts(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text without ASCII letter case, some at a time."""
    at = 0
    while at < len(text):
        space = SPACE.search(text, at + TEXT_PART)
        end = space.end() if space else len(text)
        yield text[at:end].lower().split()
        at = end


def shorten(times: Counter[bytes]) -> None:
    """Replace words of 40 bytes or more by their beginning and a digest, 40 bytes in all."""
    for word in [x for x in times if len(x) >= 40]:
        n = times.pop(word)
        times[word[:24] + xxhash.xxh3_128_digest(word)] += n


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[bytes] = Counter()

    def flushed() -> pa.RecordBatch:
        shorten(seen)
        keys, numbers = pa.array([*seen], pa.binary()), pa.array([*seen.values()], pa.int64())
        seen.clear()
        return pa.RecordBatch.from_arrays([keys, numbers], ["word", "n"])

    for batch in slices(batches):
        for text in utf8(batch.column(0)):
            for words in word_parts(text):
                seen.update(words)
                if len(seen) > COUNTED_AT_ONCE:
                    yield flushed()
            seen[END_KEY] += 1
    yield flushed()


@dataclass
class WordCounts:
    """Counts of all words (``table``: word, n), their totals, and the most frequent ones."""

    table: DataFrame
    tokens: int
    distinct: int
    frequent: list[bytes]
    numbers: np.ndarray

    @property
    def vocabulary(self) -> list[bytes]:
        """The words that the recurrent model tells apart, after ``OTHER`` and ``END``."""
        return [x for x in self.frequent[: WORDS - 1] if x != END_KEY][: WORDS - 2]

    def slot_counts(self) -> np.ndarray:
        """Smoothed counts by word number: all other words, a document's end, the vocabulary."""
        known = dict(zip(self.frequent, self.numbers.tolist(), strict=True))
        own = [known[x] for x in self.vocabulary]
        end = known.get(END_KEY, 0)
        # Besides the other words counted, one that never was is possible.
        others = self.tokens - end - sum(own) + SMOOTHING * max(1, self.distinct - len(own))
        return np.array([others, end + SMOOTHING, *(n + SMOOTHING for n in own)])


def count_words(docs: DataFrame, text: str = "text", frequent: int = FREQUENT_WORDS) -> WordCounts:
    """Count every word of ``docs``, and each document's end as one more."""
    counted = docs.select(F.col(text)).mapInArrow(_counted, "word binary, n bigint")
    table = written(counted.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    tokens, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    # Counts by size, sixteen steps to a doubling, tell where to draw the line without a sort.
    size = F.floor(F.log2("n") * 16)
    sizes, room, least = table.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect(), frequent - 1, None
    for r in sizes:
        room -= r["count"]
        if room < 0:
            break
        least = r["size"]
    # The end is always among them, so that it is never looked up by a join.
    top = table.where((size >= F.lit(least)) | (F.col("word") == END_KEY)).collect()
    top.sort(key=lambda r: (r["word"] != END_KEY, -r["n"], r["word"]))
    return WordCounts(table, tokens, distinct, [bytes(r["word"]) for r in top], np.array([r["n"] for r in top], np.int64))


def numbered(text: bytes, number: dict[bytes, int], missing: int) -> np.ndarray:
    """The numbers of a text's words, without its end."""
    parts = [np.fromiter(map(number.get, words, itertools.repeat(missing)), np.int32, len(words)) for words in word_parts(text)]
    return np.concatenate(parts) if parts else np.empty(0, np.int32)


def _trained(model: RecurrentModel, number: dict[bytes, int], rate: float):
    """Each task trains its own copy and returns its weights in rows, with the tokens it read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copy = RecurrentModel({k: x.copy() for k, x in model.weights.items()})
        memory = copy.no_memory()
        docs: list[np.ndarray] = []
        held = read = 0
        for batch in slices(batches):
            for text in utf8(batch.column(0)):
                docs.append(np.append(numbered(text, number, OTHER), np.int32(END)))
                held += len(docs[-1])
                if held >= TOKENS_AT_ONCE:
                    copy.learn(docs, memory, rate)
                    docs, held, read = [], 0, read + held
        if docs:
            copy.learn(docs, memory, rate)
        read += held
        if read:
            flat = copy.packed()
            rows = [(i, read, flat[at : at + WEIGHTS_PER_ROW].tobytes()) for i, at in enumerate(range(0, len(flat), WEIGHTS_PER_ROW))]
            yield arrow_batch(rows, "place int, tokens bigint, weights binary")

    return run


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean weights by place, as the rows stream past."""
    sums: dict[int, np.ndarray] = {}
    read: Counter[int] = Counter()
    for batch in batches:
        for place, tokens, weights in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            sums[place] = sums.get(place, 0) + np.frombuffer(weights, np.float32).astype(np.float64) * tokens
            read[place] += tokens
    rows = [(place, (total / read[place]).tobytes()) for place, total in sums.items()]
    yield arrow_batch(rows, "place int, weights binary")


def train(docs: DataFrame, counts: WordCounts, doc_id: str = "doc_id", text: str = "text", rounds: int = ROUNDS) -> RecurrentModel:
    """Train on all of ``docs``, a part in each round; averages of all tasks' copies go on to the next."""
    model = RecurrentModel.from_counts(counts.slot_counts())
    number = {x: i for i, x in enumerate(counts.vocabulary, 2)}
    for n in range(rounds):
        part = docs.where(F.pmod(F.xxhash64(doc_id, F.length(text)), F.lit(rounds)) == n).select(F.col(text))
        copies = part.mapInArrow(_trained(model, number, 0.1 / (n + 1)), "place int, tokens bigint, weights binary")
        rows = copies.repartition("place").mapInArrow(_averaged, "place int, weights binary").collect()
        if rows:
            model = RecurrentModel.unpacked(np.concatenate([np.frombuffer(r["weights"]) for r in sorted(rows)]))
    return model


SCORED = (
    "row bigint, doc bigint, held_out boolean, n_tokens bigint, n_known bigint, "
    "base double, score double, word binary, times bigint"
)
RARE_AT_ONCE = 100_000


def _scored(model: RecurrentModel, counts: WordCounts):
    """One row for each document, and one for each of its distinct words without a known count."""
    number = {x: i for i, x in enumerate(counts.frequent)}
    slots = np.zeros(len(number) + 1, np.int32)
    for i, x in enumerate(counts.vocabulary, 2):
        slots[number[x]] = i
    if END_KEY in number:
        slots[number[END_KEY]] = END
    logs = np.log10(np.append(counts.numbers + SMOOTHING, 1.0))
    # Words outside the vocabulary share its first slot by their counts.
    other_logs = np.where(slots == OTHER, logs, 0.0)
    end_log = logs[number[END_KEY]] if END_KEY in number else math.log10(SMOOTHING)
    end_known = int(END_KEY in number)
    whole = math.log10(counts.tokens + SMOOTHING * (counts.distinct + 1))
    others = math.log10(counts.slot_counts()[OTHER])
    missing = len(number)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        row = itertools.count(first)
        waiting: list[tuple] = []
        docs: list[np.ndarray] = []
        rare: tuple[list[int], list[bytes], list[int]] = [], [], []
        held = 0

        def to_look_up() -> pa.RecordBatch:
            rows, words, times = (pa.array(x, kind) for x, kind in zip(rare, (pa.int64(), pa.binary(), pa.int64()), strict=True))
            empty = arrow_batch([], SCORED).schema
            blank = [pa.nulls(len(rows), x.type) for x in list(empty)[1:-2]]
            for x in rare:
                x.clear()
            return pa.RecordBatch.from_arrays([rows, *blank, words, times], schema=empty)

        def finished() -> pa.RecordBatch:
            likely = model.log_likelihoods(docs) if docs else []
            made = [(*x[:-1], x[-1] + log / math.log(10), None, None) for x, log in zip(waiting, likely, strict=True)]
            waiting.clear()
            docs.clear()
            return arrow_batch(made, SCORED)

        for batch in slices(batches):
            for doc, apart, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), utf8(batch.column(2)), strict=True):
                at, tokens, known, base, rest, parts = next(row), 1, end_known, end_log, 0.0, []
                for words in word_parts(text):
                    found = np.fromiter(map(number.get, words, itertools.repeat(missing)), np.int32, len(words))
                    unknown = np.flatnonzero(found == missing)
                    tokens, known = tokens + len(found), known + len(found) - len(unknown)
                    base, rest = base + logs[found].sum(), rest + other_logs[found].sum()
                    parts.append(slots[found])
                    times = Counter([words[i] for i in unknown.tolist()])
                    shorten(times)
                    for column, more in zip(rare, ([at] * len(times), times, times.values()), strict=True):
                        column.extend(more)
                    if len(rare[0]) >= RARE_AT_ONCE:
                        yield to_look_up()
                parts.append(np.array([END], np.int32))
                docs.append(np.concatenate(parts))
                outside = int((docs[-1] == OTHER).sum())
                waiting.append((at, doc, apart, tokens, known, base - tokens * whole, rest - outside * others))
                held += tokens
                if held >= TOKENS_AT_ONCE:
                    yield finished()
                    held = 0
        yield to_look_up()
        yield finished()

    return run


def document_likelihoods(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Score every whole text by its words' counts and by the recurrent model.

    Tokens are the words between ASCII white space, without ASCII letter case, and one
    for the document's end. A tenth of the documents is held out (see ``held_out``); counts
    and weights come from all others.

    Returns one row for each input row: the id as ``doc_id``, ``held_out``, ``n_tokens``,
    ``n_known`` (tokens that occur in the training documents), ``train_tokens``, and two
    base-10 log probabilities of the text: ``base_score`` from smoothed counts, ``score``
    from the recurrent model. Null texts are empty and have only their end. Documents with a null id
    are learnt from. Without training documents every token has probability 1 by the counts.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), held_out(doc_id).alias("held_out"), F.col(text).alias("text"))
    learnt = source.where(~F.col("held_out"))
    counts = count_words(learnt)
    model = train(learnt, counts, "doc", rounds=rounds)
    scored = written(source.mapInArrow(_scored(model, counts), SCORED), "scored_texts")
    rare = scored.where("word IS NOT NULL").select("row", "word", "times")
    looked_up = rare.join(counts.table, "word", "left").select(
        "row", F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("n_known"),
        (F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("log"),
    )
    found = looked_up.groupBy("row").agg(F.sum("n_known").alias("more_known"), F.sum("log").alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    return scored.where("word IS NULL").join(found, "row", "left").select(
        F.col("doc").alias("doc_id"), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(counts.tokens).cast("long").alias("train_tokens"), (F.col("base") + more).alias("base_score"), (F.col("score") + more).alias("score"),
    )
