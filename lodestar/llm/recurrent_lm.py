"""A gated recurrent language model in numpy, for many documents side by side.

The model reads word numbers and gives each next one a probability. Its output is
factored: first the word's class, then the word within the class, so a step costs two
small softmaxes instead of one over all words. Documents are laid end to end in lanes
that advance together, window by window; the state is carried from one window to the
next and cleared where a document ends, so a document of any length is read whole.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

#: Word numbers with a meaning of their own: any word outside the vocabulary, and a document's end.
OTHER, END = 0, 1
CLASSES, CLASS_WORDS = 32, 64
WORDS = CLASSES * CLASS_WORDS
STATE = 24
#: Steps of one window, within which errors are traced back, and lanes at most.
WINDOW, LANES = 24, 256
#: States whose outputs are computed at once.
ROWS_AT_ONCE = 1_024
#: Ones where a score belongs to a class, then where it belongs to a word.
PARTS = np.repeat(np.eye(2, dtype=np.float32), (CLASSES, CLASS_WORDS), axis=1)


def laid_in_lanes(docs: list[np.ndarray], most: int = LANES) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Documents end to end in lanes of similar length: (steps, lanes), -1 where a lane is over.

    Also each document's lane and first step. There are fewer lanes where one document
    is much longer than the others.
    """
    sizes = [len(x) for x in docs]
    longest = max(sizes)
    count = max(1, min(most, sum(sizes) // longest))
    ends = [(0, lane) for lane in range(count)]
    places = [(0, 0)] * len(docs)
    for i in sorted(range(len(docs)), key=lambda i: -sizes[i]):
        end, lane = ends[0]
        places[i] = lane, end
        heapq.heapreplace(ends, (end + sizes[i], lane))
    lanes = np.full((max(end for end, _ in ends), count), -1, np.int32)
    for (lane, at), doc in zip(places, docs, strict=True):
        lanes[at : at + len(doc), lane] = doc
    return lanes, places


@dataclass
class RecurrentModel:
    """Weights by name; ``input`` has one row for each gate and word, as the word's effect on the gate."""

    weights: dict[str, np.ndarray]

    @classmethod
    def from_counts(cls, counts: np.ndarray, seed: int = 0) -> RecurrentModel:
        """A model that starts out with the words' plain frequencies, whatever it has read.

        ``counts`` has one positive number for each word number in use.
        """
        draw = np.random.default_rng(seed)
        full = np.zeros(WORDS)
        full[: len(counts)] = counts
        full = full.reshape(CLASSES, CLASS_WORDS)
        # Word numbers without a word get no probability.
        with np.errstate(divide="ignore"):
            by_class, by_word = np.log(full.sum(1) / full.sum()), np.log(full / np.maximum(full.sum(1, keepdims=True), 1e-300))
        made = {
            "input": draw.normal(0, 0.1, (WORDS, 3, STATE)).swapaxes(0, 1), "carry": draw.normal(0, STATE**-0.5, (STATE, 3, STATE)).swapaxes(0, 1),
            "classes": np.zeros((STATE, CLASSES)), "class_bias": np.maximum(by_class, -1e4),
            "words": np.zeros((CLASSES, STATE, CLASS_WORDS)), "word_bias": np.maximum(by_word, -1e4),
        }
        return cls({k: x.astype(np.float32, order="C") for k, x in made.items()})

    @classmethod
    def unpacked(cls, flat: np.ndarray) -> RecurrentModel:
        """The model whose weights ``packed`` laid end to end."""
        weights, at = {}, 0
        for name, like in cls.from_counts(np.ones(1)).weights.items():
            weights[name] = flat[at : at + like.size].reshape(like.shape).astype(np.float32)
            at += like.size
        return cls(weights)

    def packed(self) -> np.ndarray:
        return np.concatenate([x.reshape(-1) for x in self.weights.values()])

    def states(self, before: np.ndarray, state: np.ndarray) -> tuple:
        """States after each step, and the gates, given the words before and the first state.

        Lanes come last in the states. In memory a lane's state is one piece and every gate
        one block, so that words are looked up and states multiplied where they lie.
        """
        w = self.weights
        gates = w["input"].take(before, axis=1)
        made = np.empty((*before.shape, STATE), np.float32)
        for t in range(len(before)):
            old = entered(made[t - 1] if t else state.T, before[t])
            carried = old @ w["carry"]
            both, new = gates[:2, t], gates[2, t]
            both += carried[:2]
            np.tanh(both, out=both)
            both += 1
            both *= 0.5
            carried[2] *= both[1]
            new += carried[2]
            np.tanh(new, out=new)
            old -= new
            old *= both[0]
            np.add(old, new, out=made[t])
        return made.transpose(0, 2, 1), gates

    def heads(self) -> tuple[np.ndarray, bool]:
        """For each class, the weights that score all classes and then its words; whether scores may pass 80.

        The last weight of each is its bias.
        """
        w = self.weights
        heads = np.empty((CLASSES, STATE + 1, CLASSES + CLASS_WORDS), np.float32)
        heads[:, :STATE, :CLASSES], heads[:, STATE, :CLASSES] = w["classes"], w["class_bias"]
        heads[:, :STATE, CLASSES:], heads[:, STATE, CLASSES:] = w["words"], w["word_bias"]
        # States lie between -1 and 1.
        return heads, bool((np.abs(heads[:, :STATE]).sum(1) + heads[:, STATE]).max() > 80)

    def outputs(
        self, states: np.ndarray, targets: np.ndarray, found: dict[str, np.ndarray] | None = None, heads: tuple[np.ndarray, bool] | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Log probability of each target after its state; with ``found``, gradients too.

        Some hundred states at a time, all with targets of one class, so that what is
        computed for them stays in the processor's cache. ``heads`` saves making them again
        while the weights stay the same.
        """
        kind, word = np.divmod(targets, CLASS_WORDS)
        order = np.argsort(kind.astype(np.int16), kind="stable")
        ends, word = np.searchsorted(kind[order], np.arange(CLASSES + 1)), word[order] + CLASSES
        # A last column of ones adds the biases within the products.
        rows = np.ones((len(order), STATE + 1), np.float32)
        rows[:, :STATE] = states[order]
        heads, limited = self.heads() if heads is None else heads
        got, every = np.empty(len(rows), np.float32), np.arange(ROWS_AT_ONCE)
        back = None
        if found is not None:
            back, slopes = np.empty((len(rows), STATE), np.float32), np.zeros((CLASSES, CLASSES + CLASS_WORDS, STATE + 1), np.float32)
        for c in np.flatnonzero(np.diff(ends)):
            for at in range(ends[c], ends[c + 1], ROWS_AT_ONCE):
                part = slice(at, min(at + ROWS_AT_ONCE, ends[c + 1]))
                x = rows[part] @ heads[c]
                if limited:
                    # Keeps the sums finite; a trained model stays far below it.
                    np.minimum(x, 80, out=x)
                target = every[: len(x)], word[part]
                logs = x[:, c] + x[target]
                np.exp(x, out=x)
                totals = PARTS @ x.T
                for total in totals:
                    logs -= np.log(total)
                got[part] = logs
                if found is not None:
                    x *= (1 / totals).T @ PARTS
                    x[:, c] -= 1
                    x[target] -= 1
                    slopes[c] += x.T @ rows[part]
                    np.matmul(x, heads[c, :STATE].T, out=back[part])
        logs = np.empty_like(got)
        logs[order] = got
        if found is None:
            return logs, None
        by_class, by_word = slopes[:, :CLASSES].sum(0), slopes[:, CLASSES:]
        found["classes"], found["class_bias"] = by_class[:, :STATE].T, by_class[:, STATE]
        found["words"], found["word_bias"] = by_word[:, :, :STATE].transpose(0, 2, 1), by_word[:, :, STATE]
        spread = np.empty_like(back)
        spread[order] = back
        return logs, spread

    def gradients(self, before: np.ndarray, after: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of one window's log loss, errors traced back to its start, and the last state."""
        w = self.weights
        made, gates = self.states(before, state)
        found: dict[str, np.ndarray] = {}
        valid = after >= 0
        d_states = np.zeros((*before.shape, STATE), np.float32)
        d_states[valid] = self.outputs(made.transpose(0, 2, 1)[valid], after[valid], found)[1]
        carry, found["carry"] = np.ascontiguousarray(w["carry"].transpose(0, 2, 1)), np.zeros_like(w["carry"])
        back, carried = np.zeros_like(d_states[0]), np.empty_like(gates[:, 0])
        for t in range(len(before) - 1, -1, -1):
            back += d_states[t]
            old = entered((made[t - 1] if t else state).T, before[t])
            keep, reset, new = gates[:, t]
            pull = old @ w["carry"][2]
            d_keep, d_reset, d_pull = carried
            # The slope of a gate g between 0 and 1 is 2g(1 - g), that of the new state n is 1 - n * n.
            rest = 1 - keep
            np.subtract(old, new, out=d_keep)
            for x in (keep, rest, back, 2):
                d_keep *= x
            new *= new
            np.subtract(1, new, out=new)
            new *= rest
            new *= back
            np.multiply(new, reset, out=d_pull)
            np.subtract(1, reset, out=d_reset)
            for x in (d_pull, pull, 2):
                d_reset *= x
            back *= keep
            back += (carried @ carry).sum(0)
            back[before[t] == END] = 0
            found["carry"] += old.T @ carried
            # From here on the gates hold their own slopes.
            keep[:], reset[:] = d_keep, d_reset
        found["input"] = self._by_word(before.reshape(-1), gates.reshape(3, -1, STATE))
        return found, made[-1]

    @staticmethod
    def _by_word(read: np.ndarray, slopes: np.ndarray) -> np.ndarray:
        """Sums of the slopes of all steps that read the same word."""
        sums = np.zeros((3, WORDS, STATE), slopes.dtype)
        # About half of all steps read ``OTHER``: one product sums them where they lie.
        sums[:, OTHER] = (read == OTHER).astype(slopes.dtype) @ slopes
        order = np.argsort(read.astype(np.int16), kind="stable")[np.count_nonzero(read == OTHER) :]
        if len(order):
            words, starts = np.unique(read[order], return_index=True)
            sums[:, words] = np.add.reduceat(slopes.take(order, axis=1), starts, axis=1)
        return sums

    def no_memory(self) -> dict[str, np.ndarray]:
        """What ``learn`` remembers of past gradients, before the first one."""
        return {k: np.full_like(x, 300) for k, x in self.weights.items()}

    def learn(self, docs: list[np.ndarray], memory: dict[str, np.ndarray], rate: float) -> None:
        """One pass over documents, laid end to end and cut into lanes of equal length."""
        stream = np.concatenate(docs)
        steps = max(WINDOW, -(-len(stream) // LANES))
        count = -(-len(stream) // steps)
        lanes = np.full(count * steps, -1, np.int32)
        lanes[: len(stream)] = stream
        for before, after, state in windows(lanes.reshape(count, steps).T):
            found, state[:] = self.gradients(before, after, state)
            for name, slope in found.items():
                squares = slope * slope
                memory[name] += squares
                slope /= np.sqrt(memory[name], out=squares)
                slope *= rate
                self.weights[name] -= slope

    def log_likelihoods(self, docs: list[np.ndarray]) -> list[float]:
        """Natural log probability of each whole document, its end included."""
        lanes, places = laid_in_lanes(docs)
        logs, at, heads = np.zeros(lanes.shape, np.float32), 0, self.heads()
        for before, after, state in windows(lanes):
            made = self.states(before, state)[0]
            valid = after >= 0
            logs[at : at + len(after)][valid] = self.outputs(made.transpose(0, 2, 1)[valid], after[valid], heads=heads)[0]
            state[:] = made[-1]
            at += len(after)
        return [float(logs[at : at + len(doc), lane].sum(dtype=float)) for (lane, at), doc in zip(places, docs, strict=True)]


def entered(state: np.ndarray, before: np.ndarray) -> np.ndarray:
    """A copy of the lanes' states in which documents that begin start from nothing."""
    old = state.copy(order="C")
    old[before == END] = 0
    return old


def windows(lanes: np.ndarray):
    """Each window's words before and after every step, with the state that it shares with the next."""
    state = np.zeros((STATE, lanes.shape[1]), np.float32)
    before = np.vstack([np.full((1, lanes.shape[1]), END, np.int32), np.maximum(lanes[:-1], OTHER)])
    for at in range(0, len(lanes), WINDOW):
        yield before[at : at + WINDOW], lanes[at : at + WINDOW], state
