"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

A word starts as its bytes. A segment tree holds the merge rank of every
adjacent pair; its root is the leftmost pair of lowest rank. Merging that pair
changes two neighbours, so each step costs a few updates of logarithmic depth,
and a word of n bytes takes O(n log n) however long it is.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import struct

import numpy as np
import regex
from pyspark.sql import DataFrame

from lodestar.llm.shared import per_text

#: Distinct words whose ids a worker remembers (about 200 bytes each); later ones are encoded each time.
WORDS_REMEMBERED = 1_200_000
NO_PAIR = 1 << 62

#: The vocabulary's word pattern, for any text.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: The same on UTF-8 bytes, right while every character beyond ASCII is a Latin letter.
LATIN_WORDS = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z\x80-\xff]+| ?[0-9]+| ?[^\sA-Za-z0-9\x80-\xff]+|\s+(?!\S)|\s+"
)
#: UTF-8 bytes of characters that are neither ASCII nor Latin letters (U+00C0 to U+024F, no signs).
NOT_LATIN = re.compile(rb"[\xc2\xc9-\xff]|\xc3[\x97\xb7]")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """A byte-level BPE vocabulary that encodes and decodes UTF-8 texts."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.special = {x["content"].encode(): x["id"] for x in spec["added_tokens"]}
        split = b"|".join(re.escape(x) for x in sorted(self.special, key=len, reverse=True))
        self.special_pattern = re.compile(b"(" + split + b")") if split else None
        pieces = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        pieces |= {i: x for x, i in self.special.items()}
        self.byte_ids = [0] * 256
        for i, piece in pieces.items():
            if len(piece) == 1:
                self.byte_ids[piece[0]] = i
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        size = max(pieces) + 1
        self.decimal = [str(i) for i in range(size)]
        self.lengths = np.array([len(pieces.get(i, b"")) for i in range(size)])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(pieces.get(i, b"") for i in range(size)), np.uint8)
        self.known: dict[bytes, bytes] = {}

    def merge_word(self, word: bytes) -> list[int]:
        """Ids of one word: merge the root's pair until none is left."""
        ids: list[int] = [self.byte_ids[b] for b in word]
        n = len(ids)
        if n == 1:
            return ids
        merges = self.merges
        width = 1 << (n - 2).bit_length()
        # A leaf is rank * width + position, so the least leaf is the leftmost of lowest rank.
        tree = [NO_PAIR] * (2 * width)
        for i in range(n - 1):
            if found := merges.get((ids[i], ids[i + 1])):
                tree[width + i] = found[0] * width + i
        for i in range(width - 1, 0, -1):
            a, b = tree[2 * i], tree[2 * i + 1]
            tree[i] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (top := tree[1]) != NO_PAIR:
            i = top % width
            j = after[i]
            ids[i] = merges[ids[i], ids[j]][1]
            ids[j] = -1
            k = after[i] = after[j]
            changed = [(i, NO_PAIR)]
            if k < n:
                before[k] = i
                if found := merges.get((ids[i], ids[k])):
                    changed = [(i, found[0] * width + i)]
                if j < n - 1:
                    changed.append((j, NO_PAIR))
            if (h := before[i]) >= 0:
                found = merges.get((ids[h], ids[i]))
                changed.append((h, found[0] * width + h if found else NO_PAIR))
            for at, value in changed:
                at += width
                tree[at] = value
                while at > 1:
                    other = tree[at ^ 1]
                    at >>= 1
                    if other < value:
                        value = other
                    if tree[at] == value:
                        break
                    tree[at] = value
        return [x for x in ids if x >= 0]

    def word(self, word: bytes) -> bytes:
        """A word's ids as little-endian 32-bit numbers."""
        ids = self.merge_word(word)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self.known) < WORDS_REMEMBERED:
            self.known[word] = packed
        return packed

    def encode(self, text: bytes) -> np.ndarray:
        """Ids of a whole text; the special tokens' strings become their ids."""
        parts = self.special_pattern.split(text) if self.special_pattern else [text]
        known, out = self.known, []
        for part in parts:
            if part in self.special:
                out.append(np.array([self.special[part]], "<u4").tobytes())
                continue
            if NOT_LATIN.search(part):
                words = [x.encode() for x in WORDS.findall(part.decode("utf-8", "replace"))]
            else:
                words = LATIN_WORDS.findall(part)
            out += [known.get(x) or self.word(x) for x in words]
        return np.frombuffer(b"".join(out), "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids; bytes that are not UTF-8 become replacement characters."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return ""
        at = np.repeat(self.begins[ids] - ends + sizes, sizes) + np.arange(ends[-1])
        return self.bytes[at].tobytes().decode("utf-8", "replace")


@functools.lru_cache(maxsize=1)
def load_bpe(tokenizer_json: str) -> ByteBpe:
    return ByteBpe(tokenizer_json)


def encode_documents(
    docs: DataFrame, tokenizer_path: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text, then decode it again.

    Returns one row for each input row: the id, ``n_tokens``, ``ids`` (packed
    little-endian 32-bit numbers) and the ``decoded`` text. Null texts are
    empty and have no tokens. ``tokenizer_path`` names a byte-level BPE file of
    the tokenizers library and defaults to byte_bpe_50k.json in TOKENIZER_DIR.
    """
    return _encoded(docs, tokenizer_path, doc_id, text, "n_tokens bigint, ids binary, decoded string", _whole)


def round_trip_digests(
    docs: DataFrame, tokenizer_path: str | None = None, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``encode_documents`` with ids and decoded text as SHA-256 digests."""
    ddl = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _encoded(docs, tokenizer_path, doc_id, text, ddl, _digests)


def _encoded(docs, tokenizer_path, doc_id, text, ddl, result) -> DataFrame:
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    return per_text(docs, [doc_id], text, lambda x: result(load_bpe(tokenizer_json), x), ddl)


def _whole(bpe: ByteBpe, text: bytes) -> tuple[int, bytes, str]:
    ids = bpe.encode(text)
    return len(ids), ids.tobytes(), bpe.decode(ids)


def _digests(bpe: ByteBpe, text: bytes) -> tuple[int, str, str]:
    ids = bpe.encode(text)
    listed = ",".join(map(bpe.decimal.__getitem__, ids.tolist()))
    return len(ids), hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()
