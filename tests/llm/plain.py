"""Slow, direct statements of what each corpus operator returns, for comparison."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def nearest(rows, k=20, scale=64):
    """(query, rank, id, score) for each id divisible by 20 against all other rows."""
    good = {i: np.floor(scale * np.array(v, float)).astype(int) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()}
    out = set()
    for q in good:
        if q % 20 == 0:
            scores = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:k]
            out |= {(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    return out


def secret_spans(text):
    """Strong secrets as (start, kind number, end)."""
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def personal_spans(text):
    """Plainly written personal data as (start, end, kind)."""
    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(n - 9 if n > 9 else n for n in doubled) % 10 == 0

    found = [(*m.span(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [(*m.span(), "ip")] * all(int(x) <= 255 for x in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        found += [(*m.span(), "card")] * (14 <= len(digits) <= 19 and luhn(digits))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [(*m.span(), "phone")] * (10 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
    return sorted(found, key=lambda x: (x[0], ("email", "ip", "card", "phone").index(x[2])))


def near_groups(texts):
    """doc_id -> (set size, least id reachable over sets that overlap by 75 %)."""
    sets = {}
    for doc, text in texts.items():
        words = WORD.findall(lower(text or ""))
        width = min(5, len(words))
        sets[doc] = {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} if words else set()
    owners = {}
    for doc, items in sets.items():
        for x in items:
            owners.setdefault(x, []).append(doc)
    group = {doc: doc for doc in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for doc, items in sets.items():
        met = {}
        for x in items:
            for other in owners[x]:
                met[other] = met.get(other, 0) + 1
        for other, both in met.items():
            if 100 * both >= 75 * (len(items) + len(sets[other]) - both):
                a, b = sorted((root(doc), root(other)))
                group[b] = a
    return {doc: (len(sets[doc]), root(doc)) for doc in sets}


def shared_lines(texts, min_chars=40, min_docs=5):
    """doc_id -> (lines, dropped lines, kept text)."""
    def key(line):
        return lower(line.strip("\t\n\x0b\x0c\r "))

    holders = {}
    for doc, text in texts.items():
        for line in set(map(key, (text or "").split("\n"))):
            holders.setdefault(line, []).append(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(key(x)) >= min_chars and len(holders[key(x)]) >= min_docs and doc != max(holders[key(x)]))]
        out[doc] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def text_counts(text):
    """Words, their characters, symbols, repeated lines and words in repeated windows."""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for x in windows:
        seen[x] = seen.get(x, 0) + 1
    repeated = {i + j for i, x in enumerate(windows) if seen[x] > 1 for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def word_likelihoods(texts):
    """doc_id -> (tokens, known tokens, all training tokens, log probability by smoothed counts)."""
    tokens = {doc: [*WORD.findall(lower(text or "")), None] for doc, text in texts.items()}
    counts = Counter()
    for doc, words in tokens.items():
        if zlib.crc32(str(doc).encode()) % 10:
            counts.update(words)
    total = sum(counts.values())
    whole = total + 0.1 * (len(counts) + 1)
    return {
        doc: (len(words), sum(counts[x] > 0 for x in words), total, sum(math.log10((counts[x] + 0.1) / whole) for x in words))
        for doc, words in tokens.items()
    }


def vector_codes(rows):
    """From (id, vector, label): all rows (id, code, error, error of the label), and the codebooks."""
    kept = [(i, np.floor(256 * np.array(v, float)).astype(int), k) for i, v, k in rows if v is not None and None not in v and np.isfinite(v).all()]
    kept.sort(key=lambda x: x[0])
    parts = np.array([v for _, v, _ in kept]).reshape(len(kept), 16, -1)
    books = parts[:64].transpose(1, 0, 2).copy()

    def apart():
        return [((parts[:, p, None] - books[p]) ** 2).sum(-1) for p in range(16)]

    for _ in range(2):
        for p, d in enumerate(apart()):
            for entry in range(books.shape[1]):
                mine = parts[d.argmin(1) == entry, p]
                if len(mine):
                    books[p, entry] = mine.sum(0) // len(mine)
    errors = sum(d.min(1) for d in apart())
    codes = np.array([d.argmin(1) for d in apart()], np.uint8).T
    labels = Counter()
    for (_, _, k), error in zip(kept, errors):
        labels[k] += int(error)
    return [(i, codes[n].tobytes().hex(), int(errors[n]), labels[k]) for n, (i, _, k) in enumerate(kept)], books


def turn_order(turn, role, text):
    """Turns by number, those without one first, equal numbers by digest."""
    digest = hashlib.md5(f"{len(role)}:{role}{text}".encode()).hexdigest()
    return turn is not None, turn or 0, digest, len(text.encode())


def trie_nodes(conversations):
    """All nodes over conversations given as id -> tuple of (role, text)."""
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                below[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, out = {}, {}, set()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[x] for x in below[path]) or 1
        size = len(path[-1][1].encode()) if path else 0
        saved[path] = sum(saved[x] for x in below[path]) + (len(members[path]) - 1) * size
        ends = ",".join(str(x) for x in sorted(members[path]) if conversations[x] == path)
        parent = min(members[path[:-1]]) if path else None
        out.add((min(members[path]), len(path), parent, len(members[path]), len(below[path]), leaves[path], saved[path], sha256(ends)))
    return out
