"""Rule-based text quality, judged per document and per host.

Single documents fail on hard rules. Failure counts are then summed by host,
and each host's failure rate is shrunk towards the corpus rate with a beta
prior fitted to the hosts themselves. A small host is thus not condemned by
one bad page, while a host that fails throughout takes its remaining pages
with it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.shared import join_small, per_text, window_hashes, word_hashes, written

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def repeated_words(words: np.ndarray, width: int = REPEAT_WINDOW) -> int:
    """Words that lie in a window of ``width`` words found twice or more."""
    windows = window_hashes(words, width)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.isin(windows, again)
    covered = np.zeros(len(words), bool)
    for j in range(width):
        covered[j : j + len(starts)] |= starts
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Word, character, symbol and repetition counts of one whole text."""
    words = text.split()
    word_chars = len(b"".join(words).decode("utf-8", "replace"))
    lines = [x for x in text.split(b"\n") if x.strip()]
    return (
        len(words),
        word_chars,
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(word_hashes(words)),
    )


def host_verdicts(counted: DataFrame, host: str, max_rate: float) -> DataFrame:
    """One row for each host: documents, failures, shrunk failure rate and verdict.

    The prior's strength comes from how much the hosts' rates spread beyond
    what sampling alone explains (method of moments over all hosts).
    """
    hosts = (
        counted.where(F.col(host).isNotNull())
        .groupBy(host)
        .agg(F.count(F.lit(1)).alias("host_docs"), F.sum(F.col("base_failed").cast("long")).alias("host_failed"))
    )
    n, f = F.col("host_docs"), F.col("host_failed")
    total = hosts.agg(
        F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(f).alias("f"),
        F.sum(n.cast("double") * n).alias("nn"), F.sum(f * f / n).alias("ff"),
    ).first()
    if not total["n"]:
        rate, strength = 0.0, 1.0
    else:
        rate = total["f"] / total["n"]
        noise = rate * (1 - rate)
        between = total["ff"] - total["n"] * rate**2 - (total["hosts"] - 1) * noise
        free = total["n"] - total["nn"] / total["n"]
        spread = between / free if free > 0 else 0.0
        strength = min(max(noise / spread - 1, 1.0), 1e6) if spread > 0 else 1e6
    shrunk = (f + F.lit(rate * strength)) / (n + F.lit(strength))
    return hosts.withColumn("host_rate", shrunk).withColumn("host_rejected", shrunk > max_rate)


def judge_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source",
    min_words: int = 20, max_repeat_percent: int = 30, max_host_rate: float = 0.5,
) -> DataFrame:
    """Judge every document by its own counts and by its host's failure rate.

    Returns one row for each input row: the id, the host, the counts,
    ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` percent of them in repeated windows), the host's
    shrunk rate where the host was rejected, and ``kept``. A null text has no
    words and fails. A null host has no verdict, so its documents stand on
    their own. Repeated rows count as often as they occur.
    """
    counted = per_text(docs, [doc_id, host], text, text_counts, COUNTS)
    repeats = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    counted = written(counted.withColumn("base_failed", (F.col("n_words") < min_words) | repeats), "host_rules")
    rejected = host_verdicts(counted, host, max_host_rate).where("host_rejected")
    bad = rejected.select(F.col(host).alias("_host"), "host_rate")
    judged = join_small(counted, bad, counted[host] == bad["_host"])
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("_host").isNull()).drop("_host")
