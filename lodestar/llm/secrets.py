"""Secrets in texts, with the parts of one credential linked by where they stand.

Strong patterns are secrets wherever they occur. Weak ones (a bare random string, an
account name, an address) are everyday text until they meet: an access identifier, a
secret and an endpoint within reach of each other make up one credential. The parts
of each document are therefore passed once in order of position, so crowded places
cost no more than others. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.shared import join_small, written

# Secrets wherever they occur. Group 2 of an assignment is its value.
ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX_KEY = r"[0-9a-f]{24,}+"
# Parts of a credential that mean nothing alone.
IDENTIFIER = r"""(?i:access_?key_?id|client_?id|account_?id|user_?name|login)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{4,}+"""
BARE_SECRET = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}+={0,2}+"
ENDPOINT = r"""(?i:https?|ftps?|s3|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://[^\s"'<>]++"""

#: Kinds in the order that breaks ties of position, and the role each plays in a credential.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
IS_IDENTIFIER, IS_SECRET, IS_ENDPOINT = (1, 3), (0, 2, 4), (5,)
WEAK = (3, 4, 5)
#: How many characters may lie between the parts of one credential.
REACH = 200
BLOCK = 256
SPAN_BYTES = 32


def sum_before(values: Column, n: Column) -> Column:
    """Sum of the first ``n`` numbers of an array, given as (numbers, their sums by block).

    Whole blocks are added by their sums, so even a text with very many matches
    stays far from quadratic.
    """

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("long"), lambda a, x: a + x)

    whole = F.floor(n / BLOCK).cast("int")
    return total(F.slice(values["sums"], F.lit(1), whole)) + total(F.slice(values["each"], whole * BLOCK + 1, n - whole * BLOCK))


def matches(text: Column, pattern: str, accept=None) -> Column:
    """A pattern's matches as the gap before each, its size and whether it counts.

    ``accept`` decides by the whole match and its second group, where it has one.
    Null where nothing matches.
    """
    regex = F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    value = F.regexp_extract_all(text, regex, F.lit(2)) if pattern == ASSIGNMENT else whole
    gaps = F.split(text, pattern, -1)
    found = F.transform(
        F.arrays_zip(whole.alias("whole"), value.alias("value"), F.slice(gaps, F.lit(1), F.size(whole)).alias("gap")),
        lambda m: F.struct(
            F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("size"),
            (accept(m["whole"], m["value"]) if accept else F.lit(True)).alias("good"),
        ),
    )
    return F.when(text.rlike(pattern), found)


def placed(found: Column, widths: Column, kind: str) -> Column:
    """Spans (start, kind, end) of the matches that count, in code points.

    A match begins after all earlier gaps and matches and its own gap.
    """
    number = F.lit(KINDS.index(kind))

    def span(m: Column, i: Column) -> Column:
        start = sum_before(widths, i) + m["gap"]
        return F.struct(start.alias("start"), number.alias("kind"), (start + m["size"]).alias("end"), m["good"].alias("good"))

    spans = F.filter(F.transform(found, span), lambda m: m["good"])
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return F.coalesce(F.transform(spans, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end"))), none)


def widths_of(found: Column) -> Column:
    """Width of each match with its gap, and the widths summed by block."""
    each = F.transform(found, lambda m: (m["gap"] + m["size"]).cast("long"))
    blocks = F.sequence(F.lit(0), F.floor((F.size(found) - 1) / BLOCK).cast("int"))
    sums = F.transform(
        blocks, lambda b: F.aggregate(F.slice(found, b * BLOCK + 1, F.lit(BLOCK)), F.lit(0).cast("long"), lambda a, m: a + m["gap"] + m["size"])
    )
    return F.when(F.size(found) > 0, F.struct(each.alias("each"), sums.alias("sums")))


def _random(whole: Column, _: Column) -> Column:
    return whole.rlike("[0-9]") & whole.rlike("[a-z]") & whole.rlike("[A-Z]")


def scan(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Each row's strong spans, and all its parts if some are weak and may be linked."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("tag"), whole.alias("text"))
    assigned = F.col("text").contains(":") | F.col("text").contains("=")
    patterns = {
        "assign": (ASSIGNMENT, assigned, lambda _, value: F.length(value) >= 6),
        "access": (ACCESS_KEY, F.col("text").contains("AKIA"), lambda whole, _: F.length(whole) >= 20),
        "hex": (HEX_KEY, F.lit(True), None),
        "identifier": (IDENTIFIER, assigned, None),
        "secret": (BARE_SECRET, F.lit(True), _random),
        "endpoint": (ENDPOINT, F.col("text").contains("://"), None),
    }
    found = rows.select("doc", "tag", *[
        F.when(likely, matches(F.col("text"), pattern, accept)).alias(kind)
        for kind, (pattern, likely, accept) in patterns.items()
    ])
    wide = found.withColumns({f"{kind}_widths": widths_of(F.col(kind)) for kind in KINDS})
    spans = wide.select("doc", "tag", *[placed(F.col(k), F.col(f"{k}_widths"), k).alias(k) for k in KINDS])
    strong = F.array_sort(F.concat(*[F.col(k) for k in KINDS[:3]]))
    weak = F.concat(*[F.col(KINDS[i]) for i in WEAK])
    both = F.concat(strong, weak)
    return written(
        spans.select("doc", "tag", strong.alias("strong"), F.when((F.size(weak) > 0) & (F.size(both) > 1), both).alias("parts")),
        "secret_parts",
    )


def linked_parts(scanned: DataFrame, reach: int) -> DataFrame:
    """Weak parts with at most ``reach`` between them and their complements, as an array for each document.

    A bare secret needs an identifier or an endpoint, an identifier needs a secret,
    and an endpoint needs both.
    """
    rows = scanned.where(F.col("parts").isNotNull()).dropDuplicates(["doc", "tag"])
    parts = rows.select("doc", "tag", F.explode("parts").alias("part"))
    start, end, kind = F.col("part.start"), F.col("part.end"), F.col("part.kind")
    # A part is seen where it starts. A weak one asks at the end of its reach: of all parts
    # that started by then, the one that ends last is near if any is.
    seen = F.struct(start.alias("at"), F.lit(False).alias("asks"))
    asked = F.struct((end + reach).alias("at"), F.lit(True).alias("asks"))
    events = parts.select("*", F.explode(F.when(kind.isin(*WEAK), F.array(seen, asked)).otherwise(F.array(seen))).alias("event"))
    so_far = Window.partitionBy("doc", "tag").orderBy("event").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    roles = {"identifier": IS_IDENTIFIER, "secret": IS_SECRET, "endpoint": IS_ENDPOINT}
    met = events.withColumns({
        role: F.coalesce(F.max(F.when(~F.col("event.asks") & kind.isin(*kinds), end)).over(so_far) >= start - reach, F.lit(False))
        for role, kinds in roles.items()
    })
    complete = (
        F.when(kind == KINDS.index("secret"), F.col("identifier") | F.col("endpoint"))
        .when(kind == KINDS.index("identifier"), F.col("secret"))
        .otherwise(F.col("identifier") & F.col("secret"))
    )
    linked = met.where(F.col("event.asks") & complete).groupBy("doc", "tag").agg(F.collect_list("part").alias("linked"))
    return written(linked.withColumnsRenamed({"doc": "_doc", "tag": "_tag"}), "linked_secrets")


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", reach: int = REACH) -> DataFrame:
    """Secrets in every whole text, as spans (start, kind, end) in code points.

    Returns one row for each input row: ``doc`` (the id), ``tag`` (the text's hash),
    ``strong`` spans of assignments, access keys and hexadecimal keys, and all
    ``spans`` with the linked weak parts. Kinds are numbers into ``KINDS``. Null texts
    are empty. Rows with equal id and text have equal results.
    """
    scanned = scan(docs, doc_id, text)
    linked = linked_parts(scanned, reach)
    same = F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("tag") == F.col("_tag"))
    both = F.array_sort(F.array_distinct(F.concat("strong", F.coalesce("linked", F.slice("strong", 1, 0)))))
    return join_small(scanned, linked, same, SPAN_BYTES * F.size("linked")).select("doc", "tag", "strong", both.alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def redact_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", mark: str = "[SECRET]", reach: int = REACH) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones by one mark."""
    found = find_secrets(docs, doc_id, text, reach).where(F.size("spans") > 0)
    found = written(found.select("doc", "tag", "spans").distinct(), "secret_spans")
    # The row travels in one column, so that its names can't clash with others.
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("id"), F.col(text).alias("text"))
    same = F.col("id").eqNullSafe(F.col("doc")) & (F.xxhash64("text") == F.col("tag"))
    ends = F.transform("spans", lambda s: s["end"])

    def piece(span: Column, i: Column) -> Column:
        done = F.coalesce(F.array_max(F.slice(ends, F.lit(1), i)), F.lit(0).cast("long"))
        fresh = (span["start"] > done) | (i == 0)
        return F.when(fresh, F.concat(F.substring(F.col("text"), done.cast("int") + 1, (span["start"] - done).cast("int")), F.lit(mark))).otherwise("")

    rest = F.substring(F.col("text"), F.array_max(ends).cast("int") + 1, F.length("text"))
    clean = F.concat(F.array_join(F.transform("spans", piece), ""), rest)
    joined = join_small(rows, found, same, SPAN_BYTES * F.size("spans"))
    redacted = F.when(F.col("spans").isNotNull(), clean).otherwise(F.col("text"))
    return joined.select(*[(redacted if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
