"""Finding secrets in text: fixed rules, and Markov models of random and ordinary strings.

The rules find assignments to a password or token, access keys and long
hexadecimal strings. Other long strings are judged by their characters: two
Markov models, one of random strings and one of ordinary identifiers, give a
log-likelihood ratio for each pair of characters, and a string whose mean ratio
is high counts as a secret too. Both models are trained on strings that the
rules label in a bounded sample of the documents.

Everything runs as built-in Spark expressions within the row.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Name, pattern, group that holds the secret, and least length of that group.
RULES = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
#: Cheap tests, one for each rule, that every text with a lasting match passes.
HINTS = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]""",
    r"AKIA[A-Z0-9]{16}",
    r"[0-9a-f]{24}",
)
RANDOM = "random"
#: Long strings that the models judge.
STRING = r"[A-Za-z0-9+/_=-]{20,}"
#: Strings of the labelled sample.
SHORT_STRING = r"[A-Za-z0-9+/_=-]{8,}"

#: A pair's chance leans on its second character's overall frequency as if by this many pairs.
SMOOTHING = 10
#: Characters that the judged strings are made of.
SYMBOLS = 67
#: Mean log-likelihood ratio above which a string is a secret.
THRESHOLD = 0.7

#: Spans sort by start, then by kind in the order of the rules.
SPAN = "struct<start: bigint, order: int, end: bigint, kind: string>"
#: Items that are walked through together.
CHUNK = 64
#: Characters in the pieces that a text is masked in.
PIECE = 1024


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value made only once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def gathered(items: Column, start: Column, step: Callable, kind: str, last: Callable | None = None) -> Column:
    """Walk through ``items`` and join the arrays that this yields, with entries of type ``kind``.

    ``step(state, item)`` gives the next state and an array, ``last(state)`` the
    final array. Spark copies what an aggregate holds at every step, so one walk
    finds the state before each chunk of items, and a second one makes each
    chunk's array by itself. This keeps the time in proportion to the length.
    """
    none = F.array().cast(f"array<{kind}>")

    def chunks(items: Column) -> Column:
        def chunk(first: Column) -> Column:
            return F.transform(F.sequence(first, F.least(first + CHUNK, F.size(items)) - 1), lambda i: F.get(items, i))

        return F.transform(F.sequence(F.lit(0), F.size(items) - 1, F.lit(CHUNK)), chunk)

    def walk(chunks: Column) -> Column:
        states = F.aggregate(
            chunks,
            F.array(start),
            lambda states, chunk: F.concat(states, F.array(F.aggregate(chunk, F.element_at(states, -1), lambda state, item: step(state, item)[0]))),
        )

        def own(state: Column, chunk: Column) -> Column:
            def move(done: Column, item: Column) -> Column:
                now, new = step(done["state"], item)
                return F.struct(now.alias("state"), F.concat(done["found"], new).alias("found"))

            return F.aggregate(chunk, F.struct(state.alias("state"), none.alias("found")), move, lambda done: done["found"])

        # The last state has no chunk after it.
        final = last or (lambda state: none)
        return F.flatten(F.zip_with(states, chunks, lambda state, chunk: F.when(chunk.isNull(), final(state)).otherwise(own(state, chunk))))

    return bound(items, lambda items: F.when(F.size(items) > 0, bound(chunks(items), walk)).otherwise(none))


def entry_if(condition: Column, entry: Column, kind: str) -> Column:
    """Array of ``entry``, or an empty one."""
    return F.when(condition, F.array(entry)).otherwise(F.array().cast(f"array<{kind}>"))


def matches(text: Column, pattern: str, keep: Callable[[Column], Column], kind: str, order: int) -> Column:
    """Array of spans, in code points, of the pattern's leftmost non-overlapping matches that ``keep`` accepts.

    Other matches use up their text all the same.
    """
    hits = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda hit: F.struct(F.length(hit).alias("size"), keep(hit).alias("kept"))
    )
    sizes = F.zip_with(
        F.split(text, pattern, -1), hits, lambda gap, hit: F.struct(F.length(gap).alias("gap"), hit["size"].alias("hit"), hit["kept"].alias("kept"))
    )

    def step(at: Column, size: Column) -> tuple[Column, Column]:
        begin = at + size["gap"]
        end = begin + F.coalesce(size["hit"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"))
        return end, entry_if(size["kept"], span, SPAN)

    return gathered(sizes, F.lit(0).cast("long"), step, SPAN)


def rule_spans(text: Column) -> list[Column]:
    """For each rule the array of its spans in ``text``."""
    none = F.array().cast(f"array<{SPAN}>")

    def long_enough(pattern: str, group: int, least: int) -> Callable[[Column], Column]:
        return lambda hit: F.length(F.regexp_extract(hit, pattern, group) if group else hit) >= least

    return [
        F.when(text.rlike(hint), matches(text, pattern, long_enough(pattern, group, least), kind, order)).otherwise(none)
        for order, (hint, (kind, pattern, group, least)) in enumerate(zip(HINTS, RULES))
    ]


def labelled_strings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows (random, string): strings that the rules find are random, other strings of the text ordinary."""
    text, rules = F.col(text_col), "|".join(f"(?:{pattern})" for _, pattern, _, _ in RULES[:2]) + "|[0-9a-f]{24,}"
    secret = F.concat(
        F.filter(F.regexp_extract_all(text, F.lit(RULES[0][1]), F.lit(2)), lambda s: F.length(s) >= 16),
        F.regexp_extract_all(text, F.lit(r"AKIA[A-Z0-9]{16,}"), F.lit(0)),
        F.regexp_extract_all(text, F.lit(r"[0-9a-f]{24,}"), F.lit(0)),
    )
    ordinary = F.regexp_extract_all(F.regexp_replace(text, rules, " "), F.lit(SHORT_STRING), F.lit(0))
    kinds = F.array(
        F.struct(F.lit(True).alias("random"), secret.alias("strings")),
        F.struct(F.lit(False).alias("random"), ordinary.alias("strings")),
    )
    rows = docs.where(text.isNotNull()).select(F.inline(kinds))
    return rows.select("random", F.explode("strings").alias("string"))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 20_000) -> list[float]:
    """Log-likelihood ratios, random to ordinary, of all pairs of ASCII characters.

    The pair (a, b) stands at ``128 * code(a) + code(b)``. The models are fitted
    on about ``sample_rows`` documents, chosen by a hash of their id; without a
    string of either kind among them all ratios are 0.
    """
    share = F.pmod(F.xxhash64(F.lit("secret sample"), id_col), F.lit(1 << 30)) * (docs.count() / (1 << 30))
    strings = labelled_strings(docs.where(share < sample_rows), text_col).groupBy("random", "string").count()
    # An identifier is used again, while a secret that the rules miss stands alone.
    strings = strings.where("random or count > 1").drop("count")
    pairs = strings.where(F.length("string") > 1).select(
        "random", F.explode(F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.substring("string", i, 2))).alias("pair")
    )
    counts = pairs.groupBy("random", "pair").count().collect()
    logs = {}
    for random in (True, False):
        seen = {row["pair"]: row["count"] for row in counts if row["random"] == random}
        if not seen:
            return [0.0] * (128 * 128)
        before, after = Counter(), Counter()
        for pair, n in seen.items():
            before[pair[0]] += n
            after[pair[1]] += n
        overall = {b: (after[b] + 0.5) / (sum(after.values()) + 0.5 * SYMBOLS) for b in map(chr, range(128))}
        logs[random] = [
            math.log((seen.get(a + b, 0) + SMOOTHING * overall[b]) / (before[a] + SMOOTHING)) for a in map(chr, range(128)) for b in overall
        ]
    return [yes - no for yes, no in zip(logs[True], logs[False])]


def mean_ratio(string: Column, ratios: Sequence[float]) -> Column:
    """Mean log-likelihood ratio of the character pairs of an ASCII string of two characters or more."""
    table = F.split(F.lit(",".join(f"{ratio:.4f}" for ratio in ratios)), ",").cast("array<double>")

    def total(codes: Column) -> Column:
        pairs = F.sequence(F.lit(1), F.size(codes) - 1)
        return F.aggregate(pairs, F.lit(0.0), lambda sum_, i: sum_ + F.get(table, F.get(codes, i - 1) * 128 + F.get(codes, i))) / F.size(pairs)

    return bound(F.transform(F.split(string, ""), F.ascii), total)


def random_spans(text: Column, ratios: Sequence[float], threshold: float = THRESHOLD) -> Column:
    """Spans of long strings that the models take for random."""
    found = matches(text, STRING, lambda hit: mean_ratio(hit, ratios) > threshold, RANDOM, len(RULES))
    return F.when(text.rlike(STRING), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def without_overlaps(spans: Column) -> Column:
    """Sorted spans without the random ones that overlap another kind."""
    start = F.struct(F.lit(0).cast("long").alias("reach"), F.lit(None).cast(SPAN).alias("waiting"))

    def step(state: Column, span: Column) -> tuple[Column, Column]:
        waiting, is_random = state["waiting"], span["kind"] == RANDOM
        # Random spans do not overlap each other, so the next span decides about the waiting one.
        free = waiting.isNotNull() & (is_random | (span["start"] >= waiting["end"]))
        now = F.struct(
            F.when(is_random, state["reach"]).otherwise(F.greatest(state["reach"], span["end"])).alias("reach"),
            F.when(is_random & (span["start"] >= state["reach"]), span).alias("waiting"),
        )
        return now, F.concat(entry_if(free, waiting, SPAN), entry_if(~is_random, span, SPAN))

    return gathered(spans, start, step, SPAN, lambda state: entry_if(state["waiting"].isNotNull(), state["waiting"], SPAN))


def find_secrets(docs: DataFrame, ratios: Sequence[float], text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: the spans of each text by start, then kind in the order of the rules.

    A string that the models take for random counts unless it overlaps a match
    of a rule. Null counts as an empty text, and an empty text has no spans. A
    column of that name is replaced. The time grows in proportion to the text,
    however many secrets it holds.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = F.concat(*rule_spans(text), random_spans(text, ratios))
    return docs.withColumn("secrets", without_overlaps(F.array_sort(spans)))


def count_of(kind: str, spans: str = "secrets") -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with every span, in the order of their starts, replaced by ``mask``; overlapping spans count as one."""

    def entry(start: Column, end: Column, is_cut: bool) -> Column:
        return F.struct(start.cast("long").alias("start"), F.lit(is_cut).alias("is_cut"), end.cast("long").alias("end"))

    def join(pieces: Column) -> Column:
        # The text passes by in pieces, so that no step has to count characters from its beginning.
        whole = F.transform(pieces, lambda piece, i: entry(i * PIECE, i * PIECE, False))
        items = F.array_sort(F.concat(whole, F.transform(spans, lambda span: entry(span["start"], span["end"], True))))
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("begin"))

        def until(state: Column, end: Column) -> Column:
            piece = F.get(pieces, (state["begin"] / PIECE).cast("int"))
            return F.substring(piece, (state["at"] - state["begin"] + 1).cast("int"), (end - state["at"]).cast("int"))

        def step(state: Column, item: Column) -> tuple[Column, Column]:
            begin = F.when(item["is_cut"], state["begin"]).otherwise(item["start"])
            now = F.struct(F.greatest(state["at"], item["end"]).alias("at"), begin.alias("begin"))
            ahead = item["start"] >= state["at"]
            return now, F.concat(entry_if(ahead, until(state, item["start"]), "string"), entry_if(ahead & item["is_cut"], F.lit(mask), "string"))

        return F.array_join(gathered(items, start, step, "string", lambda state: F.array(until(state, state["begin"] + PIECE))), "")

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, bound(pieces, join)).otherwise(text)
