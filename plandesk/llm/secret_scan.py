"""Find credentials in texts: known formats, and strings that look random.

Three patterns find assigned passwords, access key ids and hexadecimal keys.
Other long strings are put to a battery of randomness tests.  Everything is a
column expression, so each text is scanned where it is read.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "0123456789"
UPPER = LOWER.upper()

ASSIGNED = (
    r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: One of these is in every match of :data:`ASSIGNED`, in lower case.
KEYWORDS = ("passw", "secret", "token", "api")
#: Characters of long strings.  The JVM looks up single characters faster than ranges.
SIGNS = f"{LOWER}{UPPER}{DIGITS}+/_-"
#: Kinds of secrets in the order in which spans of equal start are listed.
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": f"[{SIGNS}]{{20,}}",
}
KINDS = list(PATTERNS)
SPAN = "struct<start:int,kind:int,end:int,found:string>"
#: Long arrays are built and searched in blocks of this size, long texts cut in parts of it.
BLOCK, PART = 256, 4096

#: Alphabets of random keys, by the characters that may be in them; the first that fits counts.
ALPHABETS = {
    "[0-9a-f]+|[0-9A-F]+": "0123456789abcdef",
    "[a-z]+": LOWER,
    "[A-Z2-7]+": UPPER + "234567",
    "[0-9a-z]+|[0-9A-Z]+": DIGITS + LOWER,
    "[A-Za-z]+": UPPER + LOWER,
    "[0-9A-Za-z]+": DIGITS + UPPER + LOWER,
    ".*": UPPER + LOWER + DIGITS + "+/",
}
#: Alphabets in which case does not count.
CASELESS = (16, 36)

#: How often neighbouring characters of ordinary names, words and paths change
#: between lower case, upper case, digits and signs.
CHANGE_RATE = 0.15
#: Letters from a to z in a thousand of ordinary text in languages of Latin script.
LETTERS = [78, 15, 31, 41, 150, 14, 17, 35, 73, 3, 8, 45, 27, 80, 60, 22, 5, 67, 70, 72, 45, 12, 9, 3, 9, 9]


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blocks(items: Column) -> Column:
    """``items`` in arrays of :data:`BLOCK`; the last one may be empty."""
    return let(
        items,
        lambda all_: F.transform(
            F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")),
            lambda i: F.slice(all_, i * BLOCK + 1, F.lit(BLOCK)),
        ),
    )


def running(items: Column, zero: Column, add: Callable[[Column, Column], Column]) -> Column:
    """The value after each of ``items``, where ``add`` makes it of the value before and the item.

    Adding to an array copies it, so values are gathered block by block.
    """

    def add_item(done: Column, item: Column) -> Column:
        return F.concat(done, F.array(add(F.element_at(done, -1), item)))

    def add_block(done: Column, block: Column) -> Column:
        last = F.element_at(F.element_at(done, -1), -1)
        return F.concat(done, F.array(F.aggregate(block, F.array(last), add_item)))

    done = F.aggregate(blocks(items), F.array(F.array(zero)), add_block)
    return F.flatten(F.transform(done, lambda values: F.slice(values, 2, BLOCK)))


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def matches(text: Column, kind: str) -> Column:
    """Spans of a kind's pattern, left to right, with what they hold.

    Positions count code points; they are the summed lengths of the matches and
    of the gaps that splitting at them leaves.
    """
    pattern, number = PATTERNS[kind], F.lit(KINDS.index(kind))
    parts = F.zip_with(
        F.split(text, pattern, -1),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")),
    )

    def span(start: Column, end: Column, found: Column) -> Column:
        return F.struct(start.alias("start"), number.alias("kind"), end.alias("end"), found.alias("found"))

    def add(before: Column, part: Column) -> Column:
        start = before["end"] + part["gap"]
        return span(start, start + F.coalesce(F.length(part["found"]), F.lit(0)), part["found"])

    spans = running(parts, span(F.lit(0), F.lit(0), F.lit(None).cast("string")), add)
    found = F.filter(spans, lambda s: s["found"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(no_spans())


def matches_within(strings: Column, kind: str) -> Column:
    """:func:`matches` of a kind that only occurs inside ``strings``."""

    def moved(outer: Column) -> Column:
        return F.transform(
            matches(outer["found"], kind),
            lambda s: F.struct(
                (s["start"] + outer["start"]).alias("start"),
                s["kind"].alias("kind"),
                (s["end"] + outer["start"]).alias("end"),
                s["found"].alias("found"),
            ),
        )

    return F.flatten(F.transform(strings, moved))


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value above ``z`` (logistic form, error below 0.0002)."""
    return let(
        z, lambda z: 1 / (1 + F.exp(F.least(F.lit(0.07056) * z * z * z + F.lit(1.5976) * z, F.lit(700.0))))
    )


def alphabet_of(found: Column) -> Column:
    """The first of :data:`ALPHABETS` that fits the characters of ``found``."""
    fits = [F.when(found.rlike(f"^(?:{chars})$"), F.lit(symbols)) for chars, symbols in ALPHABETS.items()]
    return F.coalesce(*fits)


def looks_random(found: Column) -> Column:
    """Smallest of three p-values, times three, that ``found`` is drawn evenly from its alphabet.

    The alphabet is the first of :data:`ALPHABETS` that fits the characters.  The
    tests are chi-squared for even use of the alphabet, the number of runs above
    and below its middle, and the correlation of neighbouring characters.
    """
    return let(alphabet_of(found), lambda alphabet: _battery(found, alphabet))


def _battery(found: Column, alphabet: Column) -> Column:
    n = F.length(found).cast("double")
    k = F.length(alphabet).cast("double")
    plain = F.when(k.isin(*CASELESS), F.lower(found)).otherwise(F.translate(found, "-_", "+/"))
    chars = F.filter(F.split(plain, ""), lambda c: c != "")
    used = F.aggregate(
        F.array_distinct(F.split(plain, "")),
        F.lit(0.0),
        lambda total, c: total
        + F.pow(F.when(c == "", 0.0).otherwise(n - F.length(F.replace(plain, c, F.lit("")))), 2.0),
    )
    df = k - 1
    spread = F.lit(2.0) / (9 * df)
    even = _upper_tail((F.pow((k / n * used - n) / df, F.lit(1 / 3)) - 1 + spread) / F.sqrt(spread))

    def neighbours(place: Column) -> Column:
        pairs = F.zip_with(
            place, F.slice(place, 2, F.lit(1 << 30)), lambda a, b: F.struct(a.alias("a"), b.alias("b"))
        )
        pairs = F.filter(pairs, lambda p: p["b"].isNotNull())
        runs = F.size(F.filter(pairs, lambda p: (p["a"] > 0) != (p["b"] > 0))).cast("double")
        off = F.abs(runs - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        product = F.aggregate(pairs, F.lit(0.0), lambda total, p: total + p["a"] * p["b"])
        square = F.aggregate(place, F.lit(1e-9), lambda total, a: total + a * a)
        serial = F.abs(product / square) * F.sqrt(n)
        return F.least(2 * _upper_tail(off), 2 * _upper_tail(serial))

    place = F.transform(chars, lambda c: F.instr(alphabet, c) / k - (0.5 + 0.5 / k))
    return F.least(F.lit(1.0), 3 * F.least(even, let(place, neighbours)))


def ordinary_chance(found: Column) -> Column:
    """Upper bound on the chance that an ordinary string looks as random as ``found``.

    Ordinary strings rarely change between kinds of characters and use common
    letters.  The bound is how much likelier ``found`` is among them than among
    even draws from its alphabet (Markov's inequality, for any of the alphabets).
    The longer a random string, the smaller the bound.
    """
    kinds = F.translate(found, LOWER + UPPER + DIGITS + "+/_-", "a" * 26 + "b" * 26 + "c" * 10 + "dddd")
    changes = F.length(F.regexp_replace(kinds, r"(.)(?=\1)", "")) - 1
    steps = F.length(found) - 1
    signs = F.length(F.regexp_replace(kinds, "[^d]", ""))
    digits = F.length(F.regexp_replace(kinds, "[^c]", ""))
    shares = F.array(*[F.lit(math.log(n / sum(LETTERS))) for n in LETTERS])
    letters = F.aggregate(
        F.split(F.lower(F.regexp_replace(found, "[^A-Za-z]", "")), ""),
        F.lit(0.0),
        lambda total, c: total + F.when(c == "", 0.0).otherwise(F.get(shares, F.ascii(c) - ord("a"))),
    )
    ordinary = (
        changes * math.log(CHANGE_RATE / 3)
        + (steps - changes) * math.log(1 - CHANGE_RATE)
        + letters
        - digits * math.log(10)
        - signs * math.log(4)
    )
    even = F.length(found) * F.log(F.length(alphabet_of(found)).cast("double"))
    return F.exp(F.least(ordinary + even + math.log(len(ALPHABETS)), F.lit(0.0)))


def random_strings(candidates: Column, false_share: float = 0.01, least: float = 0.001) -> Column:
    """Those of a text's long strings that pass the battery, with false discoveries held to ``false_share``.

    A string passes when it may well be random (``least``).  Of a text's strings,
    the Benjamini-Hochberg rule keeps those too mixed to be ordinary ones; each
    p-value is divided by the string's length relative to the text's mean.
    """
    total = F.aggregate(candidates, F.lit(0.0), lambda t, s: t + F.length(s["found"]))

    def scored(mean: Column) -> Column:
        return F.transform(
            candidates,
            lambda s: F.struct(
                F.when(looks_random(s["found"]) < least, F.lit(1.0))
                .otherwise(ordinary_chance(s["found"]) * mean / F.length(s["found"]))
                .alias("p"),
                s.alias("span"),
            ),
        )

    def passing(ordered: Column) -> Column:
        low = F.transform(
            ordered,
            lambda s, i: F.when(s["p"] <= F.lit(false_share) * (i + 1) / F.size(ordered), s["p"]),
        )
        return let(F.array_max(low), lambda limit: F.filter(ordered, lambda s: s["p"] <= limit))

    kept = let(F.array_sort(let(total / F.size(candidates), scored)), passing)
    return F.when(F.size(candidates) > 0, F.transform(kept, lambda s: s["span"])).otherwise(no_spans())


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, which are sorted by start."""
    stretches = F.transform(
        F.filter(blocks(others), lambda block: F.size(block) > 0),
        lambda block: F.struct(
            F.element_at(block, 1)["start"].alias("start"),
            F.array_max(F.transform(block, lambda s: s["end"])).alias("end"),
            block.alias("spans"),
        ),
    )

    def overlap(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (b["start"] < a["end"])

    return let(
        stretches,
        lambda known: F.filter(
            spans,
            lambda s: ~F.exists(known, lambda k: overlap(k, s) & F.exists(k["spans"], lambda o: overlap(o, s))),
        ),
    )


def scan(docs: DataFrame, text: Column, name: str = "secrets") -> DataFrame:
    """Add the spans of all secrets of ``text`` (null counts as empty) as array ``name``.

    A span has ``start`` and ``end`` (code points, end exclusive), ``kind`` (the
    index in :data:`KINDS`) and ``found``.  They are sorted by start, then kind.
    Spans of one kind do not overlap; a random string is listed only where no
    pattern of a known format matches.  A text without secrets has an empty array.

    Most texts hold neither a keyword nor a long string, and are searched only for
    these.  Access key ids and hexadecimal keys are always part of a long string.
    """
    text = F.coalesce(text, F.lit(""))
    lowered = F.lower(text)
    named = lowered.contains(KEYWORDS[0])
    for word in KEYWORDS[1:]:
        named = named | lowered.contains(word)
    assigned = F.filter(
        matches(text, "assign"),
        lambda s: F.length(F.regexp_extract(s["found"], ASSIGNED, 2)) >= 6,
    )
    assigned = F.when(named, assigned).otherwise(no_spans())
    # A long string starts behind another character, here or at the start.
    long = F.concat(F.lit(" "), text).rlike(f"[^{SIGNS}][{SIGNS}]{{20}}")

    def spans(strings: Column) -> Column:
        known = F.concat(assigned, matches_within(strings, "access"), matches_within(strings, "hex"))
        return let(
            F.array_sort(known),
            lambda known: F.array_sort(F.concat(known, apart(random_strings(strings), known))),
        )

    return docs.withColumn(name, F.when(long, let(matches(text, "random"), spans)).otherwise(assigned))


def redact(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """``text`` with each stretch that ``spans`` (sorted by start) cover replaced by ``mask``."""

    def add(before: Column, span: Column) -> Column:
        end = F.greatest(before["end"], span["end"])
        return F.struct(before["end"].alias("after"), span["start"].alias("start"), end.alias("end"))

    zero = F.struct(F.lit(0).alias("after"), F.lit(0).alias("start"), F.lit(0).alias("end"))
    gaps = F.filter(running(spans, zero, add), lambda s: s["start"] >= s["after"])
    last = F.struct(
        F.array_max(F.transform(spans, lambda s: s["end"])).alias("after"),
        F.length(text).alias("start"),
        F.length(text).alias("end"),
    )

    def between(parts: Column) -> Column:
        def cut(gap: Column) -> Column:
            first, behind = (F.floor(gap[side] / PART).cast("int") for side in ("after", "start"))
            near = F.array_join(F.slice(parts, first + 1, behind - first + 1), "")
            return F.substring(near, gap["after"] - first * PART + 1, gap["start"] - gap["after"])

        return F.transform(F.concat(gaps, F.array(last)), cut)

    parts = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, F.array_join(let(parts, between), mask)).otherwise(text)
