"""Find personal data in texts by weak supervision, without labelled examples.

Addresses, cards and phone numbers in four strict formats are always taken.  Looser
candidates are judged: labelers of three sorts (patterns and check digits, lists of
names and codes, words nearby) vote for or against each or abstain.
Expectation-maximisation estimates from their agreement how far each labeler can be
trusted, and the probabilities it gives train a logistic classifier of spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from plandesk.llm.frames import stored

#: Strict formats first; their spans always stay.
STRICT = ("email", "ip", "card", "phone")
LOOSE = ("written_email", "local_phone", "national_id", "bank_account", "short_card", "birth_date", "person")
KINDS = STRICT + LOOSE

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Looking back only after a first character matches makes searching several times faster.
_IP = re.compile(r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?+[0-9]){15,}+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Loose candidates, each as a whole.
_CANDIDATES = {
    "written_email": re.compile(
        r"\w(?<![\w.+-].)[\w.+-]{0,63} ?[\[(]at[\])] ?[\w-]{1,63}(?: ?(?:[\[(]dot[\])]|\.) ?[\w-]{2,63}){1,4}"
    ),
    "local_phone": re.compile(r"[(0-9](?<![\w+.-].)[0-9]{1,5}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])"),
    "national_id": re.compile(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "bank_account": re.compile(r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "short_card": re.compile(r"[0-9](?<![\w.-].)(?:[ -]?[0-9]){12,14}(?![\w-])"),
    "birth_date": re.compile(
        r"[0-9](?<![\w./-].)(?:[0-9]{3}-[0-9]{2}-[0-9]{2}|[0-9]?[./][0-9]{1,2}[./][0-9]{4})(?![\w/-])"
    ),
    "person": re.compile(r"[A-Z](?<!\w.)[a-zà-ÿ]+(?: [A-Z]\.)? [A-Z][a-zà-ÿ]+(?!\w)"),
}

#: Without this in a text there is no written address.
_WRITTEN_AT = re.compile(r"[\[(]at[\])]")

#: Usual given names, issuers' first digits, and countries of bank accounts.
GIVEN_NAMES = frozenset(
    "Alice Anna Anne Antonio Carlos Carmen Charles Claire David Elena Elizabeth Emma Francisco Franz Hans Jack "
    "James Jane Jean Jennifer John Jose Joseph Juan Julia Karl Klaus Laura Linda Lucas Maria Marie Mark Martin Mary "
    "Michael Michel Monika Nicolas Patricia Paul Peter Petra Philippe Pierre Robert Sabine Sarah Sophie Stefan Susan "
    "Thomas Ursula William Wolfgang".split()
)
CARD_ISSUERS = re.compile(r"4|5[1-5]|3[47]|3[068]|6(?:011|5)")
BANK_COUNTRIES = frozenset("AT BE CH CZ DE DK ES FI FR GB IE IT LU NL NO PL PT SE".split())

#: Words before a span that speak for it, by kind, and words that speak against any.
CUES = {
    "written_email": r"mail|write|contact|reach",
    "local_phone": r"phone|tel|call|mobile|cell|fax|number",
    "national_id": r"ssn|social|security|national|tax|id",
    "bank_account": r"iban|account|bank|transfer|pay",
    "short_card": r"card|visa|amex|credit|debit|pay",
    "birth_date": r"born|birth|dob|geboren|née?|nacid[oa]",
    "person": r"mr|mrs|ms|dr|prof|name|dear|by|herr|frau|señora?|madame|monsieur",
}
_CUES = {kind: re.compile(rf"(?<![^\W_])(?:{words})(?![^\W_])", re.I) for kind, words in CUES.items()}
_CONTRARY = re.compile(r"(?<![^\W_])(?:order|invoice|version|page|isbn|serial|part|item|build|ticket|street|since)(?![^\W_])", re.I)
_LABELLED = re.compile(r"[:=#]\s*$")

#: Characters before a span in which words count as near.
NEAR = 30


def luhn(digits: str) -> bool:
    """Whether the last of ``digits`` is the right check digit."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def strict_spans(text: str) -> Iterator[tuple[int, int, int]]:
    """Kind (by its place in ``KINDS``), start and end of spans in a strict format.

    They are leftmost matches that don't overlap within a kind; a match that fails a
    check of its numbers is dropped, and nothing in it is tried again.
    """
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield 0, start, done
        at = text.find("@", max(at + 1, done))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield 1, *match.span()
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and luhn(digits):
            yield 2, *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield 3, *match.span()


def check_digits(kind: str, found: str) -> int:
    """Vote on the form of a span: its check digits, ranges or grouping."""
    digits = re.sub(r"\D", "", found)
    if kind == "short_card":
        return 1 if luhn(digits) else -1
    if kind == "bank_account":
        plain = found.replace(" ", "")
        return 1 if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1 else -1
    if kind == "national_id":
        return 1 if digits[:3] not in ("000", "666") and digits[0] != "9" and "00" != digits[3:5] else -1
    if kind == "local_phone":
        return 1 if 9 <= len(digits) <= 11 else -1
    return 0


def listed(kind: str, found: str) -> int:
    """Vote by lists of names, issuers, countries and years."""
    if kind == "person":
        return 1 if found.split(" ")[0] in GIVEN_NAMES else -1
    if kind == "short_card":
        return 1 if CARD_ISSUERS.match(found) else -1
    if kind == "bank_account":
        return 1 if found[:2] in BANK_COUNTRIES else -1
    if kind == "birth_date":
        year = int(re.search(r"[0-9]{4}", found)[0])
        return 1 if 1920 <= year <= 2015 else -1
    return 0


def cue(kind: str, before: str) -> int:
    """Vote by words shortly before the span."""
    if _CONTRARY.search(before):
        return -1
    return 1 if _CUES[kind].search(before) else 0


def lone(kind: str, before: str) -> int:
    """Vote against a number without any word of its kind nearby, and for one that is labelled."""
    if _LABELLED.search(before):
        return 1 if _CUES[kind].search(before) else 0
    return 0 if _CUES[kind].search(before) else -1


#: Labelers by what they look at.
OF_SPAN: tuple[Callable[[str, str], int], ...] = (check_digits, listed)
OF_CONTEXT: tuple[Callable[[str, str], int], ...] = (cue, lone)
LABELERS = len(OF_SPAN) + len(OF_CONTEXT)


def candidate_spans(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Loose candidates: kind, start, end and pattern.

    The pattern holds, as digits of base 3, the vote of every labeler plus one and a
    feature of the span's length.  A pattern belongs to one kind.
    """
    for kind, expression in _CANDIDATES.items():
        if kind == "written_email" and not _WRITTEN_AT.search(text):
            continue
        for match in expression.finditer(text):
            before = text[max(0, match.start() - NEAR) : match.start()]
            votes = [label(kind, match[0]) for label in OF_SPAN] + [label(kind, before) for label in OF_CONTEXT]
            pattern = min(2, len(match[0]) // 12)
            for vote in votes:
                pattern = pattern * 3 + vote + 1
            yield KINDS.index(kind), *match.span(), pattern


def all_spans(text: str) -> list[tuple[int, int, int, int]]:
    """Strict spans, with a pattern of -1, and loose candidates that overlap no span before them."""
    spans = [(*span, -1) for span in strict_spans(text)]
    taken = bytearray(len(text))
    for _, start, end, _ in spans:
        taken[start:end] = b"\1" * (end - start)
    for span in candidate_spans(text):
        _, start, end, _ = span
        if taken.find(1, start, end) < 0:
            taken[start:end] = b"\1" * (end - start)
            spans.append(span)
    return sorted(spans)


@F.pandas_udf(ArrayType(ArrayType(IntegerType())))
def candidates(text: pd.Series) -> pd.Series:
    """Column of the strict and loose spans of a text column, for :func:`judge_candidates`.

    Each is a list of kind, start, end and pattern.  A null or empty text has none.
    """
    return pd.Series([all_spans(content or "") for content in text], dtype=object)


def votes_of(pattern: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Votes (-1, 0, 1) of every labeler, and the length feature, of each pattern."""
    digits = pattern[:, None] // 3 ** np.arange(LABELERS, -1, -1) % 3
    return digits[:, 1:] - 1, digits[:, 0]


def estimate(kind: np.ndarray, votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Probability that the spans of each pattern are personal data, and every labeler's reliability.

    ``count`` spans of a ``kind`` drew the same ``votes``.  A labeler that votes is right
    with a probability of its own for each kind, which starts at 0.8 with the weight of
    ten spans, so that few spans change little.
    """
    kinds, kind = np.unique(kind, return_inverse=True)
    right = np.full((len(kinds), votes.shape[1]), 0.8)
    share = np.full(len(kinds), 0.5)
    for _ in range(rounds):
        weight = np.log(right / (1 - right))[kind]
        odds = (votes * weight).sum(axis=1) + np.log(share / (1 - share))[kind]
        positive = 1 / (1 + np.exp(-odds))
        agrees = np.where(votes > 0, positive[:, None], 1 - positive[:, None]) * (votes != 0)
        for k in range(len(kinds)):
            own = kind == k
            n = count[own, None]
            right[k] = (8 + (agrees[own] * n).sum(axis=0)) / (10 + ((votes[own] != 0) * n).sum(axis=0))
            share[k] = (5 + (positive[own] * count[own]).sum()) / (10 + count[own].sum())
        right = right.clip(0.5, 0.99)
    return positive, right


def features(kind: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    """A constant, the kind, the length and the votes of each pattern as columns of 0 and 1."""
    votes, length = votes_of(pattern)
    columns = [np.ones(len(kind))]
    columns += [kind == k for k in range(len(STRICT), len(KINDS))]
    columns += [length == k for k in (1, 2)]
    columns += [votes[:, i] == vote for i in range(LABELERS) for vote in (-1, 1)]
    return np.stack(columns, axis=1).astype(float)


def fit(rows: np.ndarray, share: np.ndarray, count: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic classifier of ``rows``, of which a ``share`` is positive (Newton's method)."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        guess = 1 / (1 + np.exp(-(rows @ weights)))
        slope = rows.T @ (count * (share - guess)) - penalty * weights
        curve = (rows * (count * guess * (1 - guess))[:, None]).T @ rows + penalty * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def judge_candidates(found: DataFrame, spans: str = "spans", sure: float = 0.8) -> DataFrame:
    """``found`` with only personal data left in its column ``spans`` of :func:`candidates`.

    ``spans`` then lists kind, start and end (in characters, the end exclusive), by kind
    as in ``KINDS`` and then start.  Loose candidates are kept from a probability of
    ``sure`` on.  Repeated rows count once each.

    ``found`` is written once, so leave out columns, such as the text, that aren't needed.
    All rows are learned from.  What reaches the driver are counts of distinct patterns
    of votes, at most 243 for each of seven kinds.
    """
    found = stored(found, "personal_data")
    loose = found.select(F.explode(spans).alias("span")).where(F.col("span")[3] >= 0)
    counts = loose.groupBy(F.col("span")[0].alias("kind"), F.col("span")[3].alias("pattern")).count().toPandas()
    accepted: list[int] = []
    number = 3 ** (LABELERS + 1)
    if len(counts):
        kind, pattern, count = (counts[name].to_numpy("int64") for name in counts)
        share, _ = estimate(kind, votes_of(pattern)[0], count)
        rows = features(kind, pattern)
        good = 1 / (1 + np.exp(-(rows @ fit(rows, share, count)))) >= sure
        accepted = (kind * number + pattern)[good].tolist()
    names = F.array(*map(F.lit, KINDS))
    kept = F.filter(spans, lambda span: (span[3] < 0) | (span[0] * number + span[3]).isin(accepted))
    named = F.transform(
        F.array_sort(kept),
        lambda span: F.struct(F.get(names, span[0]).alias("kind"), span[1].alias("start"), span[2].alias("end")),
    )
    return found.withColumn(spans, named)
