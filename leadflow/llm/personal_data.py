"""Find personal data in text: fixed formats, and more spans learned without labels.

Emails, IP addresses, payment cards and phone numbers have formats that can be
checked, so their spans are always reported. Names, other long numbers and
secrets have none. For these, several labelers vote on every candidate span:
its form, word lists, the words before it and its variety of characters.
Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is, and so how likely each candidate is personal. A
logistic span classifier trained on these likelihoods makes the decision.

Candidates are described by small codes. Spark counts the codes, so what
training sees is bounded by their number, whatever the size of the corpus.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Base kinds in order of output, then those that the votes decide.
BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("name", "number", "secret")
Span = tuple[str, int, int]

_DIGIT = re.compile("[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats match the same text as greedy ones here, in linear time.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Common given names in English, German, French and Spanish text.
GIVEN_NAMES = (
    "Anna Antonio Carlos Carmen David Elizabeth Emma Francisco Hans James Jean John Jose Juan Klaus Laura Linda "
    "Louis Lucia Luis Maria Marie Mary Michael Michel Patricia Peter Pierre Robert Sarah Sophie Thomas William "
    "José Lucía María"
).split()
_GIVEN = frozenset(GIVEN_NAMES)
#: Capitalised words that open a sentence or address a person but are no part of the name.
_OPENINGS = (
    "A An And As At But By Call Contact Dear For From Hello Hi If In Miss Mr Mrs Ms On Or Signed So The Then To When With "
    "Aber Am Das Der Die Ein Eine Frau Herr Im Liebe Lieber Mit Und Von El En La Las Los Señor Señora Un Una Y "
    "Avec Cher Chère Et Le Les Madame Monsieur Une"
).split()


def _capitals() -> str:
    """All upper-case letters as ranges of a character class."""
    runs = groupby(enumerate(x for x in range(sys.maxunicode + 1) if chr(x).isupper() and chr(x).isalpha()), lambda x: x[1] - x[0])
    return "".join(f"{chr(run[0][1])}-{chr(run[-1][1])}" for run in (list(x) for _, x in runs))


#: A capital and further letters, with accents that stand as marks of their own, and parts joined by hyphen or apostrophe.
_NAME_WORD = rf"[{_capitals()}](?:[^\W\d_]|[\u0300-\u036f])*+(?:['’-](?:[^\W\d_]|[\u0300-\u036f])++)*+"
#: Openings of access keys of common services.
KEY_OPENINGS = ("AKIA", "AIza", "ghp_", "glpat-", "sk_live_", "xoxb-", "eyJ")
_CANDIDATES = {
    "name": re.compile(rf"(?<!\w)(?!(?:{'|'.join(_OPENINGS)})(?!\w)){_NAME_WORD}(?: {_NAME_WORD})*+"),
    "number": re.compile(r"(?<![A-Za-z0-9.])[0-9](?:[ ()./-]{0,2}[0-9]){6,}+(?![A-Za-z])"),
    "secret": re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"),
}
#: Words shortly before a span that speak for personal data, and against it.
_FOR = re.compile(r"(?i)\b(account|api|call|contact|dear|fax|iban|key|mobile|mr|mrs|ms|name|passport|password|phone|secret|signed|ssn|tel|token)\b")
_AGAINST = re.compile(r"(?i)\b(checksum|commit|figure|invoice|isbn|item|md5|order|page|sha|table|version)\b")


def luhn(digits: str) -> bool:
    """Check digit of payment cards."""
    values = [int(x) for x in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * x, 10)) for x in values[1::2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Emails, IP addresses, cards and phones, each kind leftmost and without overlap, in output order."""
    out: list[Span] = []
    free = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            out.append(("email", start, match.end()))
            free = match.end()
    if not _DIGIT.search(text):
        return out
    for match in _IP.finditer(text):
        if all(len(part := x.lstrip("0")) < 4 and int(part or 0) <= 255 for x in match[0].split(".")):
            out.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            out.append(("card", *match.span()))
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_DIGIT.findall(match[0])) <= 15:
            out.append(("phone", *match.span()))
    return out


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Further spans that might be personal, free of ``taken``, each with its votes and features.

    Votes are 1 (personal), 0 (not) or 2 (no opinion). Features are the kind,
    the length class, the share of digits in quarters and whether it is quoted.
    """
    busy = sorted((start, end) for _, start, end in taken)
    for number, kind in enumerate(LEARNED_KINDS):
        if kind == "number" and not _DIGIT.search(text):
            continue
        for match in _CANDIDATES[kind].finditer(text):
            start, end = match.span()
            if any(start < high and low < end for low, high in busy):
                continue
            span, before = match[0], text[max(0, start - 32) : start]
            digits = sum(x.isdigit() for x in span)
            letters = sum(x.isalpha() for x in span)
            quoted = before[-1:] in ("'", '"')
            form = {
                "name": 2 if " " in span else 0,
                "number": 1 if re.fullmatch(r"\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}", span) else 2,
                "secret": 1 if digits >= 4 and letters >= 4 else 0,
            }[kind]
            listed = 1 if (not _GIVEN.isdisjoint(span.split()) if kind == "name" else span.startswith(KEY_OPENINGS)) else 2
            near = 1 if _FOR.search(before) else 2
            other = 0 if _AGAINST.search(before) else 2
            variety = len(set(span.lower()))
            varied = 0 if variety < 4 else 1 if kind == "secret" and variety >= 12 else 2
            size = min(3, len(span) // 12)
            yield (kind, start, end), (form, listed, near, other, varied, number, size, min(3, 4 * digits // len(span)), int(quoted))


VOTES = 5
_SIZES = (3, 3, 3, 3, 3, len(LEARNED_KINDS), 4, 4, 2)


def _likelihoods(votes: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely each row of votes is personal, by expectation-maximisation over the labelers' reliabilities."""
    prior, hit, false = 0.5, np.full(VOTES, 0.8), np.full(VOTES, 0.2)
    for _ in range(rounds):
        def evidence(rate: np.ndarray) -> np.ndarray:
            return np.where(votes == 1, np.log(rate), np.where(votes == 0, np.log(1 - rate), 0)).sum(1)

        likely = 1 / (1 + np.exp(np.clip(evidence(false) - evidence(hit) + np.log((1 - prior) / prior), -40, 40)))
        yes, no = weight * likely, weight * (1 - likely)
        # A few imagined votes keep labelers that rarely speak near their first reliability.
        hit = ((yes[:, None] * (votes == 1)).sum(0) + 8) / ((yes[:, None] * (votes != 2)).sum(0) + 10)
        false = ((no[:, None] * (votes == 1)).sum(0) + 2) / ((no[:, None] * (votes != 2)).sum(0) + 10)
        prior = float(np.clip((yes.sum() + 5) / (weight.sum() + 10), 0.05, 0.95))
    return likely


def _name_likelihoods(votes: np.ndarray, weight: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The same for names. Most capitalised words are none, so a labeler's silence counts as well.

    First reliabilities weigh as much as the corpus; without them the votes of
    a corpus with few names would settle on any other difference between words.
    """
    prior, least, said = 0.2, weight.sum() + 1000, np.stack([votes == value for value in range(3)])
    # How often a labeler says no, yes and nothing, of names and of other words.
    first = np.array([[0.05, 0.45, 0.5], [0.3, 0.02, 0.68]])
    rates = np.repeat(first[:, :, None], VOTES, 2)
    for _ in range(rounds):
        hit, false = ((said * np.log(rate)[:, None, :]).sum((0, 2)) for rate in rates)
        likely = 1 / (1 + np.exp(np.clip(false - hit + np.log((1 - prior) / prior), -40, 40)))
        for number, share in enumerate((weight * likely, weight * (1 - likely))):
            rates[number] = ((said * share[None, :, None]).sum(1) + least * first[number][:, None]) / (share.sum() + least)
    return likely


def _features(signals: np.ndarray) -> np.ndarray:
    """One column for every value of every vote and feature, and a constant."""
    return np.hstack([*(np.eye(size)[signals[:, i]] for i, size in enumerate(_SIZES)), np.ones((len(signals), 1))])


def train_span_classifier(counts: dict[tuple[int, ...], int]) -> np.ndarray:
    """Weights of two logistic classifiers, for names and for the other kinds, from how often each signal occurs.

    Capitalised words are so many that they would outvote the other kinds in one.
    """
    names = {signal: n for signal, n in counts.items() if signal[VOTES] == 0}
    others = {signal: n for signal, n in counts.items() if signal[VOTES] != 0}
    return np.stack([_train(names, _name_likelihoods), _train(others, _likelihoods)])


def is_personal(signal: tuple[int, ...], weights: np.ndarray) -> bool:
    """The decision of the classifier for the signal's kind."""
    return bool(_features(np.array([signal]))[0] @ weights[min(1, signal[VOTES])] > 0)


def _train(counts: dict[tuple[int, ...], int], likelihoods: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    if not counts:
        return np.zeros(sum(_SIZES) + 1)
    signals, weight = np.array(sorted(counts)), np.array([counts[x] for x in sorted(counts)], float)
    likely = likelihoods(signals[:, :VOTES], weight)
    if likelihoods is _name_likelihoods:
        weight = np.log1p(weight)  # Or rare names would vanish among the many other words.
    x, weight = _features(signals), weight / weight.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        guess = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (weight * (guess - likely)) + 1e-3 * weights
        bend = (x * (weight * guess * (1 - guess))[:, None]).T @ x + 1e-3 * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def span_classifier(docs: DataFrame) -> np.ndarray:
    """Train on the candidates of all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[int, ...]] = Counter()
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py() or ""
                seen.update(signal for _, signal in candidates(text, base_spans(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(map(list, seen), pa.list_(pa.int32())), pa.array(seen.values(), pa.int64())], ["signal", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "signal array<int>, n long")
    rows = counted.groupBy("signal").agg(F.sum("n").alias("n")).collect()
    return train_span_classifier({tuple(row.signal): row.n for row in rows})


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id, base, learned``: arrays of ``(kind, start, end)`` in code points, end exclusive.

    ``base`` holds the checked formats, by kind and start; ``learned`` the spans
    that the classifier adds. Null texts count as empty.
    """
    span = "array<struct<kind:string,start:int,end:int>>"
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[int, ...], bool] = {}
        for batch in batches:
            base, learned = [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                sure, more = base_spans(text), []
                for found, signal in candidates(text, sure):
                    if signal not in known:
                        known[signal] = is_personal(signal, weights)
                    if known[signal]:
                        more.append(found)
                base.append([dict(zip(("kind", "start", "end"), x, strict=True)) for x in sure])
                learned.append([dict(zip(("kind", "start", "end"), x, strict=True)) for x in more])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(base, kind), pa.array(learned, kind)], ["doc_id", "base", "learned"]
            )

    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id long, base {span}, learned {span}")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how many spans of each checked kind it has, and where all spans are."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = find_personal_data(docs, span_classifier(docs))
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.concat("base", "learned")).alias("spans"),
    )
