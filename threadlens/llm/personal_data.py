"""Personal data in texts: strict patterns, and looser candidates accepted by boosted trees.

Email and IP addresses, card and phone numbers in their usual form are found by pattern and
check digits alone. Generators propose further, overlapping spans: masked email addresses, phone
numbers without a country code, personal numbers and account numbers. Trees score each by its
format and the words before it; of those over the calibrated threshold the best ones that don't
overlap are kept.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from threadlens.llm.boosting import Model, boosted

KINDS = ("email", "ip", "card", "phone")
# Time grows with the length of a text only: no long run of characters is tried from each of its places.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"  # characters before the @
HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
GENERATORS = {
    "email": re.compile(
        r"(?i)(?<![\w.+-])[\w.+-]{1,64}\x20?(?:\(at\)|\[at\]|\x20at\x20)\x20?[\w-]{1,63}"
        r"(?:\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?[\w-]{1,63})*\x20?(?:\(dot\)|\[dot\]|\x20dot\x20)\x20?[a-z]{2,10}\b"),
    "phone": re.compile(  # 7 to 15 digits however they are grouped, or fewer in groups
        r"(?<![\w+.-])\(?(?:[0-9](?:[\x20()./-]{0,3}[0-9]){6,14}|[0-9]{2,5}\)?(?:[\x20./-]{1,2}[0-9]{2,5}){1,2})(?![\w-])"),
    "person": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "account": re.compile(r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?:\x20?[A-Z0-9]{1,3})?\b"),
}
NEAR = re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|mail|contact|write|ssn|social|iban|account|whatsapp)\b")
FAR = re.compile(r"(?i)\b(?:version|isbn|issn|order|invoice|page|pages|chapter|year|years|from|price|part|model|section|vol|no)\b|[$€£#]\s*$")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [int(d) for d in digits[::-1]]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(doubled)) % 10 == 0


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each address: a host and the characters right before its @."""
    free = 0  # where the last address ended
    for host in HOST.finditer(text):
        at = host.start()
        before = text[max(free, text.rfind("@", free, at) + 1) : at]
        if length := len(before) - len(before.rstrip(LOCAL)):
            free = host.end()
            yield at - length, free


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by the strict patterns, in that order."""
    found = [(0, *span) for span in email_spans(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def candidate_features(text: str, kind: str, start: int, end: int) -> list[float]:
    """Format and context of a proposed span."""
    span, before = text[start:end], text[max(0, start - 30) : start]
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    return [
        list(GENERATORS).index(kind), len(digits), len(span), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
        len(groups[-1]) if groups else 0, "(" in span, "." in span, "/" in span, "-" in span, " " in span, len(set(digits)),
        bool(NEAR.search(before)), bool(FAR.search(before)), luhn(digits) if digits else False, span[:2] in ("19", "20"),
    ]


def training_spans(examples: int = 3000, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of candidates in made-up sentences, half of them personal data."""
    pick = random.Random(seed)
    number = lambda n: "".join(pick.choice("0123456789") for _ in range(n))
    name = lambda: "".join(pick.choice("abcdefghilmnorstu") for _ in range(pick.randrange(3, 9)))
    personal = {
        "email": lambda: pick.choice(["{}.{}(at){}(dot)com", "{}{} [at] {} [dot] org", "{}.{} at {} dot net", "{}.{} AT {} DOT com", "{}{}(at){}(dot)co(dot)uk"]).format(name(), name(), name()),
        "phone": lambda: pick.choice([
            "({0}) {1}-{2}", "{0}-{1}-{2}", "{0}.{1}.{2}", "{0} {1} {2}", "({0}){1}-{2}", "{0}{1}{2}", "0{2} {0}{1}", "0{0} {1}{2}", "00{3} {0} {1}{2}",
        ]).format(number(3), number(3), number(4), number(2)),
        "person": lambda: f"{number(3)}-{number(2)}-{number(4)}",
        "account": lambda: f"{pick.choice(['DE', 'FR', 'ES'])}{number(2)} {number(4)} {number(4)} {number(4)} {number(4)} {number(2)}",
    }
    other = [
        lambda: f"{pick.randrange(1900, 2100)}-{pick.randrange(10, 13)}-{pick.randrange(10, 29)}", lambda: f"{number(2)}/{number(2)}/{number(4)}",
        lambda: f"{number(2)}.{number(2)}", lambda: f"{number(3)} {number(3)}", lambda: f"{pick.randrange(1900, 2100)}-{pick.randrange(1900, 2100)}",
        lambda: f"{number(3)}-{number(2)}-{number(5)}", lambda: f"{number(2)} {number(2)} {number(2)} {number(2)}", lambda: f"{number(4)}-{number(4)}",
        lambda: f"{number(3)}-{number(3)}-{number(4)}", lambda: f"meet {name()} at {name()} dot {name()}",
        lambda: number(pick.randrange(7, 16)), lambda: f"{number(5)} {number(6)}", lambda: f"0{number(2)} {number(7)}", lambda: f"00{number(2)} {number(3)} {number(7)}",
    ]
    rows, labels = [], []
    while len(rows) < examples:
        true = pick.random() < 0.5
        kind = pick.choice(list(personal))
        lead = pick.choice(["phone: ", "call ", "contact ", "account ", "tel. ", ""] if true else ["order ", "isbn ", "version ", "pages ", "from ", name() + " "])
        text = f"{name()} {name()} {lead}{personal[kind]() if true else pick.choice(other)()} {name()}"
        for k, pattern in GENERATORS.items():
            for m in pattern.finditer(text):
                rows.append(candidate_features(text, k, *m.span()))
                labels.append(float(true))
    return np.array(rows, float), np.array(labels)


class Taken:
    """Spans that lie apart, in order."""

    def __init__(self, spans: list[tuple[int, int]]):
        self.starts, self.ends = [], []
        for start, end in sorted(spans):
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def meets(self, start: int, end: int) -> bool:
        """Whether a span overlaps one of these."""
        at = bisect_right(self.ends, start)
        return at < len(self.starts) and self.starts[at] < end

    def add(self, start: int, end: int) -> None:
        """Take a span that overlaps none."""
        at = bisect_right(self.ends, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def further_spans(text: str, known: list[tuple[int, int, int]], model: Model) -> list[tuple[str, int, int]]:
    """Accepted candidates that overlap neither ``known`` spans nor better ones."""
    proposed = [(k, *m.span()) for k, p in GENERATORS.items() for m in p.finditer(text)]
    taken = Taken([span[1:] for span in known])
    proposed = [c for c in proposed if not taken.meets(*c[1:])]
    if not proposed:
        return []
    scores = model.scores(np.array([candidate_features(text, *c) for c in proposed], float))
    kept: list[tuple[str, int, int]] = []
    for i in np.argsort(-scores, kind="stable"):
        k, start, end = proposed[i]
        if scores[i] >= model.threshold and not taken.meets(start, end):
            taken.add(start, end)
            kept.append((k, start, end))
    return kept


def personal_spans(docs: DataFrame, model: Model | None = None) -> DataFrame:
    """(doc_id, base, spans) of each row of ``docs``: lists of (kind, start, end) in code points.

    ``base`` holds the spans found by pattern, by kind (email, ip, card, phone) and then start. ``spans`` adds
    the accepted candidates, with the further kinds person and account last. NULL and empty texts
    have none. ``model`` is by default fitted on made-up examples.
    """
    held = docs.sparkSession.sparkContext.broadcast(model or boosted(*training_spans()))
    order = {k: i for i, k in enumerate([*KINDS, "person", "account"])}
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans = [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                known = pattern_spans(text)
                named = [(KINDS[k], s, e) for k, s, e in known]
                every = sorted(named + further_spans(text, known, held.value), key=lambda x: (order[x[0]], *x[1:]))
                base.append([dict(zip(("kind", "start", "end"), x)) for x in named])
                spans.append([dict(zip(("kind", "start", "end"), x)) for x in every])
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "base": pa.array(base, kind), "spans": pa.array(spans, kind)})

    span = "array<struct<kind:string,start:int,end:int>>"
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {dict(docs.dtypes)['doc_id']}, base {span}, spans {span}")
