"""Personal data in texts: patterns, and a sequence model for what they miss.

E-mail and IP addresses, card and phone numbers of the usual form are found by
pattern.  A conditional random field over word shapes, trained on a small table
of labelled lines, adds spans written another way, such as phone numbers without
a country code.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import table
from panelwise.llm.sequence_labels import BREAK, Field, fit, words

KINDS = ["email", "ip", "card", "phone"]
#: Marks that may stand around a span without being part of it.
AROUND = ".,;:!?\"'#$%&*<>|"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A number that doesn't match from its first digit doesn't match from a later one.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Lines made up for training; [kind|text] marks what is personal.
LABELLED = """
Call me at [phone|+1 (415) 555-0134] after noon.
Call [phone|(415) 555-0134] or write.
Our office: [phone|(212) 555-0199], second floor
Phone [phone|212-555-0186] for details
tel. [phone|415.555.0127] please
Mobile [phone|0151 555 01234] and fax [phone|030 555 0123]
Reach us under [phone|030/5550142] all day
the number is [phone|+44 20 7946 0958] today
Rufen Sie [phone|+49 30 5550123] an.
llame al [phone|(91) 555 0145] por favor
Write to [email|ana.lopez@example.org] soon.
mail: [email|k.meyer@mail.example.com], thanks
contact [email|ben(at)example.org] for a copy
contact [email|ben.hill[at]example.net] for a copy
or [email|info(at)mail.example.com] and wait
[email|j_smith42@example.co.uk] wrote this
From host [ip|192.0.2.17] yesterday
server [ip|198.51.100.23] was down
address [ip|203.0.113.9:8080] answers
login from [ip|192.0.2.200], twice
Paid with [card|4111 1111 1111 1111] in May
card [card|4111111111111111] expired
card [card|5500-0000-0000-0004] expired
charge [card|5500.0000.0000.0004] now
The meeting is at 10:30 on 12.05.2021.
It cost 1,299.00 or about 1300 dollars.
In 1998 some 250 people lived there.
Version 2.0.1 replaces version 1.9.
Licensed under the License, Version 2.0.
See pages 120-135 and table 4.
Order 20210512 was sent on 2021-05-12.
ISBN 978-3-16-148410-0 is out of print.
token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" here
key: 5e884898da28047151d0e56f8dc62927 there
The score was 3-2 after 90 minutes.
Room 4.12 is on floor 4.
Take 2 x 500 mg (after meals).
Add 1/2 cup and 3/4 spoon.
Section 12.3.4 (see below) applies.
about 3.5% of 12,000 (or 420) cases
WARNING!! DO NOT OPEN!! EVER!!
one | two | three | four
word### word%%% word$$$ word*** word&&&
He said (quietly) that it was over.
Die Straße ist 12 km lang, sagte er.
Él vivió aquí entre 1901 y 1950.
Elle a acheté 3 livres (neufs).
Visit https://example.org/page?id=1234567 now
@anna thanks for the 100% effort
A-1, B-2 and C-3 are taken (so far).
Temperatures of -12 to 35 were measured.
Serial number 123-45-678901234567 is void
The serial 8005550199123456789012 is void
""".strip().split("\n")
MARKED = re.compile(r"\[(email|ip|card|phone)\|((?:[^\[\]]|\[[a-z]+\])*)\]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d // 10 + d % 10 for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str):
    """Spans of addresses: what leads up to an @ that a domain follows."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        last = found.end() if found else at + 1
        if found:
            yield start, last
        at = text.find("@", last)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then by start.  Per kind, matches are taken
    from the left without overlap, and those that fail its check are dropped."""
    found = [("email", *s) for s in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if 13 <= len(m[0]) and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def train(lines: list[str] = LABELLED) -> Field:
    """A field from lines in which [kind|text] marks personal data."""
    rows = []
    for line in lines:
        text, spans, last = "", [], 0
        for m in MARKED.finditer(line):
            text += line[last:m.start()]
            spans.append((KINDS.index(m[1]) + 1, len(text), len(text) + len(m[2])))
            text, last = text + m[2], m.end()
        text += line[last:]
        starts, ends, features = words(text)
        tags = np.zeros(len(starts), np.int64)
        for kind, a, b in spans:
            tags[(starts < b) & (ends > a)] = kind
        rows.append((features, tags))
    return fit(rows, ["outside", *KINDS])


def _plausible(kind: str, text: str) -> bool:
    """What a found span must hold to be reported."""
    n = len(d := _digits(text))
    if kind == "email":
        return bool(re.search(r"[A-Za-z0-9](@|\(at\)|\[at\])[A-Za-z0-9-]+\.[A-Za-z]", text))
    if kind == "ip":
        return bool(IP.search(text)) and all(int(p[-9:]) <= 255 for p in IP.search(text)[0].split("."))
    if kind == "card":
        return 13 <= n <= 19 and luhn(d)
    return 7 <= n <= 15 and bool(re.search(r"[0-9)][ ()./-]+[0-9]", text)) and not re.search(r"[A-Za-z:$%#]", text)


def model_spans(texts: list[str], field: Field, taken: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
    """Per text, the spans the field finds that overlap none of its ``taken``
    ones.  All texts are searched together."""
    found = [[] for _ in texts]
    joined = f"\n{BREAK}\n".join(texts)
    first = np.cumsum([0, *(len(t) + 3 for t in texts)])
    starts, ends, features = words(joined)
    tags = field.decode(features)
    edges = np.flatnonzero(np.diff(np.r_[0, tags, 0]))
    for i, j in zip(edges, edges[1:]):
        if tags[i]:
            start, end = int(starts[i]), int(ends[j - 1])
            span = joined[start:end]
            start += len(span) - len(span.lstrip(AROUND))
            end -= len(span) - len(span.rstrip(AROUND))
            kind, at = KINDS[tags[i] - 1], int(np.searchsorted(first, start, "right")) - 1
            start, end = start - int(first[at]), end - int(first[at])
            if _plausible(kind, texts[at][start:end]) and all(e <= start or s >= end for _, s, e in taken[at]):
                found[at].append((kind, start, end))
    return found


def _together(texts: list[str], most: int = 1 << 20):
    """Runs of texts of about ``most`` characters."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > most or i == len(texts) - 1:
            yield texts[first:i + 1]
            first, size = i + 1, 0


def find_personal_data(docs: DataFrame, field: Field | None = None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """The id and ``spans`` of personal data in each whole text.

    A span has a ``kind``, its ``start`` and ``end`` in code points (end
    exclusive) and ``pattern``: whether a pattern found it, or else the model.
    Spans are sorted by kind, in the order of KINDS, then start.  Null and empty
    texts have none; repeated rows are returned as often as given.
    """
    sent = docs.sparkSession.sparkContext.broadcast(field or train())
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())])

    def search(batches):
        for batch in batches:
            rows = []
            for texts in _together([t.as_py() or "" for t in batch.column(1)]):
                known = [pattern_spans(t) for t in texts]
                for had, new in zip(known, model_spans(texts, sent.value, known)):
                    spans = [(*s, True) for s in had] + [(*s, False) for s in new]
                    spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
                    rows.append([dict(zip(("kind", "start", "end", "pattern"), s)) for s in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(span))], ["_id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        search, f"_id {kind}, spans array<struct<kind: string, start: long, end: long, pattern: boolean>>"
    ).withColumnRenamed("_id", id_col)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the spans found by
    pattern, and all spans as kind:start:end."""
    found = find_personal_data(table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["pattern"])
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["pattern"] & (s["kind"] == kind))).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
