"""Find personal data: e-mail and IP addresses, payment cards and phone numbers.

Plain forms follow exact patterns and always count. Written-out and unusual forms, such as
"jane at example dot org" or a phone number without its country, are found by a semi-Markov
conditional random field that scores whole candidate spans, checksum and digit count
included, and chooses boundaries and types together. It is trained once per session on
made-up sentences and only ever adds to what the patterns find.
"""

from __future__ import annotations

import functools
import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dayloom.llm.semi_markov import MAX_TOKENS, Segment, SemiMarkovField
from dayloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: The local part of an address is looked for in steps of this many characters before an "@".
STEP = 64

#: What can be part of an entity: digits, "@", and a written-out "at" or "dot".
TRIGGER = re.compile(r"[0-9@]|[\[({](?:at|dot)[\])}]|(?<!\S)dot(?!\S)", re.I)
#: Words around a trigger that the field sees; "jane [ at ] example [ dot ] org" starts 6 before one.
AROUND = 6
WORDS = re.compile(r"\S+")
EXAMPLES = 500

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses without overlap, searched from each "@" outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > free:
                low = max(free, start - STEP)
                local = LOCAL.search(text[low:start])
                if not local:
                    break
                start = low + local.start()
                if local.start():
                    break
            if start < at:
                yield start, domain.end()
                free = domain.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """(start, kind, end) of every plain form, in order of start, then kind."""
    found = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


SPELLED = re.compile(r"\s*[\[({]\s*(at|dot)\s*[\])}]\s*|\s+(at|dot)\s+", re.I)
#: How card numbers are grouped: in fours, as 4-6-5, in single digits or not at all.
GROUPED = re.compile(
    r"[0-9]{4}(?:([ ._/-])[0-9]{4}(?:\1[0-9]{4}){2}|([ ._/-])[0-9]{6}\2[0-9]{5})|[0-9](?:([ ._/-])[0-9](?:\3[0-9]){10,17}|[0-9]{11,18})"
)
NATIONAL = re.compile(r"(?:\([0-9]{3}\)[ .-]*|[0-9]{3}[ .-]+)[0-9]{3}[ .-]+[0-9]{4}")
ABROAD = re.compile(r"(?:\+|00)[0-9][0-9 ().-]+")
CHECKS = (
    lambda s, d, n: n > 1,
    lambda s, d, n: n > 4,
    lambda s, d, n: "@" in s,
    lambda s, d, n: bool(DOMAIN.fullmatch(s.rpartition("@")[2])) and bool(LOCAL.fullmatch(s.rpartition("@")[0])),
    lambda s, d, n: bool(IP.fullmatch(s)) and all(int(p[:9]) <= 255 for p in s.split(".")),
    lambda s, d, n: bool(IP.fullmatch(s)),
    lambda s, d, n: 12 <= len(d) <= 19 and passes_luhn(d) and bool(re.fullmatch(r"[0-9 ._/-]+", s)),
    lambda s, d, n: 12 <= len(d) <= 19 and bool(GROUPED.fullmatch(s)) and passes_luhn(d),
    lambda s, d, n: 12 <= len(d) <= 19 and not passes_luhn(d),
    lambda s, d, n: bool(NATIONAL.fullmatch(s)),
    lambda s, d, n: bool(ABROAD.fullmatch(s)) and 9 <= len(d) <= 15,
    lambda s, d, n: not d,
    lambda s, d, n: 0 < len(d) < 7,
    lambda s, d, n: 7 <= len(d) <= 11,
    lambda s, d, n: len(d) > 11,
    lambda s, d, n: len(d) > 19,
    lambda s, d, n: any(c.isalpha() for c in s),
    lambda s, d, n: True,
)


def plain_form(text: str) -> str:
    """``text`` without outer punctuation, with written-out signs as signs."""
    signs = {"at": "@", "dot": "."}
    return SPELLED.sub(lambda m: signs[(m[1] or m[2]).lower()], text.strip(".,;:!?\"'<>")).replace("[.]", ".")


def span_features(tokens: list[str], i: int, j: int) -> np.ndarray:
    span = plain_form(" ".join(tokens[i:j]))
    digits = "".join(c for c in span if c in "0123456789")
    return np.array([check(span, digits, j - i) for check in CHECKS], float)


#: Words that stand for the signs of an address, or hold one.
SIGN = re.compile(r"@|(?<![a-z])(?:at|dot)(?![a-z])", re.I)
#: What joins a word of a written-out address to the one before or behind it.
JOINS_BEFORE = re.compile(r"@|[\[({\])}]|(?:at|dot)(?![a-z])", re.I)
JOINS_BEHIND = re.compile(r"(?:@|[\[({\])}]|(?<![a-z])(?:at|dot))\Z", re.I)
NOT_DIGITS = re.compile(r"[^0-9]+")
#: Words whose features are all alike: short numbers, words and lone symbols.
COMMON = np.stack([span_features([word], 0, 1) for word in ("1", "a", "-")])


def _common(word: str, digits: int, letters: bool, sign: bool) -> int:
    """The row of COMMON that has the word's features, or -1."""
    if sign or digits > 6 or (digits and (letters or word.count(".") > 2)):
        return -1
    return 0 if digits else 1 if letters else 2


def candidate_spans(tokens: list[str], low: int, high: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """The spans that end in ``tokens[low:high]`` and can be an entity, with their features.

    A span of several words is joined by the signs of an address, or has no letters and is a number
    that is grouped like a card's and passes its checksum, has the ten digits of a phone number without its country,
    or begins as an international one. Running sums tell this for all spans at once; the few
    numbers left must also be written like a card or phone number.
    """
    first = max(0, low + 1 - MAX_TOKENS)
    words = tokens[first:high]
    numbers = [NOT_DIGITS.sub("", w) for w in words]
    sizes = np.array([len(n) for n in numbers])
    letters = np.array([any(map(str.isalpha, w)) for w in words])
    signs = np.array([bool(SIGN.search(w)) for w in words])
    abroad = np.array([w.lstrip(".,;:!?\"'<>").startswith(("+", "00")) for w in words])

    behind = [bool(JOINS_BEHIND.search(w[-4:])) for w in words]
    apart = [False, *(not (a or JOINS_BEFORE.match(w)) for a, w in zip(behind, words[1:]))]

    running = lambda values: np.concatenate([[0], np.cumsum(values)])
    ends, lettered, signed, parted = running(sizes), running(letters), running(signs), running(apart)
    digit = np.frombuffer("".join(numbers).encode(), np.uint8).astype(int) - ord("0")
    doubled, even = 2 * digit - 9 * (digit > 4), np.arange(len(digit)) % 2 == 0
    # Checksums count every second digit from the last one double: one sum for each parity of it.
    sums = np.stack([running(np.where(even, digit, doubled)), running(np.where(even, doubled, digit))])

    j = np.arange(low + 1, high + 1)[:, None] - first
    i = j - np.arange(MAX_TOKENS, 0, -1)
    inside, i = i >= 0, np.maximum(i, 0)
    count, parity = ends[j] - ends[i], (ends[j] - 1) % 2
    grouped = ((j - i == 4) & (count == 16)) | ((j - i == 3) & (count == 15)) | (j - i == count)
    card = grouped & (count >= 12) & (count <= 19) & ((sums[parity, ends[j]] - sums[parity, ends[i]]) % 10 == 0)
    area = (sizes == 3) | ((sizes == 6) & (np.array([len(w) for w in words]) > 6))
    national = (count == 10) & area[i] & np.isin(sizes[j - 1], (4, 7))
    number = (lettered[j] == lettered[i]) & (card | national | (abroad[i] & (count >= 9) & (count <= 15)))
    address = (signed[j] > signed[i]) & (parted[j] == parted[i + 1])
    settled = inside & (address | (i == j - 1))
    for row, column in np.argwhere(inside & number & ~settled).tolist():
        written = plain_form(" ".join(words[i[row, column] : j[row, 0]]))
        settled[row, column] = any(form.fullmatch(written) for form in (GROUPED, NATIONAL, ABROAD))
    ending, back = np.nonzero(settled)
    spans = list(zip((i[ending, back] + first).tolist(), (ending + low + 1).tolist()))

    kinds = np.array([_common(w, *of) for w, *of in zip(words, sizes.tolist(), letters.tolist(), signs.tolist())])
    kind = np.where(back == MAX_TOKENS - 1, kinds[ending + low - first], -1)
    active = COMMON[kind]
    for k in np.flatnonzero(kind < 0).tolist():
        active[k] = span_features(tokens, *spans[k])
    return spans, active


def made_up_example(source: random.Random) -> tuple[list[str], list[Segment]]:
    """A made-up sentence with entities and look-alikes, and its entities' segments."""
    digits = lambda k: "".join(source.choices("0123456789", k=k))
    word = lambda: "".join(source.choices("abcdefghilmnoprstuvw", k=source.randint(2, 8)))

    def card() -> str:
        body = source.choice("3456") + digits(14)
        number = next(body + c for c in "0123456789" if passes_luhn(body + c))
        step = source.choice([1, 4, 4, 4])
        return source.choice(["", " ", "-", ".", "_"]).join(number[k : k + step] for k in range(0, 16, step))

    at, dot = source.choice([("@", "."), (" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), (" (at) ", " (dot) ")])
    area, middle, last = digits(3), digits(3), digits(4)
    names = lambda most: dot.join(word() for _ in range(source.randint(1, most)))
    entities = [
        (1, f"{names(2)}{at}{names(3)}{dot}{source.choice(['com', 'org', 'net', f'co{dot}uk'])}"),
        (2, source.choice([".", "[.]"]).join(str(source.randint(0, 255)) for _ in range(4))),
        (3, card()),
        (4, source.choice([f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}", f"+1 {area} {middle} {last}", f"0044 20 {last} {digits(4)}"])),
    ]
    wrong = next(n for n in iter(lambda: digits(16), None) if not passes_luhn(n))
    others = [
        digits(source.randint(1, 6)), f"20{digits(2)}-0{digits(1)[0]}-1{digits(1)}", f"{digits(1)}.{digits(1)}.{digits(2)}", wrong,
        f"{source.randint(256, 999)}.{digits(3)}.{digits(2)}.{digits(2)}", f"@{word()}", f"{word()} at {word()}", f"{word()} dot {word()}",
        f"{digits(2)}:{digits(2)}", f"${digits(3)},{digits(3)}", f"#{digits(9)}", f"id={digits(10)}", f"{digits(7)}{word()}",
        " ".join(digits(source.randint(1, 4)) for _ in range(source.randint(2, 16))),
        " ".join(f"20{digits(2)}-0{digits(1)}-1{digits(1)}" for _ in range(source.randint(2, 9))),
        " ".join(source.choice(["at", "dot", word(), word(), digits(2)]) for _ in range(source.randint(3, 16))),
    ]
    tokens, truth = [], []
    for _ in range(source.randint(1, 3)):
        tokens += [word() for _ in range(source.choice([1, 2, 3, 12]))]
        kind, text = source.choice(entities) if source.random() < 0.5 else (0, source.choice(others))
        own = (text + source.choice(["", "", ".", ","])).split()
        if kind:
            truth.append((len(tokens), len(tokens) + len(own), kind))
        tokens += own
    return [*tokens, word()], truth


@functools.cache
def train_field(seed: int = 0) -> SemiMarkovField:
    source = random.Random(seed)
    field = SemiMarkovField(len(KINDS), candidate_spans, len(CHECKS))
    field.train([made_up_example(source) for _ in range(EXAMPLES)])
    return field


def _regions(text: str) -> Iterator[list[re.Match]]:
    """Runs of words around what can be part of an entity, each as long as such words stay close."""
    done = 0
    trigger = TRIGGER.search(text)
    while trigger:
        before = text[done : trigger.start()].rsplit(maxsplit=AROUND + 1)
        start = done + len(before[0]) if len(before) > AROUND + 1 else done
        words, last = [], 0
        for word in WORDS.finditer(text, start):
            words.append(word)
            if TRIGGER.search(word[0]):
                last = len(words)
            elif last and len(words) >= last + 2 * AROUND:
                break
        trigger = TRIGGER.search(text, words[-1].end())
        words = words[: last + AROUND]
        done = words[-1].end()
        yield words


def added_spans(text: str, plain: list[Span], field: SemiMarkovField) -> list[Span]:
    """Entities that the field finds apart from the plain ones, which are in order of start."""
    starts = [start for start, _, _ in plain]
    ends = list(accumulate((end for _, _, end in plain), max))

    def apart(word: re.Match) -> bool:
        before = bisect_left(starts, word.end())
        return not before or ends[before - 1] <= word.start()

    found = []
    for words in _regions(text):
        for free, run in groupby(words, apart):
            left = list(run)
            if not free or not any(TRIGGER.search(w[0]) for w in left):
                continue
            for i, j, label in field.best([w[0] for w in left]):
                raw = text[left[i].start() : left[j - 1].end()]
                start = left[i].start() + len(raw) - len(raw.lstrip(".,;:!?\"'<>"))
                end = left[j - 1].end() - (len(raw) - len(raw.rstrip(".,;:!?\"'<>")))
                if start < end:
                    found.append((start, label - 1, end))
    return found


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row the plain spans, all spans, and how many plain ones of each kind there are.

    A span is kind:start:end in code points, end exclusive; spans are joined by commas. A null
    or empty text has none. Repeated rows each get their own result.
    """
    field = train_field()
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                if not TRIGGER.search(text):
                    rows.append((0, 0, 0, 0, "", ""))
                    continue
                plain = pattern_spans(text)
                counts = np.bincount([kind for _, kind, _ in plain], minlength=len(KINDS))
                every = sorted(plain + added_spans(text, plain, field))
                rows.append((*map(int, counts), _joined(plain), _joined(every)))
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*rows))], names=names)

    schema = f"doc_id long, {', '.join(f'n_{kind} long' for kind in KINDS)}, base string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with a digest of the plain spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    counts = [f"n_{kind}" for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")
