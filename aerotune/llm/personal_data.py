"""Finding e-mail addresses, IP addresses, card numbers and phone numbers in texts.

Plain patterns find what is written in the usual way. People also write
"name (at) host.com", a phone number without its plus sign or a card number with
dots. A character tagger (:mod:`aerotune.llm.tagger`) learns from labelled spans
what such data looks like between other words, and adds what the patterns miss.

Its training passages come from the corpus: short ones, drawn by a hash, with the
patterns' own spans labelled and invented ones in many notations written in. For
tagging, whole texts are cut into overlapping windows. Each character takes its
tag from the window that shows most of its surroundings on both sides, and runs of
equal tags become spans over the whole text, wherever windows met. A span counts
only if it passes the check of its kind, such as a card number's check digit.
"""

from __future__ import annotations

import re
from hashlib import sha256
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotune.llm.tagger import Tagger, decode, train
from aerotune.llm.words import group_texts, prepare_batches, tidy

KINDS = ["email", "ip", "card", "phone"]
WINDOW = 96
MARGIN = 16  # characters at each end of a window whose tags another window decides
TRAIN_PASSAGES = 2_000
TRAIN_WINDOWS = 5_000

_LOCAL = ascii_letters + digits + "._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_AT = r"(?:@|[\[({<]\s*at\s*[\])}>])"
_MARK = re.compile(r"[0-9]|" + _AT)  # every span of these kinds holds one of these
_WRITTEN_EMAIL = re.compile(rf"[\w.%+-]+\s?{_AT}\s?[\w-]+(?:\s?(?:\.|[\[({{<]\s*dot\s*[\])}}>])\s?[\w-]+)+")


def _luhn(number: str) -> bool:
    values = [int(c) for c in reversed(number)]
    return sum(values[::2] + [2 * v - 9 * (v > 4) for v in values[1::2]]) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in digits)


def _emails(text: str) -> list[tuple[int, int]]:
    found, free = [], 0
    for host in _HOST.finditer(text):
        at = host.start()
        free = max(free, text.rfind("@", free, at) + 1)  # no local part reaches over another @
        start = free + len(text[free:at].rstrip(_LOCAL))
        if start < at:
            found.append((start, host.end()))
            free = host.end()
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all data in its usual notation, by kind and start.

    Spans of one kind do not overlap, the leftmost is taken first, and a match that
    fails its kind's check is dropped.
    """
    found = [(0, *span) for span in _emails(text)] if "@" in text else []
    found += [(1, *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m.group().split("."))]
    for m in _CARD.finditer(text):
        number = _digits(m.group()) if m.end() - m.start() < 40 else ""
        if 16 <= len(number) <= 19 and _luhn(number):
            found.append((2, *m.span()))
    return found + [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]


def _plausible(kind: int, text: str) -> bool:
    """Whether a tagged span can be what its tag says, in any notation."""
    number = _digits(text)
    if kind == 0:
        return _WRITTEN_EMAIL.fullmatch(text) is not None
    if any(c.isalpha() for c in text) or not number.isascii():
        return False
    if kind == 1:
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(len(p) <= 3 and int(p) <= 255 for p in parts) and "." in text
    if kind == 2:
        return 13 <= len(number) <= 19 and _luhn(number)
    groups = re.findall("[0-9]+", text)
    return 9 <= len(number) <= 15 and len(groups) > 1 and len(text) < 2 * len(number)


# ---------------------------------------------------------------------------
# Labelled passages


def _number(rng: np.random.Generator, size: int) -> str:
    return "".join(map(str, rng.integers(0, 10, size)))


def _invented(kind: int, rng: np.random.Generator) -> str:
    """Invented data of a kind in one of many notations; kind 4 is what only looks similar."""
    n, pick = (lambda size: _number(rng, size)), (lambda *options: options[rng.integers(len(options))])

    def word(low: int, high: int) -> str:
        return "".join(rng.choice(list(ascii_letters[:26]), rng.integers(low, high)))
    if kind == 0:
        user = word(2, 9) + pick("", ".", "_", "-", "+") + pick("", word(1, 8), n(2))
        at = pick("@", "@", " @ ", "(at)", " (at) ", "[at]", " [at] ", "{at}")
        dot = pick(".", ".", ".", " . ", "[dot]", " (dot) ")
        return user + at + word(3, 10) + pick("", n(1), dot + word(3, 8)) + dot + pick("com", "org", "net", word(2, 4))
    if kind == 1:
        dot = pick(".", " . ", "[.]", "(.)", ". ")
        return dot.join(str(i) for i in rng.integers(0, 256, 4))
    if kind == 2:
        number, gap = n(int(rng.choice([13, 14, 15, 16, 16, 16, 16, 19]))), pick("", " ", "-", ".", "/", "  ", "_")
        return gap.join(number[i:i + 4] for i in range(0, len(number), 4))
    if kind == 3:
        gap = pick(" ", "-", ".", "/", " - ")
        head = pick("+" + n(1) + " ", "00" + n(2) + gap, "0", "", "+" + n(2) + gap)
        area = pick(f"({n(3)}) ", n(3) + gap, n(2) + gap)
        return head + area + pick(n(3) + gap + n(4), n(4) + gap + n(4), gap.join([n(2), n(2), n(3)]))
    year = str(rng.integers(1900, 2100))
    return pick(n(rng.integers(1, 9)), year, f"{year}-{year}", f"{n(2)}.{n(2)}.{year}", f"{year}-{n(2)}-{n(2)} {n(2)}:{n(2)}",
                f"{n(1)}.{n(1)}.{n(1)}", f"{n(2)},{n(3)},{n(3)}", f"{n(3)}.{n(2)}", sha256(word(3, 5).encode()).hexdigest()[:40],
                f"{n(2)}:{n(2)}:{n(2)}", f"{n(1)} {n(2)} {n(1)} {n(2)}", f"@{word(3, 8)}", f"978-{n(1)}-{n(2)}-{n(6)}-{n(1)}",
                f"v{n(1)}.{n(2)}.{n(1)}.{n(4)}", f"{n(2)}.{n(4)}, {n(2)}.{n(4)}", f"{n(1)}/{n(2)} + {n(2)} = {n(2)}")


def labelled_windows(passages: list[str], count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Character classes and tags (0: none, else kind + 1) of windows with known spans."""
    rng = np.random.default_rng(seed)
    windows, tags = np.zeros((count, WINDOW), np.int64), np.zeros((count, WINDOW), np.int64)
    for i in range(count):
        passage = passages[i % len(passages)] if passages else ""
        marks = np.zeros(len(passage), np.int64)
        for kind, start, end in pattern_spans(passage):
            marks[start:end] = kind + 1
        at = 0
        for _ in range(rng.integers(1, 3)):
            kind = int(rng.integers(0, 6))
            written = _invented(min(kind, 4), rng)
            gaps = [p for p, c in enumerate(passage) if c == " " and not marks[p]]
            at = gaps[rng.integers(len(gaps))] if gaps and rng.random() < 0.8 else 0
            left = ["", " ", " ", ": ", " (", "\n"][rng.integers(at > 0, 6)]
            right = ["", "", "", ".", ",", ")", ";"][rng.integers(7)]
            passage = passage[:at] + left + written + right + passage[at:]
            tag = np.full(len(written), kind + 1 if kind < 4 else 0)
            marks = np.concatenate([marks[:at], np.zeros(len(left), int), tag, np.zeros(len(right), int), marks[at:]])
        # Most windows show the data written in; some begin before the text, as a text's first window does.
        start = int(rng.integers(0, max(1, len(passage) - WINDOW)) if rng.random() < 0.2 else
                    at - rng.integers(0, WINDOW // 2))
        gap = min(max(-start, 0), MARGIN)
        cut = slice(max(start, 0), max(start, 0) + WINDOW - gap)
        windows[i, gap:gap + len(passage[cut])] = character_classes(passage[cut])
        tags[i, gap:gap + len(passage[cut])] = marks[cut]
    return windows, tags


def character_classes(text: str) -> np.ndarray:
    """ASCII codes; 128 for other characters, but other spaces and dashes count as the plain ones."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    classes = np.minimum(points, 128).astype(np.uint8)
    classes[(points == 0xA0) | ((points >= 0x2000) & (points <= 0x200B)) | (points == 0x202F)] = 32
    classes[(points >= 0x2010) & (points <= 0x2015)] = 45
    return classes


def fit(documents: DataFrame, passages: int = TRAIN_PASSAGES, windows: int = TRAIN_WINDOWS) -> Tagger:
    """A tagger trained on labelled spans within at most ``passages`` passages of 200 characters."""
    draw = F.xxhash64("text")
    at = F.pmod(draw, F.greatest(F.length("text") - 199, F.lit(1))) + 1
    passage = F.substr("text", at.cast("int"), F.lit(200))
    # One passage per slot of the hash: as many rows reach the driver, however many tasks there are.
    found = (documents.filter(F.length("text") > 0)
             .groupBy(F.pmod(draw, F.lit(passages)).alias("_slot"))
             .agg(F.min(F.struct(F.xxhash64(draw).alias("_draw"), passage.alias("passage"))).alias("_first"))
             .orderBy("_slot").select("_first.passage").collect())
    return train(*labelled_windows([r["passage"] for r in found], windows), len(KINDS) + 1)


# ---------------------------------------------------------------------------
# Tagging whole texts


def _tags(model: Tagger, texts: list[str], every: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Tags of all characters, and where each text begins; texts are followed by a gap.

    Data of these kinds holds a digit or an at sign. Windows are read where one is in
    the window or the next on either side, which leaves no span out; ``every`` reads all.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + WINDOW) - sizes  # a gap of one window before each text
    classes = np.zeros(int(starts[-1] + sizes[-1]) + 2 * WINDOW, np.uint8)
    marks = np.zeros(len(classes) + 1, np.int32)
    for text, start in zip(texts, starts.tolist()):
        classes[start:start + len(text)] = character_classes(text)
        if "at" in text:
            marks[[start + m.start() + 1 for m in _MARK.finditer(text)]] = 1
    marks[1:] |= ((classes >= 48) & (classes <= 57)) | (classes == 64)
    seen = np.cumsum(marks)
    tags = np.zeros(len(classes), np.int8)
    inner = WINDOW - 2 * MARGIN
    first = np.concatenate([np.arange(s - MARGIN, s + n, inner) for s, n in zip(starts.tolist(), sizes.tolist())])
    near = seen[np.minimum(first + WINDOW + inner, len(classes))] > seen[np.maximum(first - inner, 0)]
    first = first if every else first[near]
    for at in range(0, len(first), 2048):
        places = first[at:at + 2048, None] + np.arange(WINDOW)
        tags[places[:, MARGIN:-MARGIN]] = decode(model, classes[places])[:, MARGIN:-MARGIN]
    for start, size in zip(starts.tolist(), sizes.tolist()):
        tags[start + size:start + size + WINDOW] = 0
    return tags, starts


def _whole_words(text: str, start: int, end: int) -> tuple[int, int]:
    """The span with the rest of words that it cuts, but without punctuation around it.

    A span that cuts a word of more than a window's length becomes empty.
    """
    first, last = max(start - WINDOW, 0), min(end + WINDOW, len(text))
    while first < start < end and text[start - 1].isalnum() and text[start].isalnum():
        start -= 1
    while start < end < last and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    if (start and text[start - 1:start + 1].isalnum()) or (end < len(text) and text[end - 1:end + 1].isalnum()):
        return start, start
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    return start, end


def _tagged_spans(model: Tagger, texts: list[str], every: bool = False) -> list[list[tuple[int, int, int]]]:
    """Plausible spans of each text by the tagger alone."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not texts:
        return found
    tags, starts = _tags(model, texts, every)
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if not tags[start]:
            continue
        owner = int(np.searchsorted(starts, start, side="right")) - 1
        text, kind = texts[owner], int(tags[start]) - 1
        start, end = max(start - int(starts[owner]), 0), end - int(starts[owner])
        start, end = _whole_words(text, start, end)
        if start < end and _plausible(kind, text[start:end]):
            found[owner].append((kind, start, end))
    return found


def find_spans(model: Tagger, texts: list[str]) -> tuple[list, list]:
    """Per text, the patterns' spans and all spans: theirs and what the tagger adds beside them."""
    base = [pattern_spans(t) for t in texts]
    every = []
    for known, more in zip(base, _tagged_spans(model, texts)):
        added = [s for s in more if all(s[2] <= k[1] or k[2] <= s[1] for k in known)] if known else more
        every.append(sorted({*known, *added}))
    return base, every


def _spell(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans, the first counts."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{KINDS[kind]}]"]
            at = end
    return "".join([*parts, text[at:]])


def personal_data(documents: DataFrame, model: Tagger, masked: bool = False) -> DataFrame:
    """``doc_id`` and the personal data of every whole text, in code points with the end exclusive.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the patterns' spans and
    ``base_sha256`` digests them; ``spans`` lists all spans as ``kind:start:end``. With
    ``masked``, a column ``masked`` holds the text with all of them replaced. Null
    texts count as empty; null ids and repeated rows are kept.
    """
    prepare_batches(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    counts = [f"n_{k}" for k in KINDS]

    def run(batches):
        for batch in batches:
            for part, texts in group_texts(batch):
                base, every = find_spans(shared.value, texts)
                numbers = np.array([np.bincount([s[0] for s in spans], minlength=len(KINDS)) if spans
                                    else np.zeros(len(KINDS), np.int64) for spans in base], np.int64)
                columns = [part.column(0), *map(pa.array, numbers.T.copy()),
                           pa.array([sha256(_spell(s).encode()).hexdigest() for s in base]),
                           pa.array([_spell(s) for s in every])]
                if masked:
                    columns.append(pa.array([mask(t, s) for t, s in zip(texts, every)]))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", *counts, "base_sha256", "spans", *["masked"] * masked]
    narrow = documents.select("doc_id", "text")
    schema = (f"doc_id {narrow.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in counts)
              + "".join(f", {c} string" for c in names[len(counts) + 1:]))
    return narrow.mapInArrow(tidy(run), schema)
