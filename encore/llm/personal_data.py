"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Fixed rules find the well-formed cases. A character tagger (bidirectional LSTM
with a conditional random field) adds spans written in ways the rules don't
cover, such as ``name (at) host dot com`` and phone numbers without a country
code. It is trained on a sample of the corpus in which the rules label spans,
and on the same texts with these spans rewritten in such ways. It reads
overlapping windows around digits, ``@`` and a spelled-out "at" before a host;
each character takes its tag from the window in which it lies deepest, so spans
don't depend on where windows begin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.arrow_text import in_small_batches, text_slices
from encore.llm.sequence_tagger import CharacterTagger

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
# Documents and windows that the tagger is trained on, at most.
MAX_TRAINING_DOCUMENTS, MAX_TRAINING_WINDOWS = 4000, 4000
# Windows tagged together in a task.
WINDOWS_TOGETHER = 512

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# "@" and "." in words, and a host after such an "at".
_AT, _DOT = r"(?:\s?[(\[{]\s?at\s?[)\]}]\s?|\s+at\s+)", r"(?:\s?[(\[{]\s?dot\s?[)\]}]\s?|\s+dot\s+)"
_TRIGGER = re.compile(rf"[0-9@]|{_AT}[a-z0-9-]+(?:(?:\.|{_DOT})[a-z0-9-]+)+", re.I)
_NAME, _HOST = rf"[a-z0-9._%+-]+(?:{_DOT}[a-z0-9_%+-]+)*", rf"[a-z0-9-]+(?:(?:\.|{_DOT})[a-z0-9-]+)+"
_SPELLED_EMAIL = re.compile(rf"{_NAME}(?:@|{_AT}){_HOST}", re.I)
_NATIONAL_PHONE = re.compile(r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|0[0-9]{2,4}[ /-])[0-9]{2,8}(?:[ -][0-9]{2,8}){0,3}(?![\w-])")
_SPELLED_SIGN = re.compile(r"\b(?:at|dot)\b", re.I)
_DATE = re.compile(r"(?<![0-9])(?:[0-9]{4}([-/.])[0-9]{2}\1[0-9]{2}|[0-9]{2}([-/.])[0-9]{2}\2[0-9]{4})(?![0-9])")
# How the training texts write "@" and "." of addresses, and what stands around and after an area code.
_EMAIL_STYLES = ((" (at) ", " dot "), (" at ", " dot "), (" [at] ", " [dot] "), ("(at)", "."), ("(at)", "(dot)"),
                 (" AT ", " DOT "), (" [at] ", "."))
_PHONE_STYLES = (("(", ") ", "-"), ("", "-", "-"), ("", " ", " "), ("", "/", ""), ("", " ", ""), ("", "", ""))
_LETTERS_OF_SPAN = re.compile(r"[^\W_]")

Span = tuple[str, int, int]


def _passes_luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1] in "._%+-" or (text[start - 1].isascii() and text[start - 1].isalnum())):
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield start, end
        else:
            end = at + 1
        at = text.find("@", end)


def rule_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Spans the rules accept, and those of the right form that fail a check.

    Per kind leftmost and non-overlapping, in order of kind and start.
    """
    found, failed = [("email", *x) for x in _emails(text)], []
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for match in pattern.finditer(text):
            written = match.group()
            digits = re.sub("[^0-9]", "", written)
            good = {"ip": lambda: all(len(x.lstrip("0")) <= 3 and int(x[-4:]) <= 255 for x in written.split(".")),
                    "card": lambda: 16 <= len(digits) <= 19 and _passes_luhn(digits),
                    "phone": lambda: 8 <= len(digits) <= 15}[kind]()
            (found if good else failed).append((kind, *match.span()))
    return found, failed


def _is_spelled_email(written: str) -> bool:
    """Whether this is an address with "at" in words; a bare "at" needs a "dot" in words too."""
    return bool(_SPELLED_EMAIL.fullmatch(written)) and bool(re.search(r"[(\[{]\s?at\b|\sdot\s|dot\s?[)\]}]", written, re.I))


def _training_spans(text: str) -> list[Span]:
    """What the rules accept, and what is clearly an address or a phone number in another form."""
    found = rule_spans(text)[0]
    others = [("email", *x.span()) for x in _SPELLED_EMAIL.finditer(text) if _is_spelled_email(x.group())]
    others += [("phone", *x.span()) for x in _NATIONAL_PHONE.finditer(text) if 8 <= sum(map(str.isdigit, x.group())) <= 15]
    return found + [x for x in others if not any(x[1] < b and a < x[2] for _, a, b in found)]


def _rewritten(text: str) -> tuple[str, list[Span]]:
    """``text`` with its addresses and phone numbers in forms the rules don't cover, and all spans in it."""
    out, made, end, size = [], [], 0, 0
    for kind, start, stop in sorted(_training_spans(text), key=lambda x: x[1]):
        if start < end:
            continue
        written = text[start:stop]
        style = crc32(written.encode("utf-8", "replace")) + start
        if kind == "email":
            at, dot = _EMAIL_STYLES[style % len(_EMAIL_STYLES)]
            name, _, host = written.partition("@")
            written = name + at + host.replace(".", dot) if host else written
        elif kind == "phone" and len(groups := re.findall("[0-9]+", written)) > 2 and written[0] == "+":
            before, after, between = _PHONE_STYLES[style % len(_PHONE_STYLES)]
            area = groups[1] if groups[1][0] == "0" or style % 2 else f"0{groups[1]}"
            national = before + area + after + between.join(groups[2:])
            written = national if sum(map(str.isdigit, national)) >= 8 else written
        out += [text[end:start], written]
        size += start - end
        made.append((kind, size, size + len(written)))
        size, end = size + len(written), stop
    return "".join([*out, text[end:]]), made


def _codes(text: str) -> np.ndarray:
    """Small integers for characters: one per ASCII sign, digits and letters by class.

    The words "at" and "dot" have codes of their own.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(points < 128, points, 127).astype(np.int64)
    codes[(codes >= 48) & (codes <= 57)] = 48
    codes[(codes >= 65) & (codes <= 90)] = 65
    codes[(codes >= 97) & (codes <= 122)] = 97
    for match in _SPELLED_SIGN.finditer(text):
        codes[match.start():match.end()] = match.end() - match.start() - 1
    return codes


def _window_starts(text: str) -> list[int]:
    """Starts of windows such that each trigger lies at least a quarter inside one."""
    starts: list[int] = []
    for match in _TRIGGER.finditer(text):
        for place in (*range(match.start(), match.end() - 1, STRIDE), match.end() - 1):
            block = max(0, place - STRIDE // 2) // STRIDE
            for start in ((block - 1) * STRIDE, block * STRIDE):
                if start >= 0 and (not starts or start > starts[-1]):
                    starts.append(start)
    return starts


def _window(codes: np.ndarray, start: int) -> np.ndarray:
    own = codes[start:start + WINDOW]
    return np.concatenate((own, np.zeros(WINDOW - len(own), np.int64)))


def _tags(spans: list[Span], length: int) -> np.ndarray:
    """Tag 0 outside spans; per kind one for the first and one for later characters."""
    tags = np.zeros(length, np.int64)
    for kind, start, end in reversed(spans):
        tags[start:end] = 2 + 2 * KINDS.index(kind)
        tags[start] -= 1
    return tags


def _spans_of_tags(tags: np.ndarray, begin: int) -> Iterator[Span]:
    start = None
    for at, tag in enumerate([*tags.tolist(), 0]):
        if start is not None and tag != tags[start] + 1:
            yield KINDS[(tags[start] - 1) // 2], begin + start, begin + at
            start = None
        if tag % 2:
            start = at


def train_personal_data_tagger(docs: DataFrame, text_col: str = "text", seed: int = 1) -> CharacterTagger | None:
    """Train the tagger on the spans in a sample of ``docs``, as written and rewritten.

    The sample holds about ``MAX_TRAINING_DOCUMENTS`` documents chosen by a
    hash of their text. Returns None if it has no span at all.
    """
    share = MAX_TRAINING_DOCUMENTS / max(1, docs.count())
    sample = docs.select(text_col)
    if share < 1:
        sample = sample.where(F.pmod(F.xxhash64(text_col, F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(0).to_pylist():
                text = text or ""
                for version, spans in ((text, _training_spans(text)), _rewritten(text)):
                    starts = _window_starts(version)
                    codes, tags = _codes(version), _tags(spans, len(version))
                    rows += [(_window(codes, x).astype(np.uint8).tobytes(), _window(tags, x).astype(np.uint8).tobytes())
                             for x in starts]
            yield pa.record_batch({"codes": pa.array([x for x, _ in rows], pa.binary()),
                                   "tags": pa.array([x for _, x in rows], pa.binary())})

    windows = sample.mapInArrow(label, "codes binary, tags binary")
    found = windows.distinct().orderBy(F.xxhash64("codes"), "codes", "tags").limit(MAX_TRAINING_WINDOWS).toArrow()
    codes, tags = (np.frombuffer(b"".join(found[k].to_pylist()), np.uint8).reshape(-1, WINDOW).astype(np.int64)
                   for k in ("codes", "tags"))
    if not tags.any():
        return None
    return CharacterTagger(128, 1 + 2 * len(KINDS), seed=seed).fit(codes, tags, steps=400)


def _tagged_spans(tagger: CharacterTagger, texts: list[str]) -> list[list[Span]]:
    """Spans the tagger finds in each text."""
    places = [(k, start) for k, text in enumerate(texts) for start in _window_starts(text)]
    if not places:
        return [[] for _ in texts]
    codes = {k: _codes(texts[k]) for k, _ in places}
    found: list[list[Span]] = [[] for _ in texts]
    tags: dict[int, np.ndarray] = {k: np.zeros(len(x), np.int64) for k, x in codes.items()}
    depth = {k: np.zeros(len(x), np.int64) for k, x in codes.items()}
    inside = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))
    for first in range(0, len(places), WINDOWS_TOGETHER):
        some = places[first:first + WINDOWS_TOGETHER]
        for (k, start), own in zip(some, tagger.decode(np.stack([_window(codes[k], start) for k, start in some]))):
            here = slice(start, start + WINDOW)
            deepness = inside.copy()
            if start == 0:
                deepness[:STRIDE] = WINDOW
            better = deepness[:len(depth[k][here])] > depth[k][here]
            tags[k][here][better] = own[:len(better)][better]
            depth[k][here][better] = deepness[:len(better)][better]
    for k, own in tags.items():
        found[k] = list(_spans_of_tags(own, 0))
    return found


def _whole(text: str, span: Span) -> Span:
    """A tagged span with the bounds of the spelled-out address or the digits that it cuts."""
    kind, start, end = span
    if kind == "email":
        for match in _SPELLED_EMAIL.finditer(text, max(0, start - WINDOW), end + WINDOW):
            if match.start() < end and start < match.end() and _is_spelled_email(match.group()):
                return kind, *match.span()
    elif kind == "phone":
        while start and text[start - 1].isdigit():
            start -= 1
        while text[end:end + 1].isdigit():
            end += 1
    return kind, start, end


def _credible(text: str, span: Span) -> bool:
    """Whether a tagged span is whole: not cut from a word, with enough signs for its kind."""
    kind, start, end = span
    if _LETTERS_OF_SPAN.match(text[start - 1:start] or " ") or _LETTERS_OF_SPAN.match(text[end:end + 1] or " "):
        return False
    written = text[start:end]
    digits = sum(x.isdigit() for x in written)
    return {"email": "@" in written[1:-1] or _is_spelled_email(written), "ip": digits >= 4 and written.count(".") == 3,
            "card": 16 <= digits <= 19,
            # A bare number could count anything.
            "phone": 8 <= digits <= 15 and not _DATE.search(written) and (written[0] in "+(0" or not written.isdigit()),
            }[kind]


def find_personal_data(docs: DataFrame, tagger: CharacterTagger | None, text_col: str = "text") -> DataFrame:
    """Append ``rule_spans`` and ``spans`` (kind, start, stop) for every text.

    Positions count code points. ``rule_spans`` holds what the rules accept;
    ``spans`` also what the tagger adds where no rule matched or refused. Both
    are ordered by kind and start. NULL and empty texts have none. All other
    columns pass through; existing columns of these names are replaced.
    """
    docs = in_small_batches(docs).drop("rule_spans", "spans")
    place = docs.columns.index(text_col)
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    span_list = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def order(spans: list[Span]) -> list[dict]:
        return [{"kind": k, "start": a, "stop": b} for k, a, b in sorted(spans, key=lambda x: (KINDS.index(x[0]), x[1]))]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(place)):
                rows = batch.slice(first, len(offsets) - 1)
                trigger = np.concatenate(([0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))))
                spelled = pc.match_substring_regex(rows.column(place), r"\bat\b", ignore_case=True).fill_null(False)
                asked = np.flatnonzero((trigger[offsets[1:]] > trigger[offsets[:-1]])
                                       | spelled.to_numpy(zero_copy_only=False))
                texts = [x.as_py() for x in rows.column(place).take(pa.array(asked))]
                ruled = [rule_spans(text) for text in texts]
                tagged = _tagged_spans(shared.value, texts) if shared.value else [[] for _ in texts]
                base, spans = [[] for _ in range(len(rows))], [[] for _ in range(len(rows))]
                for k, text, (good, bad), more in zip(asked, texts, ruled, tagged):
                    new = [x for x in dict.fromkeys(_whole(text, x) for x in more) if _credible(text, x)
                           and not any(x[1] < b and a < x[2] for _, a, b in good)
                           and not any(x[1] < b and a < x[2] for kind, a, b in bad if kind == x[0])]
                    base[k], spans[k] = order(good), order(good + new)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(base, span_list),
                                                  pa.array(spans, span_list)],
                                                 names=[*rows.schema.names, "rule_spans", "spans"])

    none = F.array().cast("array<struct<kind:string,start:bigint,stop:bigint>>")
    return docs.mapInArrow(find, docs.select("*", none.alias("rule_spans"), none.alias("spans")).schema)


def redact_personal_data(text: str | None, spans: list) -> str | None:
    """``text`` with each span replaced by its kind in angle brackets."""
    if not spans:
        return text
    out, end = [], 0
    for kind, start, stop in sorted(spans, key=lambda x: (x[1], -x[2])):
        if stop > end:
            out += [text[end:max(start, end)], f"<{kind}>" if start >= end else ""]
            end = stop
    return "".join([*out, text[end:]])
