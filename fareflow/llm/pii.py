"""Personal data in texts: e-mail and IP addresses, card and phone numbers, disguised ones included.

Plain identifiers are found in the text as it stands.  Disguised ones are found in
a normalised copy: a transducer rewrites look-alike characters, spelled digits and
"at" / "dot" in words, and remembers which source characters each piece came from,
so that a span found in the copy maps back to the text.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.text import each_text, with_results

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# A match starts at the first digit of a run; the look-behind keeps long runs from being tried digit by digit.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("авеіјкмнорԛѕтухԁһӏοαενκρτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧАВЕІЈКМНОРЅТУХ",
                      "abeijkmhopqstyxdhloaevkptuxABEZHIKMNOPTYXABEIJKMHOPSTYX", strict=True))
SPELLED = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_DIGITS = "|".join(SPELLED)
#: Words after which "dot" is prose ("at the dot com"), not an address.
_ARTICLES = "a|an|the|this|that|these|those|any|each|every|some|my|our|your|his|her|its|their"
# White space before a bracket counts from its start; the look-behind keeps long blanks from being tried at each place.
_OPEN, _CLOSE = r"(?:(?<!\s)\s+)?[\[({<]\s*", r"\s*[\])}>]\s*"
#: What the transducer rewrites: look-alikes, spelled digits (with the space before another digit), "at" and "dot".
REWRITTEN = re.compile(
    rf"(?P<other>[^\x00-\x7f])"
    rf"|(?<![a-z0-9])(?P<digit>{_DIGITS})(?:[ -](?=(?:{_DIGITS})(?![a-z]))|(?![a-z]))"
    rf"|(?<![a-z0-9])(?P<plus>plus) (?=[0-9]|(?:{_DIGITS})(?![a-z]))"
    rf"|{_OPEN}(?:(?P<at>at)|(?P<dot>dot)){_CLOSE}"
    rf"|(?<=[a-z0-9]) (?:(?P<at2>at)(?= (?!(?:{_ARTICLES}) )[a-z0-9-]+ dot [a-z])|(?P<dot2>dot)(?= [a-z0-9])) ", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Spans of e-mail addresses, found from each @ outwards."""
    found, free = [], 0
    while (at := text.find("@", free)) >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
    return found


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """Plain identifiers as (kind, start, end), by kind as in ``KINDS``, then by start; ends are exclusive."""
    found = [(0, *span) for span in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        found += [(1, *m.span()) for m in IP.finditer(text)
                  if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return found


@lru_cache(maxsize=1 << 16)
def plain_character(character: str) -> str:
    """The ASCII character that ``character`` stands for, nothing for an invisible one, else itself."""
    if character in LOOKALIKES:
        return LOOKALIKES[character]
    if unicodedata.category(character) == "Cf":
        return ""
    if unicodedata.category(character) == "Pd":
        return "-"
    if unicodedata.category(character) == "Nd":
        return str(unicodedata.decimal(character))
    folded = unicodedata.normalize("NFKC", character)
    return folded if len(folded) == 1 and folded.isascii() else character


def normalised(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The text with disguises rewritten, and its pieces as (start in the copy, start and end in the text).

    A piece as long in the copy as in the text is character by character the same.
    """
    parts, pieces, length, done = [], [], 0, 0

    def emit(piece: str, start: int, end: int) -> None:
        nonlocal length
        if piece:
            parts.append(piece)
            pieces.append((length, start, end))
            length += len(piece)

    for m in REWRITTEN.finditer(text):
        kind = m.lastgroup
        if kind == "other":
            piece = plain_character(m[0])
            if piece == m[0]:
                continue
        else:
            piece = {"digit": SPELLED.get((m["digit"] or "").lower()), "plus": "+"}.get(kind, "@" if "at" in kind else ".")
        emit(text[done:m.start()], done, m.start())
        emit(piece, *m.span())
        done = m.end()
    emit(text[done:], done, len(text))
    return "".join(parts), pieces


def disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only the normalised text shows, as spans of ``text``.

    One may contain or overlap an identifier of ``plain``, by kind and start; one within a
    plain identifier of its kind is left out.
    """
    copy, pieces = normalised(text)
    if copy == text:
        return []
    starts = [p[0] for p in pieces]

    def source(position: int) -> tuple[int, int]:
        at, start, end = pieces[k := bisect_right(starts, position) - 1]
        same = (starts[k + 1] if k + 1 < len(pieces) else len(copy)) - at == end - start
        return (start + position - at, start + position - at + 1) if same else (start, end)

    found = []
    for kind, a, b in identifiers(copy):
        start, end = source(a)[0], source(b - 1)[1]
        before = bisect_right(plain, (kind, start, len(text))) - 1
        within = before >= 0 and plain[before][0] == kind and end <= plain[before][2]
        if text[start:end] != copy[a:b] and not within:
            found.append((kind, start, end))
    return found


def spans_text(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in spans)


def find_pii(docs: DataFrame) -> DataFrame:
    """``doc_id``, the spans of plain identifiers, and all spans, as ``kind:start:end`` joined by commas.

    Positions count code points.  A null text has no spans.
    """

    def found(data, offsets):
        plain, every = [], []
        for text in each_text(data, offsets):
            own = identifiers(text)
            plain.append(spans_text(own))
            every.append(spans_text(sorted(own + disguised(text, own))))
        return [plain, every]

    return with_results(docs, "plain string, spans string", found, ["doc_id"])


def redacted(text: str) -> str:
    """``text`` with each identifier replaced by its kind in brackets; overlapping ones become one."""
    own = identifiers(text)
    parts, done = [], 0
    for kind, start, end in sorted(own + disguised(text, own), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{KINDS[kind].upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data per document: counts and a digest of the plain identifiers, all spans, and how many were disguised."""
    found = find_pii(spark.read.parquet(f"{data_dir}/documents.parquet"))
    counts = [F.regexp_count("plain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    spans = [F.regexp_count(column, F.lit("[a-z]+:")).cast("long") for column in ("spans", "plain")]
    return found.select("doc_id", *counts, F.sha2(F.col("plain").cast("binary"), 256).alias("base_sha256"),
                        "spans", (spans[0] - spans[1]).alias("n_disguised"))


def redact_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data replaced by its kind; a null text becomes empty."""

    def rewritten(data, offsets):
        return [[redacted(text) for text in each_text(data, offsets)]]

    return with_results(docs, "text string", rewritten).select(*docs.columns)
