"""Byte-pair encoding as a streaming transducer with bounded lookahead, and decoding as a byte-to-text machine.

A merge list fixes which two tokens can stand side by side.  So a piece of text
can be encoded from left to right: each position has exactly one token that ends
there and may follow the token before it.  A later byte can only change tokens that
begin within the longest token's length, so earlier ones are final where all
positions within that reach agree; they are emitted and forgotten.
"""

from __future__ import annotations

import codecs
import json
import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.text import default_tokenizer, with_results

#: Entries that a task keeps of pieces and of token pairs it has seen.
REMEMBERED = 150_000
NEVER = sys.maxsize
SPACE, LETTER, NUMBER, OTHER = range(4)


def byte_characters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for the 256 bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Remembered(dict):
    """A dictionary that computes missing values, and starts anew when it has grown large."""

    def __init__(self, compute) -> None:
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Transducer:
    """Encodes pieces of bytes by the vocabulary and merges of a byte-level BPE file, and decodes ids."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        as_bytes = byte_characters()
        raw = {text: bytes(map(as_bytes.__getitem__, text)) for text in content["model"]["vocab"]}
        ids = content["model"]["vocab"]
        self.ids = {raw[text]: i for text, i in ids.items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes = {i: piece for piece, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.merges, self.parts = {}, {}
        for rank, merge in enumerate(content["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[ids[left], ids[right]] = rank
            self.parts.setdefault(ids[left + right], (ids[left], ids[right], rank))
        longer: dict[bytes, set[int]] = {}
        for piece in self.ids:
            if len(piece) > 2:
                longer.setdefault(piece[-3:], set()).add(len(piece))
        #: By the last three bytes (or all, if fewer), the lengths that tokens with this ending have, longest first.
        self.lengths = Remembered(lambda last: (
            *sorted(longer.get(last, ()), reverse=True), *(k for k in (2, 1) if k <= len(last) and last[-k:] in self.ids)))
        #: The longest of all is how far a byte can reach back.
        self.lookahead = max(map(len, self.ids))
        self.apart = Remembered(lambda pair: self._apart(pair >> 20, pair & 0xFFFFF))
        self.pieces = Remembered(lambda piece: tuple(chain.from_iterable(self.stream([piece]))))

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of a token while it is merged, from its byte on, each with the rank that ends it."""
        edge, until = [], NEVER
        while True:
            edge.append((token, until))
            if token not in self.parts:
                return edge[::-1]
            until = self.parts[token][2]
            token = self.parts[token][side]

    def _apart(self, left: int, right: int) -> bool:
        """Whether two tokens can be neighbours: no merge across them comes before their own merges."""
        before, after = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = before[i], after[j]
            across = self.merges.get((a, b), NEVER)
            if across < a_ends and across <= b_ends and across != NEVER:
                return False
            if a_ends == b_ends == NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def stream(self, chunks: Iterable[bytes]) -> Iterator[list[int]]:
        """Ids of one piece that arrives in chunks, as soon as they are final.

        Holds the bytes since the last final token and about two lookaheads more.
        """
        held, tokens = b"", {0: -1}
        for chunk in chunks:
            for at in range(0, len(chunk), self.lookahead):
                held += chunk[at:at + self.lookahead]
                if len(held) > 2 * self.lookahead and (final := self._agreed(held, tokens)):
                    out = self._path(held, tokens, final)
                    yield out
                    held = held[final:]
                    tokens = {0: out[-1]} | {end - final: t for end, t in tokens.items() if end > final}
        yield self._path(held, tokens, len(held))

    def _last(self, held: bytes, tokens: dict[int, int | None], end: int) -> int | None:
        """The token that ends at ``end``, found through those before it; ``tokens`` keeps what is known.

        ``tokens[0]`` is the token before ``held``, or -1.  None: all ways to ``end`` lead across that token.
        """
        for length in self.lengths[held[end - 3 if end > 3 else 0:end]]:
            if length <= end and (token := self.ids.get(held[end - length:end])) is not None:
                before = end - length
                last = tokens[before] if before in tokens else self._last(held, tokens, before)
                if last == -1 or last is not None and self.apart[last << 20 | token]:
                    tokens[end] = token
                    return token
        tokens[end] = None
        return None

    def _agreed(self, held: bytes, tokens: dict[int, int | None]) -> int:
        """The last position that the ways to all positions within reach have in common."""
        ways = {end for end in range(len(held) + 1 - self.lookahead, len(held) + 1)
                if (tokens[end] if end in tokens else self._last(held, tokens, end)) is not None}
        while len(ways) > 1:
            end = max(ways)
            ways.remove(end)
            ways.add(end - len(self.bytes[tokens[end]]))
        return ways.pop()

    def _path(self, held: bytes, tokens: dict[int, int | None], end: int) -> list[int]:
        out = []
        while end > 0:
            out.append(tokens[end] if end in tokens else self._last(held, tokens, end))
            end -= len(self.bytes[out[-1]])
        return out[::-1]

    def decode(self, ids: Iterable[int]) -> Iterator[str]:
        """Text of the ids, some hundred tokens at a time; bytes wait until their character is complete."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids = iter(ids)
        while piece := b"".join(map(self.bytes.__getitem__, islice(ids, 512))):
            yield machine.decode(piece)
        yield machine.decode(b"", True)


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """Space, letter, number or other for every code point."""
    kinds = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)], np.uint8)
    table[[*range(9, 14), 0x85]] = SPACE
    return table


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the pieces begin that are encoded on their own.

    A piece is a run of letters, of numbers, of other characters, each with one space
    before it, or of white space; a run of white space leaves its last character to
    what follows.  The endings 's 't 'm 'd 're 've 'll are pieces where a run begins.
    """
    first = np.flatnonzero((data & 0xC0) != 0x80)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    codes = np.append(codes, np.zeros(3, np.uint32))
    kinds = np.append(character_kinds()[codes[:-3]], [SPACE] * 3)
    texts = np.zeros(len(codes), bool)
    texts[np.searchsorted(first, offsets)] = True
    starts = texts.copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    gaps = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~texts[1:])
    starts[gaps] = True
    starts[gaps[codes[gaps] == 32] + 1] = False
    quotes = np.flatnonzero(starts[:-3] & (codes[:-3] == 39))
    quotes = quotes[~texts[quotes + 1]]
    one, two = codes[quotes + 1], codes[quotes + 2]
    short = np.isin(one, [ord(c) for c in "stmd"])
    pair = one * 128 + np.where(texts[quotes + 2], 0, np.minimum(two, 127))
    long = np.isin(pair, [ord(a) * 128 + ord(b) for a, b in ("re", "ve", "ll")])
    for found, length in ((quotes[short], 2), (quotes[long], 3)):
        starts[found + 1] = False
        starts[found + length] |= kinds[found + length] == LETTER
    return first[np.flatnonzero(starts[:-3])]


@lru_cache(maxsize=1)
def transducer(path: str) -> Transducer:
    """One transducer per Python process and file."""
    return Transducer(path)


def encode_texts(machine: Transducer, data: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    """Ids of each text of a block; a special token's own text has the special token's id."""
    buffer = data.tobytes()
    specials = [(at, at + len(name.encode()), i) for name, i in machine.special.items()
                for at in _places(buffer, name.encode())]
    cuts = sorted({*offsets.tolist(), *(x for a, b, _ in specials for x in (a, b))})
    starts = piece_starts(data, np.array(cuts))
    ends = np.append(starts, len(data))[1:]
    pieces = [buffer[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    known = machine.pieces
    tokens = [known[p] for p in pieces]
    for start, end, i in specials:
        a, b = np.searchsorted(starts, (start, end)).tolist()
        tokens[a:b] = [(i,)] + [()] * (b - a - 1)
    edges = np.searchsorted(starts, offsets).tolist()
    return [list(chain.from_iterable(tokens[a:b])) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def _places(buffer: bytes, name: bytes) -> Iterator[int]:
    at = buffer.find(name)
    while at >= 0:
        yield at
        at = buffer.find(name, at + len(name))


def encode_and_decode(docs: DataFrame, path: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``ids`` (the text's tokens) and ``decoded`` (the text that they stand for) to every row.

    ``path`` is a byte-level BPE file that every worker can read.  A null text is empty.
    """

    def coded(data, offsets):
        machine = transducer(path)
        ids = encode_texts(machine, data, offsets)
        return [ids, ["".join(machine.decode(i)) for i in ids]]

    return with_results(docs, "ids array<int>, decoded string", coded, keep)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens in short: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    coded = encode_and_decode(docs, default_tokenizer("byte_bpe_50k.json"), ["doc_id"])
    digest = [F.sha2(c.cast("binary"), 256) for c in (F.array_join(F.col("ids").cast("array<string>"), ","), F.col("decoded"))]
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        digest[0].alias("ids_sha256"), digest[1].alias("decoded_sha256"))


def tokenize_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids as ``ids``, ready for training; a null text has none."""
    path = default_tokenizer("byte_bpe_50k.json")
    return with_results(docs, "ids array<int>", lambda data, offsets: [encode_texts(transducer(path), data, offsets)])
