"""Encodes texts word by word: what an encoder gives for a word is computed once and remembered.

Vocabularies whose tokens never hold a space behind another visible character can be applied
to the words between such places one by one, with the same result as for the whole text.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from fareflow.llm.bpe import byte_characters
from fareflow.llm.text import byte_values, range_hashes

#: Words that a task remembers, and values for each of them on average.
REMEMBERED = 1_500_000
VALUES = 32
#: Words with more bytes go to the library that takes any length.
LONG = 1000
#: How the vocabulary's texts are split before tokens are merged.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CASED = byte_values(lower=False)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of each range of ``lengths`` numbers from ``starts`` on, one range after the other."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words start: at a text's start, and at a space behind a visible character.

    Three-byte characters that begin like wide spaces count as spaces, which only makes words longer.
    """
    blank = (data == 32) | (data >= 9) & (data <= 13)
    padded = np.concatenate([np.zeros(2, np.uint8), data])
    first, second = padded[:-2], padded[1:-1]
    blank |= (second == 0xC2) & np.isin(data, (0x85, 0xA0)) | np.isin(first, (0xE1, 0xE2, 0xE3)) & np.isin(second, (0x9A, 0x80, 0x81))
    new = np.zeros(len(data) + 1, bool)
    new[offsets] = True
    new[1:-1] |= (data[1:] == 32) & ~blank[:-1]
    return np.flatnonzero(new[:-1])


class Words:
    """Results of ``encode`` for distinct words, remembered as flat arrays.

    ``encode`` takes a list of words as bytes and returns one or more fields, each as the
    values of all words end to end and the number of values of each word.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[tuple[np.ndarray, np.ndarray]]], remembered: int | None = None) -> None:
        self.encode, self.remembered = encode, remembered or REMEMBERED
        self.forget()

    def forget(self) -> None:
        self.hashes, self.entries, self.fields = np.zeros(0, np.uint64), np.zeros(0, np.int64), []

    def look_up(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The entry of each word of a block; entries hold until the next call."""
        ends = np.append(starts, len(data))[1:]
        hashes, first, which = np.unique(range_hashes(CASED[data], starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes) > self.remembered or any(len(values) > VALUES * self.remembered for values, _, _ in self.fields):
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, 0)[at] != hashes
        new[at == len(self.hashes)] = True
        if new.any():
            buffer, fresh = data.tobytes(), first[new]
            found = self.encode([buffer[a:b] for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist(), strict=True)])
            old = self.fields or [(values[:0], counts[:0], counts[:0]) for values, counts in found]
            self.fields = [(np.concatenate([v, values]), np.concatenate([c, counts]),
                            np.concatenate([s, len(v) + np.cumsum(counts) - counts]))
                           for (v, c, s), (values, counts) in zip(old, found, strict=True)]
            entries = len(self.hashes) + np.arange(len(fresh))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.entries = np.insert(self.entries, at[new], entries)
            at = np.searchsorted(self.hashes, hashes)
        return self.entries[at][which]

    def values(self, field: int, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of the entries end to end, and where each entry's begin (and the end)."""
        values, counts, starts = self.fields[field] if self.fields else (np.zeros(0, np.uint32), *[np.zeros(0, np.int64)] * 2)
        counts = counts[entries]
        return values[spread(starts[entries], counts)], np.concatenate([[0], np.cumsum(counts)])


class ByteLevel:
    """A byte-level BPE file whose ids rise in the order of its merges.  ``special`` texts are tokens, or plain text."""

    def __init__(self, path: str, special: bool = True) -> None:
        self.whole = Tokenizer.from_file(path)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.whole.encode_special_tokens = True
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        as_bytes = byte_characters()
        names = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.ranks = {bytes(map(as_bytes.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in names}
        self.special = {t.encode(): [i] for t, i in names.items()} if special else {}
        self.sizes = np.zeros(max(self.ranks.values()) + 1, np.int64)
        self.sizes[[*self.ranks.values()]] = [*map(len, self.ranks)]
        self.short = tiktoken.Encoding("words", pat_str=PIECES, mergeable_ranks=self.ranks, special_tokens={})

    def encode(self, words: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of all words end to end, and their number for each word."""
        texts, ids = [w.decode() for w in words], [np.zeros(0, np.uint32)] * len(words)
        # Behind a visible character a word that starts with a space is split off anyway, so most go in one call.
        joined = [i for i, t in enumerate(texts) if t[0] == " " and not t[-1].isspace() and len(t) <= LONG]
        together = np.array(self.short.encode_ordinary("".join(texts[i] for i in joined)), np.uint32)
        ends = np.cumsum([0, *(len(words[i]) for i in joined)])
        cuts = np.searchsorted(np.cumsum(self.sizes[together]), ends[1:]) + 1
        counts = np.zeros(len(words), np.int64)
        counts[joined] = np.diff(cuts, prepend=0)
        alone = sorted({*range(len(words))}.difference(joined))
        for i in alone:
            ids[i] = np.array(self.special.get(words[i]) or (
                self.short.encode_ordinary(texts[i]) if len(texts[i]) <= LONG
                else self.whole.encode(texts[i], add_special_tokens=False).ids), np.uint32)
            counts[i] = len(ids[i])
        flat, starts = np.empty(counts.sum(), np.uint32), np.cumsum(counts) - counts
        flat[spread(starts[joined], counts[joined])] = together
        for i in alone:
            flat[starts[i]:starts[i] + counts[i]] = ids[i]
        return [(flat, counts)]

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words start, with special tokens as words of their own."""
        starts, buffer, edges = word_starts(data, offsets), data.tobytes(), []
        for name in self.special:
            at = buffer.find(name)
            while at >= 0:
                inside = np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(name) - 1, "right")
                edges += [at, at + len(name)] if inside else []
                at = buffer.find(name, at + (len(name) if inside else 1))
        if not edges:
            return starts
        within = np.searchsorted(edges, starts, "right") % 2 == 1  # spaces inside a special token
        return np.unique(np.concatenate([starts[~within], [e for e in edges if e < len(data)]])).astype(np.int64)
