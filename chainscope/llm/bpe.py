"""Byte-pair encoding and decoding of whole texts with the vocabulary of a public tokenizer.

A word is merged over one contiguous array: the boundaries of its parts, and beside each
boundary the rank of the pair that meets there. The lowest rank is looked up again and again,
its boundary is deleted, and only the two neighbouring ranks are computed anew. Words are short,
so scanning the array beats any queue. Each worker remembers the tokens of the words it has met.

Reads `tokenizer.json` files with a byte-level BPE model whose words end in a suffix, and whose
texts are put in NFC, have white space collapsed and are lower-cased before they are split.
"""

from __future__ import annotations

import hashlib
import json
import pickle
import struct
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import repeat

import numpy as np
import regex
from pyspark.sql import DataFrame

from chainscope.llm.texts import kept, limit_batches, map_texts

#: Words, and words with punctuation, whose tokens a worker remembers at a time.
REMEMBERED = 600_000
#: Longest word, in bytes, that is merged by scanning its ranks.
SHORT = 128
NO_MERGE = 1 << 30


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: the byte's own
    Latin-1 letter where that is printable, else the next free code point from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """`merges` gives the rank of a pair of neighbouring tokens, `merged` the token that the pair
    of each rank becomes; `digest` tells vocabularies apart."""

    ids: dict[str, int]
    merges: dict[tuple[int, int], int]
    merged: list[int]
    added: dict[str, int]
    pattern: str
    suffix: str
    digest: str


def parse_vocabulary(content: str) -> Vocabulary:
    """The vocabulary in the content of a `tokenizer.json` file; other kinds raise ValueError."""
    data = json.loads(content)
    steps = [n["type"] for n in (data.get("normalizer") or {}).get("normalizers", [])]
    split = (data.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
    if data["model"]["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"] or data.get("post_processor") \
            or [s.get("type") for s in split] != ["Split", "ByteLevel"] or data.get("decoder"):
        raise ValueError("not a lower-casing byte-level BPE tokenizer with word ends")
    ids, suffix = data["model"]["vocab"], data["model"]["end_of_word_suffix"] or ""
    if any(letter not in ids or letter + suffix not in ids for letter in _byte_letters()):
        raise ValueError("the vocabulary lacks a token for some byte")
    pairs = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
    return Vocabulary(ids, {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}, [ids[a + b] for a, b in pairs],
                      {t["content"]: t["id"] for t in data["added_tokens"]}, split[0]["pattern"]["Regex"], suffix,
                      hashlib.sha256(content.encode("utf-8")).hexdigest())


def load_vocabulary(path: str) -> Vocabulary:
    """Read a `tokenizer.json` file on the machine that starts the job; tasks get a copy."""
    with open(path, encoding="utf-8") as file:
        return parse_vocabulary(file.read())


def merge_word(parts: list[int], vocabulary: Vocabulary) -> list[int]:
    """The tokens left when no pair of neighbours can merge; of equal ranks the leftmost first."""
    rank_of, merged = vocabulary.merges.get, vocabulary.merged
    ranks = list(map(rank_of, zip(parts, parts[1:]), repeat(NO_MERGE)))
    ranks.append(NO_MERGE)
    while (lowest := min(ranks)) != NO_MERGE:
        i = ranks.index(lowest)
        parts[i] = token = merged[lowest]
        del parts[i + 1], ranks[i]
        if i:
            ranks[i - 1] = rank_of((parts[i - 1], token), NO_MERGE)
        if i + 1 < len(parts):
            ranks[i] = rank_of((token, parts[i + 1]), NO_MERGE)
    return parts


def merge_long_word(parts: list[int], vocabulary: Vocabulary) -> list[int]:
    """As `merge_word`, for words so long that scanning all ranks for each merge would never end:
    the ranks wait in a heap, and parts are linked to their neighbours."""
    end = len(parts)
    following, before = list(range(1, end + 1)), list(range(-1, end - 1))
    waiting: list[tuple[int, int, int, int]] = []

    def offer(i: int, j: int) -> None:
        if i >= 0 and j < end and (rank := vocabulary.merges.get((parts[i], parts[j]))) is not None:
            heappush(waiting, (rank, i, parts[i], parts[j]))

    for i in range(end - 1):
        offer(i, i + 1)
    while waiting:
        rank, i, left, right = heappop(waiting)
        j = following[i]
        # The pair may have been merged away since it was offered.
        if parts[i] != left or j >= end or parts[j] != right:
            continue
        parts[i], parts[j] = vocabulary.merged[rank], -1
        following[i] = following[j]
        if following[i] < end:
            before[following[i]] = i
        offer(before[i], i)
        offer(i, following[i])
    return [part for part in parts if part >= 0]


class KnownTokens(dict):
    """The tokens of words and of words with punctuation, found at first use; forgets all once it
    is full. `split` gives the words of a string, `merge` the tokens of a word."""

    def __init__(self, split: Callable[[str], list[str]], merge: Callable[[str], bytes]):
        super().__init__()
        self.split, self.merge = split, merge

    def __missing__(self, chunk: str) -> bytes:
        words = self.split(chunk)
        if len(words) == 1 and words[0] == chunk:
            return self.word(chunk)
        return self.keep(chunk, b"".join(map(self.word, words)))

    def word(self, word: str) -> bytes:
        known = self.get(word)
        return self.keep(word, self.merge(word)) if known is None else known

    def keep(self, key: str, value: bytes) -> bytes:
        if len(key) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Encodes texts to token ids as 32-bit little-endian integers.

    Texts are cut at spaces first, as no word holds one; what stands between spaces (a word with
    its punctuation) repeats as often as words do, and is split into words once.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.bytes = [vocabulary.ids[letter] for letter in _byte_letters()]
        self.last_bytes = [vocabulary.ids[letter + vocabulary.suffix] for letter in _byte_letters()]
        self.stored = [struct.pack("<I", i) for i in range(max(vocabulary.ids.values()) + 1)]
        self.known = KnownTokens(regex.compile(vocabulary.pattern).findall, self._merge)

    def _merge(self, word: str) -> bytes:
        raw = word.encode("utf-8")
        parts = list(map(self.bytes.__getitem__, raw))
        parts[-1] = self.last_bytes[raw[-1]]
        merged = (merge_word if len(parts) <= SHORT else merge_long_word)(parts, self.vocabulary)
        return b"".join(map(self.stored.__getitem__, merged))

    def _plain(self, text: str) -> bytes:
        # Lower case letter by letter: a final sigma is not told apart.
        text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower()
        return b"".join(map(self.known.__getitem__, text.replace("\n", " ").split(" ")))

    def encode(self, text: str) -> bytes:
        """The token ids of a text. Strings of the vocabulary's added tokens get their ids."""
        added = self.vocabulary.added
        if not any(token in text for token in added):
            return self._plain(text)
        pieces = regex.split("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")", text)
        return b"".join(struct.pack("<I", added[p]) if i % 2 else self._plain(p) for i, p in enumerate(pieces))


def latest_encoder(digest: str, pickled: bytes) -> Encoder:
    """This process's encoder for a vocabulary: a task goes on with the words that earlier tasks of
    the same worker have merged. Only the first one unpacks the vocabulary."""
    return kept(digest, lambda: Encoder(pickle.loads(pickled)))


class Decoder:
    """Decodes token ids as their vocabulary strings with a space between them, which is what a
    tokenizer without a decoder of its own gives. `words` gives readable text instead."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = {i: t for t, i in (vocabulary.ids | vocabulary.added).items()}
        self.suffix = vocabulary.suffix
        self.byte_of = {letter: b for b, letter in enumerate(_byte_letters())}

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def words(self, ids: bytes) -> str:
        """The normalised words of the text, a space after each."""
        joined = "".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        raw = b" ".join(bytes(self.byte_of[c] for c in word) for word in joined.split(self.suffix))
        return raw.decode("utf-8", "replace")


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """`docs` without `text` and with `token_ids` (binary: 32-bit little-endian integers) and
    `n_tokens`. A NULL text counts as empty and has no tokens; columns of `docs` named like an
    output are replaced. Limits the session's Arrow batches, see `limit_batches`."""
    limit_batches(docs.sparkSession)
    digest, pickled = vocabulary.digest, pickle.dumps(vocabulary)

    def make() -> Callable:
        encoder = latest_encoder(digest, pickled)

        def encoded(value: str | None) -> tuple[bytes, int]:
            ids = encoder.encode(value or "")
            return ids, len(ids) // 4
        return encoded

    clashing = [c for c in ("token_ids", "n_tokens") if c in docs.columns]
    return map_texts(docs.drop(*clashing), text, "token_ids binary, n_tokens bigint", make, keeps=digest)


def decode_tokens(tokens: DataFrame, vocabulary: Vocabulary, token_ids: str = "token_ids") -> DataFrame:
    """`tokens` with `decoded`, the text that the token ids stand for; NULL ids count as none."""
    def make() -> Callable:
        decoder = Decoder(vocabulary)
        return lambda ids: (ids, decoder.decode(ids or b""))

    return map_texts(tokens.drop("decoded"), token_ids, f"`{token_ids}` binary, decoded string", make, keeps=vocabulary.digest)
