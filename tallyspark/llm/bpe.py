"""Byte-pair encoding by backtracking over longest matches, and decoding by offsets.

An encoding by merges is the only way to split a string into tokens in which
every two neighbours are compatible: encoding the two together gives the same
two tokens again.  So the encoder takes the longest token at each position,
checks it against its left neighbour, and steps back where no token fits.  A
position that failed once never needs another try, which keeps the time
linear in the length of the string.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame

from tallyspark.llm.columns import add_columns

#: How byte-level vocabularies cut a text before merging.
PIECES = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: A piece always starts at a single space between two other characters, so texts can be cut there first.
CUTS = re.compile(r"(?<=\S) (?=\S)")
LAST = float("inf")
#: Distinct words that a worker remembers, and twice as many pieces; beyond it that memory starts anew.
REMEMBERED = 300_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the
    code points from 256 on, in order.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    free = iter(range(256, 512))
    return [chr(b if b in shown else next(free)) for b in range(256)]


class BytePairCodec:
    """Encodes and decodes with the vocabulary of a byte-level ``tokenizer.json``."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        self.letters = byte_letters()
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.parts[vocabulary[left + right]] = (*pair, rank)
        self.matcher = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if len(token) == 1 or i in self.parts:
                self.matcher.add_word(token, (len(token), i))
        self.matcher.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.special_pattern = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.compatible: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}
        self._offsets(vocabulary)

    def _offsets(self, vocabulary: dict[str, int]) -> None:
        """Token i is the bytes from offset[i] to offset[i + 1] of one buffer."""
        byte_of = {c: b for b, c in enumerate(self.letters)}
        tokens = [b""] * (max([*vocabulary.values(), *self.special.values()]) + 1)
        for token, i in vocabulary.items():
            tokens[i] = bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
        for token, i in self.special.items():
            tokens[i] = token.encode()
        self.offset = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)
        self.buffer = np.frombuffer(b"".join(tokens), np.uint8)

    def fits(self, a: int, b: int) -> bool:
        """Whether merging the bytes of ``a`` and ``b`` together gives ``a, b`` again.

        It doesn't if some merge joins the end of ``a`` with the start of
        ``b`` while both still stand alone.  Of merges with equal rank the
        leftmost goes first.
        """
        answer = self.compatible.get((a, b))
        if answer is None:
            answer, x, x_until = True, a, LAST
            while answer:
                y, y_until = b, LAST
                while True:
                    rank = self.rank.get((x, y))
                    if rank is not None and rank < x_until and rank <= y_until:
                        answer = False
                        break
                    if y not in self.parts:
                        break
                    y, _, y_until = self.parts[y]
                if x not in self.parts:
                    break
                _, x, x_until = self.parts[x]
            self.compatible[a, b] = answer
        return answer

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece of text, which is never merged with its neighbours."""
        letters = "".join([self.letters[b] for b in piece.encode()])
        n = len(letters)
        starting: list[list[tuple[int, int]]] = [[] for _ in range(n)]
        for end, match in self.matcher.iter(letters):
            starting[end + 1 - match[0]].append(match)  # shorter ones first
        out: list[tuple[int, int]] = []
        failed, at = bytearray(n + 1), 0
        while at < n:
            while starting[at]:
                size, token = starting[at].pop()
                if not failed[at + size] and (not out or self.fits(out[-1][1], token)):
                    out.append((size, token))
                    at += size
                    break
            else:
                failed[at] = 1
                at -= out.pop()[0]
        return [token for _, token in out]

    def _packed(self, word: str) -> bytes:
        """Packed ids of the text between two cuts, remembered unless it is long."""
        ids = b""
        for piece in PIECES.findall(word):
            if (part := self.pieces.get(piece)) is None:
                part = np.array(self.encode_piece(piece), "<u4").tobytes()
                if len(piece) <= 64:
                    self.pieces[piece] = part
            ids += part
        if len(word) <= 64:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = ids
            if len(self.pieces) >= 2 * REMEMBERED:
                self.pieces.clear()
                self.compatible.clear()
        return ids

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; null counts as empty."""
        if not text:
            return b""
        out, at = [], 0
        for m in [*self.special_pattern.finditer(text), None]:
            first, *rest = CUTS.split(text[at:m.start() if m else None])
            out.append(self._packed(first))
            out += [self.words.get(w) or self._packed(w) for w in map(" ".__add__, rest)]
            if m:
                out.append(self.special[m[0]].to_bytes(4, "little"))
                at = m.end()
        return b"".join(out)

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids; bytes that aren't UTF-8 become replacement characters."""
        tokens = np.frombuffer(ids or b"", "<u4").astype(np.int64)
        starts = self.offset[tokens]
        sizes = self.offset[tokens + 1] - starts
        before = np.cumsum(sizes) - sizes
        return self.buffer[np.repeat(starts - before, sizes) + np.arange(sizes.sum())].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(tokenizer_json: str) -> BytePairCodec:
    """One codec for each vocabulary in a worker process."""
    return BytePairCodec(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """Content of a ``tokenizer.json`` of a few MB; it travels to the executors with the task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``: binary, each id a little-endian unsigned 32-bit integer.

    Strings of special tokens in a text become those tokens.  A null or empty
    text has no tokens.
    """
    spec = read_tokenizer(tokenizer_path)
    return add_columns(docs, [text], "token_ids binary", lambda texts: ([*map(codec(spec).encode, texts)],))


def decode_tokens(encoded: DataFrame, tokenizer_path: str, name: str = "decoded") -> DataFrame:
    """``encoded`` with column ``name``: the text of its ``token_ids``, special tokens included."""
    spec = read_tokenizer(tokenizer_path)
    return add_columns(encoded, ["token_ids"], f"{name} string", lambda ids: ([*map(codec(spec).decode, ids)],))


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``token_ids`` and, decoded from them, ``decoded``, in one pass."""
    spec = read_tokenizer(tokenizer_path)

    def both(texts):
        ids = [*map(codec(spec).encode, texts)]
        return ids, [*map(codec(spec).decode, ids)]

    return add_columns(docs, ["text"], "token_ids binary, decoded string", both)
