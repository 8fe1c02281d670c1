"""Find credentials in text: known forms, and strings that a tokenizer finds random.

A vocabulary learned from text packs ordinary words into few tokens.  Random
strings break into many, so few characters per token mark a likely key.
Digests, UUIDs, numbers, alphabets and sequences of few letters (as of DNA) are
random-looking but known, and are left out of that test.  Names have to pass it.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import add_columns, quoted

#: Split pattern that belongs to the byte-level rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
KNOWN = re.compile(
    r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"  # digests
    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})"  # UUIDs
    r"|[0-9+/_=-]+"  # numbers, dates, rules
    r"|(?i:abcdefghijklmnopqrstuvwxyz)+")
#: A string of 20 or more characters with no more different ones than this is no key.
FEW_CHARS = 5
CHARS_PER_TOKEN = 2.2


def looks_random(string: str, encoding: tiktoken.Encoding, chars_per_token: float = CHARS_PER_TOKEN) -> bool:
    """Whether a candidate breaks into many tokens.

    Capitals alone, as in names of constants, are judged as small letters,
    since the vocabulary has few words in capitals.
    """
    if KNOWN.fullmatch(string) or len(set(string)) <= FEW_CHARS:
        return False
    plain = string.lower() if string.isupper() and not any(map(str.isdigit, string)) else string
    return len(plain) < chars_per_token * len(encoding.encode_ordinary(plain))


@lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """A tiktoken encoding from the content of a rank file, built once per worker process."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


def read_ranks(path: str) -> bytes:
    """Content of a tiktoken rank file, under 1 MB; it travels to the executors with the task."""
    with open(path, "rb") as f:
        return f.read()


def find_secrets(text: str | None, encoding: tiktoken.Encoding,
                 chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, by start and then kind; null counts as empty.

    Known forms are found leftmost and without overlap within their kind, and
    always stay.  A random string is added where no known form overlaps it.
    """
    if not text:
        return []
    found = [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    found += [(*m.span(), 2) for m in HEX.finditer(text)]
    for m in CANDIDATE.finditer(text):
        s, e = m.span()
        if not any(a < e and s < b for a, b, _ in found) and looks_random(m[0], encoding, chars_per_token):
            found.append((s, e, 3))
    return [(s, e, KINDS[k]) for s, e, k in sorted(found, key=lambda x: (x[0], x[2], x[1]))]


def scan_secrets(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: array of (start, end, kind) for each whole text.

    ``ranks_path`` names a tiktoken rank file.  A null text has no secrets.
    """
    ranks = read_ranks(ranks_path)

    def scan(texts):
        encoding = tokenizer(ranks)
        return ([[dict(zip(("start", "end", "kind"), x)) for x in find_secrets(t, encoding)] for t in texts],)

    return add_columns(docs, [text], "secrets array<struct<start: int, end: int, kind: string>>", scan)


def spans_text(kinds: tuple[str, ...] = KINDS):
    """Column: the secrets of these kinds as comma-joined kind:start:end."""
    wanted = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redactions(secrets: str, mark: str):
    """Column: edits (start, end, text) that put one ``mark`` for each run of overlapping secrets."""
    grow = lambda runs, s: F.when(
        (F.size(runs) > 0) & (s["start"] < F.element_at(runs, -1)["end"]),
        F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), F.array(F.struct(
            F.element_at(runs, -1)["start"].alias("start"), F.greatest(F.element_at(runs, -1)["end"], s["end"]).alias("end")))),
    ).otherwise(F.concat(runs, F.array(F.struct(s["start"].alias("start"), s["end"].alias("end")))))
    runs = F.aggregate(secrets, F.array().cast("array<struct<start:int,end:int>>"), grow)
    return F.transform(runs, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"), F.lit(mark).alias("text")))


def redact(text: str | None, encoding: tiktoken.Encoding, mark: str) -> str | None:
    """``text`` with each run of overlapping secrets replaced by one ``mark``."""
    out, at = [], 0
    for start, end, _ in find_secrets(text, encoding):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact_secrets(docs: DataFrame, ranks_path: str, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced and ``n_chars``, if there, counted anew.

    Every row stays.  A null text stays null and keeps its ``n_chars``.
    """
    ranks = read_ranks(ranks_path)
    done = add_columns(docs, ["text"], "text string", lambda texts: ([redact(t, tokenizer(ranks), mark) for t in texts],))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))
    return done.select(*[quoted(c) for c in docs.columns])
