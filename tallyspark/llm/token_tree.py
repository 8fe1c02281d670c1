"""Token counts that follow edits: a segment tree over each document.

A text is cut where a tokenizer always starts a new piece: at a single space
between two other characters.  The leaves of a document's tree are runs of
such pieces with their length and token count; each inner node holds the sum
of its two children.  After an edit only the leaves that it touches, and the
neighbour whose cut it may undo, are encoded again, and the sums above them
change.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.columns import add_columns
from tallyspark.llm.secret_scan import read_ranks, tokenizer

#: Least characters in a leaf when a tree is built.
LEAF_CHARS = 256
CUT = re.compile(r"(?<=\S) (?=\S)")
TREE = "leaf_chars array<int>, token_sums array<long>"


def leaves_of(text: str) -> list[str]:
    """``text`` in parts of at least 256 characters, each ending where a new piece surely starts."""
    out, start = [], 0
    while len(text) - start > LEAF_CHARS and (m := CUT.search(text, start + LEAF_CHARS)):
        out.append(text[start:m.start()])
        start = m.start()
    return [*out, text[start:]]


def build_tree(text: str | None, encoding: tiktoken.Encoding) -> tuple[list[int], list[int]]:
    """Leaf lengths, and the sums as a heap: node i has children 2i and 2i + 1, node 1 is the whole text."""
    parts = leaves_of(text or "")
    width = 1 << (len(parts) - 1).bit_length()
    sums = [0] * width + [len(encoding.encode_ordinary(p)) for p in parts] + [0] * (width - len(parts))
    for i in range(width - 1, 0, -1):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return [len(p) for p in parts], sums


def edit_tree(text: str, chars: list[int], sums: list[int], edits: list[tuple[int, int, str]],
              encoding: tiktoken.Encoding) -> tuple[str, list[int], list[int], int]:
    """Apply edits (start, end, new text) and return text, leaf lengths, sums and characters encoded again.

    Edits refer to the text as given and must not overlap.  The leaves that an
    edit touches become one leaf, the others of the group stay as empty
    leaves, so the tree keeps its shape.
    """
    chars, sums, encoded = list(chars), list(sums), 0
    bounds = [0, *accumulate(chars)]
    width, last = len(sums) // 2, len(chars) - 1
    groups: list[list] = []
    for edit in sorted(edits):
        start, end, _ = edit
        # One character more on each side: a cut needs its space and both neighbours of it.
        first = min(last, max(0, bisect_right(bounds, max(0, start - 2)) - 1))
        final = min(last, max(0, bisect_right(bounds, end + 1) - 1))
        if groups and first <= groups[-1][1]:
            groups[-1][1] = max(groups[-1][1], final)
            groups[-1][2].append(edit)
        else:
            groups.append([first, final, [edit]])
    out, at = [], 0
    for first, final, own in groups:
        out.append(text[at:bounds[first]])
        parts, at = [], bounds[first]
        for start, end, new in own:
            parts += [text[at:start], new]
            at = end
        parts.append(text[at:bounds[final + 1]])
        at = bounds[final + 1]
        region = "".join(parts)
        out.append(region)
        encoded += len(region)
        for leaf in range(first, final + 1):
            chars[leaf] = len(region) if leaf == first else 0
            node = width + leaf
            change = (len(encoding.encode_ordinary(region)) if leaf == first else 0) - sums[node]
            while node and change:
                sums[node] += change
                node //= 2
    return "".join([*out, text[at:]]), chars, sums, encoded


def count_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with n_tokens and the tree columns leaf_chars and token_sums.

    ``ranks_path`` names a tiktoken rank file.  A null or empty text has 0 tokens.
    """
    ranks = read_ranks(ranks_path)
    trees = add_columns(docs, ["text"], TREE,
                        lambda texts: list(zip(*[build_tree(t, tokenizer(ranks)) for t in texts])))
    return trees.withColumn("n_tokens", F.get("token_sums", F.lit(1)))


def apply_edits(counted: DataFrame, ranks_path: str, edits: str = "edits") -> DataFrame:
    """Rows of ``count_tokens`` after their edits: text, tree and n_tokens follow, n_encoded_chars is added.

    Column ``edits`` is an array of (start, end, text) in code points.  A null
    or empty array leaves the row as it is; a null text counts as empty once
    it is edited.
    """
    ranks = read_ranks(ranks_path)

    def change(texts, chars, sums, changes):
        rows = []
        for t, c, s, e in zip(texts, chars, sums, changes):
            if e:
                rows.append(edit_tree(t or "", c, s, [(x["start"], x["end"], x["text"]) for x in e], tokenizer(ranks)))
            else:
                rows.append((t, c, s, 0))
        return list(zip(*rows))

    done = add_columns(counted, ["text", "leaf_chars", "token_sums", edits], f"text string, {TREE}, n_encoded_chars long", change)
    return done.withColumn("n_tokens", F.get("token_sums", F.lit(1)))
