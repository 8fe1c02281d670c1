"""Small invented documents with the odd cases that every text operator must take."""

import os

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, simhash string"


@pytest.fixture(scope="session")
def tokenizers_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_texts() -> list:
    """(doc_id, text): null ids and texts, repeated rows, one very long text, unusual characters."""
    prose = " ".join(f"word{i} and{i % 7} the" for i in range(60))
    return [(1, prose), (2, prose + " end"), (2, prose + " end"), (3, None), (4, ""), (None, "lost id"), (None, None),
            (5, " \t\n\v\f\r "), (6, "x" * 300_000), (7, "a b c é 🙂   <|endoftext|> z"), (8, "\n".join(["same line"] * 40)),
            (9, prose.upper()), (10, "one two"), (11, "one two")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The same with other columns, two of them named like columns that operators add."""
    rows = [(i, t, None if i == 1 else "en", None if i in (1, None) else f"s{i % 2}", None if t is None else len(t), "mine", "mine")
            for i, t in odd_texts]
    return spark.createDataFrame(rows, DOCS).repartition(3)
