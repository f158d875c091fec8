"""Small made-up corpora with odd rows, and the stored one."""

import random

import pytest

from orderlake.session import read_table

WORDS = "the of and to in is river stone light water green field house night tree song".split()


def odd_texts() -> list[str | None]:
    """Made up for the tests: nulls, blanks, ties, repeats, odd white space and very long texts."""
    draw = random.Random(7)
    prose = [" ".join(draw.choices(WORDS, k=n)) for n in (1, 2, 3, 5, 40, 200, 3000)]
    shared = "A line that Many documents share, École."
    return [None, "", " ", "\n", "\n\n", "a", "A", "é", "É", "\t a\n A \x0b", "x\x85y z\xa0w",
            "漢字 かな", "😀 😀", "word" * 3000, *prose, prose[5], prose[5] + " ", prose[5].upper(),
            *[f"{shared}\n{prose[4]} {i}" for i in range(6)],
            *[f" {shared.replace('Many', 'many')}\t\nown line {i}\n\n{shared}" for i in range(6)],
            shared.replace("É", "é"), "Ⅷ Ⓐ", "ⅷ ⓐ", "½ ²"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Ids with a NULL and a repeat, and columns named like the operators' own."""
    texts = odd_texts()
    rows = [(i, text, None, i % 3, "x") for i, text in enumerate(texts)]
    rows += [(None, "no id", "en", 1, "y"), (5, "a", None, None, None), (5, "another", None, 1, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, position int, body string"
                                 ).repartition(3)


@pytest.fixture(scope="session")
def empty_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def stored_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def stored_docs(spark, stored_dir):
    return read_table(spark, stored_dir, "documents")


def pairs(docs) -> list[tuple]:
    return [(row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()]


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)
