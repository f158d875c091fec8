"""Ranked documents, against plain SQL and against scoring every document."""

import re
from collections import Counter
from math import floor, log

import duckdb
import pytest

from orderlake.llm.lexical_search import RANKED_DOCUMENTS_SQL, rank_documents
from orderlake.llm.queries import ranked_documents

from .conftest import pairs, sorted_rows


def words(text):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def rank_all(docs, items, best):
    """Every document's score for every item."""
    bodies = [(doc_id, Counter(words(text))) for doc_id, text in docs if words(text)]
    n_words = sum(body.total() for _, body in bodies)
    rows = []
    for item_id, text in set(items):
        scores = []
        for doc_id, body in bodies:
            length = 75 + 25 * body.total() * len(bodies) // n_words
            score = sum(floor(1000 * log((2 * len(bodies) + 2) / (2 * sum(w in b for _, b in bodies) + 1)))
                        * (10**9 * body[w] // (1000 * body[w] + 12 * length)) for w in words(text))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return rows


def test_equals_sql_on_stored_tables(spark, stored_dir):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{stored_dir}/{table}.parquet'")
    assert sorted_rows(ranked_documents(spark, stored_dir).collect()) == sorted_rows(
        con.execute(RANKED_DOCUMENTS_SQL).fetchall())


@pytest.mark.parametrize("item_characters", [10**6, 100])
def test_odd_rows(spark, odd_docs, item_characters):
    """Ties, NULL ids, repeated rows, items without words, and several parts of items."""
    items = [(1, "the river"), (1, "the river"), (1, "another text"), (2, None), (3, ""), (4, "nowhereseen"), (5, "É a"),
             (None, "WORD stone many documents"), (6, "the " * 300 + "sea")]
    table = spark.createDataFrame([(i, t, 0.5, "x") for i, t in items], "item_id long, text string, score double, rank string")
    got = rank_documents(spark, odd_docs, table, best=4, item_characters=item_characters)
    assert sorted_rows(got.collect()) == sorted_rows(rank_all(pairs(odd_docs), items, 4))


def test_more_documents_and_items_than_one_node_holds(spark, stored_docs):
    """Every fifth document serves as an item."""
    docs = pairs(stored_docs)
    items = [(i, text[:300]) for i, text in docs if text][::5]
    table = spark.createDataFrame(items, "item_id long, text string")
    assert sorted_rows(rank_documents(spark, stored_docs, table, best=3).collect()) == sorted_rows(
        rank_all(docs, items, 3))


def test_empty_tables(spark, odd_docs, empty_docs):
    items = spark.createDataFrame([(1, "the river")], "item_id int, text string")
    for docs, asked in ((empty_docs, items), (odd_docs, items.limit(0))):
        found = rank_documents(spark, docs, asked)
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.collect() == []
