"""The best documents for each item by the words they share, found by a dual-tree search.

Items and documents are points with one coordinate for each of the items' words.  Both
are put in trees whose nodes hold the largest value of every coordinate below them.
The product of an item node with a document node bounds every score between them, so
a pair of nodes is left out when that bound is below the weakest score that any of the
items would still take in.  All else is scored in full, which makes the result exact.

Each task searches its documents in batches and carries its best scores on from one
batch to the next; the tasks' best are then merged.  The items reach the driver and the
tasks in parts of bounded size, with two passes over the documents for each part.

A document's score for an item sums, over the item's words with repeats, the word's
weight times how much its count says in a document of that length, all in whole numbers (see
``word_weight`` and ``saturation``).  Words are runs of letters, digits and characters beyond ASCII,
with A-Z in lower case.  A NULL or empty text has no words: such items and documents
are never found.  Equal scores are ranked by ``doc_id``, a NULL last.  Repeated
documents are ranked each; an item row that is repeated in full counts once.
"""

import math
from bisect import insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import staged
from orderlake.llm.license_scan import words

BEST = 20
#: Characters of items that are searched at a time, or one longer item.
ITEM_CHARACTERS = 1_000_000
#: Children of a node, and items or documents in a leaf.
FANOUT = 16
#: Coordinates of the documents that one tree holds, and the most documents.
COORDINATES = 8_000_000
MOST_DOCUMENTS = 4096


@dataclass
class Corpus:
    """Documents with words, all their words, and in how many documents each asked word stands."""

    n_documents: int
    n_words: int
    holding: dict[bytes, int]


def word_weight(corpus: Corpus, word: bytes) -> int:
    return math.floor(1000 * math.log((2 * corpus.n_documents + 2) / (2 * corpus.holding.get(word, 0) + 1)))


def saturation(corpus: Corpus, n_words: int, times: np.ndarray) -> np.ndarray:
    """What ``times`` occurrences of a word count for in a document of ``n_words``; below a million."""
    length = 75 + 25 * n_words * corpus.n_documents // corpus.n_words
    return 1_000_000_000 * times // (1000 * times + 12 * length)


def count_words(docs: DataFrame, asked: frozenset[bytes]) -> Corpus:
    """Counts over all documents; each task sends one row for every asked word it met."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding: Counter = Counter()
        n_documents = n_words = 0
        for batch in batches:
            for text in batch["text"]:
                body = words(text)
                n_documents += bool(body)
                n_words += len(body)
                holding.update(asked.intersection(body))
        yield pd.DataFrame({"word": [None, *holding], "documents": [n_documents, *holding.values()],
                            "words": [n_words, *[0] * len(holding)]})

    totals = (docs.select("text").mapInPandas(count, "word binary, documents long, words long")
              .groupBy("word").agg(F.sum("documents"), F.sum("words")).collect())
    whole = next((row for row in totals if row[0] is None), (None, 0, 0))
    return Corpus(whole[1], whole[2], {bytes(word): n for word, n, _ in totals if word is not None})


@dataclass
class Node:
    """Some items: the largest value of each word they have, for every child or single item."""

    columns: np.ndarray
    values: np.ndarray
    children: list["Node"]
    #: The items of a leaf.
    items: list[int]
    parent: "Node | None" = None
    #: The weakest score that one of the items still takes in.  A score of 0 is no find.
    weakest: int = 1

    @classmethod
    def over(cls, points: list[tuple[np.ndarray, np.ndarray]], children: list["Node"], items: list[int]) -> "Node":
        """A node over points, each given by its columns and their values."""
        columns = np.unique(np.concatenate([columns for columns, _ in points]))
        values = np.zeros((len(points), len(columns)), np.int64)
        for row, (own, value) in zip(values, points):
            row[np.searchsorted(columns, own)] = value
        node = cls(columns, values, children, items)
        for child in children:
            child.parent = node
        return node


def _alike_together(points: list[np.ndarray]) -> list[int]:
    """An order of points by their most frequent words, which have the lowest numbers."""
    return sorted(range(len(points)), key=lambda i: points[i][:6].tolist())


def item_tree(points: list[tuple[np.ndarray, np.ndarray]]) -> Node:
    """The tree over all items, given by their columns and values."""
    order = _alike_together([columns for columns, _ in points])
    nodes = [Node.over([points[i] for i in order[at:at + FANOUT]], [], order[at:at + FANOUT])
             for at in range(0, len(order), FANOUT)]
    while len(nodes) > 1:
        groups = [nodes[at:at + FANOUT] for at in range(0, len(nodes), FANOUT)]
        nodes = [Node.over([(n.columns, n.values.max(axis=0)) for n in group], group, []) for group in groups]
    return nodes[0]


def document_tree(points: np.ndarray) -> list[np.ndarray]:
    """The documents, then level by level the maxima of ``FANOUT`` rows of the level before, up to one row."""
    levels = [points]
    while len(levels) == 1 or len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FANOUT)))
    return levels


class Search:
    """The best documents of each item so far."""

    def __init__(self, items: Node, n_items: int, best: int):
        self.root, self.best = items, best
        #: For each item, its finds in order: score below zero, whether the id is NULL, the id.
        self.found: list[list[tuple]] = [[] for _ in range(n_items)]
        self.weakest = np.ones(n_items, np.int64)

    def add(self, points: np.ndarray, ids: list):
        """Takes in documents, given by a row of values each."""
        levels = document_tree(points)
        # Pairs of an item node and a document node (its level and place), with the bound of their scores.
        waiting = [(self.root.weakest, self.root, len(levels) - 1, 0)]
        while waiting:
            bound, node, level, at = waiting.pop()
            if bound < node.weakest:
                continue
            first = at * FANOUT
            bounds = levels[level - 1][first:first + FANOUT][:, node.columns] @ node.values.T
            if not node.children and level == 1:
                self._take(node, bounds, ids[first:first + FANOUT])
                continue
            if not node.children:
                pairs = [(row.max(), node, level - 1, first + i) for i, row in enumerate(bounds)
                         if (row >= self.weakest[node.items]).any()]
            elif level == 1:
                pairs = [(column.max(), child, 1, at) for child, column in zip(node.children, bounds.T)]
            else:
                pairs = [(bounds[i, k], child, level - 1, first + i)
                         for k, child in enumerate(node.children) for i in range(len(bounds))]
            # The most promising pair is next, as its finds raise what the others must reach.
            waiting += sorted(pairs, key=lambda pair: pair[0])

    def _take(self, leaf: Node, scores: np.ndarray, ids: list):
        for row, k in zip(*(x.tolist() for x in np.nonzero(scores >= self.weakest[leaf.items]))):
            found = self.found[leaf.items[k]]
            insort(found, (-int(scores[row, k]), ids[row] is None, ids[row]))
            del found[self.best:]
            if len(found) == self.best:
                self.weakest[leaf.items[k]] = -found[-1][0]
        leaf.weakest = self.weakest[leaf.items].min()
        while leaf := leaf.parent:
            leaf.weakest = min(child.weakest for child in leaf.children)


def _searcher(items: list[Counter], corpus: Corpus, best: int):
    """A function from batches of documents to each item's best ones among them, by item number."""
    by_frequency = sorted(corpus.holding, key=lambda w: (-corpus.holding[w], w))
    number = {word: i for i, word in enumerate(by_frequency)}
    weight = np.array([word_weight(corpus, word) for word in by_frequency])
    points = []
    for body in items:
        columns = np.array(sorted(number[w] for w in body if w in number), np.int64)
        points.append((columns, weight[columns] * [body[by_frequency[i]] for i in columns]))
    at_once = max(FANOUT, min(MOST_DOCUMENTS, COORDINATES // max(1, len(number))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, id_type = Search(item_tree(points), len(points), best), None
        waiting: list[tuple] = []

        def add():
            order = _alike_together([columns for _, columns, _ in waiting])
            rows = np.zeros((len(waiting), len(number)), np.int32)
            for row, i in zip(rows, order):
                row[waiting[i][1]] = waiting[i][2]
            state.add(rows, [waiting[i][0] for i in order])
            waiting.clear()

        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                body = words(text)
                if times := Counter(filter(number.__contains__, body)):
                    columns, counts = np.array(sorted((number[w], n) for w, n in times.items())).T
                    waiting.append((doc_id, columns, saturation(corpus, len(body), counts)))
                if len(waiting) == at_once:
                    add()
        if waiting:
            add()
        if id_type:
            rows = [(item, doc_id, -score) for item, found in enumerate(state.found) for score, _, doc_id in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate((pa.int32(), id_type, pa.int64()))],
                ["item", "doc_id", "score"])

    return search


def rank_documents(spark: SparkSession, docs: DataFrame, items: DataFrame, best: int = BEST,
                   item_characters: int = ITEM_CHARACTERS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  Documents
    without a word of the item aren't ranked.
    """
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text").distinct()
    item_type, doc_type = (df.schema[0].dataType.simpleString() for df in (items, docs))
    characters = items.agg(F.sum(F.char_length("text"))).head()[0] or 0
    parts = max(1, -(-characters // item_characters))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = []
    for k in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k).collect()
        bodies = [(item_id, Counter(words(text))) for item_id, text in rows]
        corpus = count_words(docs, frozenset(w for _, body in bodies for w in body))
        bodies = [(item_id, body) for item_id, body in bodies if not corpus.holding.keys().isdisjoint(body)]
        if bodies:
            found = docs.mapInArrow(_searcher([body for _, body in bodies], corpus, best),
                                    f"item int, doc_id {doc_type}, score long")
            ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(bodies)],
                                        f"item int, item_id {item_type}")
            ranked.append(staged(spark, found.withColumn("rank", F.row_number().over(order))
                                 .filter(F.col("rank") <= best).join(ids, "item")
                                 .select("item_id", "rank", "doc_id", "score"), "ranked-documents"))
    if not ranked:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id {doc_type}, score long")
    return reduce(DataFrame.unionByName, ranked)


#: The same ranking in DuckDB SQL, with 20 documents for each item.
RANKED_DOCUMENTS_SQL = r"""
WITH document_words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM documents),
item_words AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM benchmark),
counts AS (SELECT doc_id, word, count(*) AS tf FROM document_words GROUP BY ALL),
lengths AS (SELECT doc_id, CAST(sum(tf) AS BIGINT) AS n FROM counts GROUP BY doc_id),
corpus AS (SELECT count(*) AS documents, CAST(sum(n) AS BIGINT) AS words FROM lengths),
weights AS (
    SELECT word, CAST(floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM counts, corpus GROUP BY word, documents),
scores AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf)
        // (1000 * tf + 12 * (75 + (25 * n * documents) // words)))) AS BIGINT) AS score
    FROM item_words JOIN counts USING (word) JOIN weights USING (word) JOIN lengths USING (doc_id), corpus
    GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""
