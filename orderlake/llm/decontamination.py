r"""Benchmark items that stand in training documents.

The items form a BM25 index.  Every document is cut into overlapping passages,
each longer than two items, and every passage is a query: all items that score
at least ``LEAST_SCORE`` of what their own text would score are retrieved, or less
where an item could lose more by the edits that still count as a copy.  Block
maxima spare most of the work: a passage whose words can't reach that score in
any item is skipped, and so are the blocks of items that it can't reach.

A retrieved item counts as found when at least ``LEAST_OVERLAP`` of the words of
both its question and its answer stand in the passage in the same order.  The
answer is what follows the last question mark, or else the last sentence, or else
the second half.  A question or answer so short that one edit would lose it is
judged together with the other.

Few words stand in order in many texts by chance.  An item of fewer than
``SHORTEST_EDITED`` words must therefore stand word for word, and one of fewer than
``SHORTEST_PART`` also as sentences or lines of its own.

Words are letters, digits and all characters beyond ASCII, in lower case.  Items
and documents without words are never found.  Long texts are searched whole, in
passages.  Repeated documents and items are found each, and columns other than ids and
texts are ignored.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import per_document, staged, text_function
from orderlake.llm.word_order import Part, in_order, places

LEAST_OVERLAP = 0.8
#: A shorter question or answer can't lose a word and keep ``LEAST_OVERLAP``.
SHORTEST_PART = 5
#: A shorter item counts only where it stands unedited.
SHORTEST_EDITED = 12
LEAST_SCORE = 0.6
#: Items and their characters that one index holds; more are searched in several indexes, one after another.
INDEX_ITEMS = 20_000
INDEX_CHARACTERS = 4_000_000
BLOCK_ITEMS = 16
#: Scores of passages for items that are held in memory at a time.
SCORES_AT_ONCE = 1_000_000
K1, B = 1.2, 0.75

SENTENCE_END = re.compile(r"[.!?\n]+")
_WORD_BYTES = bytes(b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_WORD_BYTES).split()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The words of an item's question and of its answer."""
    cut = text.rfind("?") + 1
    if not cut or not words(text[cut:]):
        ends = [m.end() for m in re.finditer(r"[.!?\n]\s", text.strip())]
        cut = ends[-1] if ends else 0
    first, second = words(text[:cut]), words(text[cut:])
    if not first or not second:
        both = first + second
        first, second = both[:len(both) // 2], both[len(both) // 2:]
    return first, second


def parts_to_find(text: str) -> list[list[bytes]]:
    """An item's question and answer, or both as one if either is very short."""
    question, answer = question_and_answer(text)
    if min(len(question), len(answer)) < SHORTEST_PART:
        return [question + answer]
    return [question, answer]


@dataclass
class Item:
    item_id: object
    parts: list[Part]
    width: int
    #: The words of an item that is too short to be found edited.
    verbatim: list[bytes] | None


@dataclass
class Lists:
    """One list of (entry, weight) for each word number, end to end."""

    start: np.ndarray
    entry: np.ndarray
    weight: np.ndarray

    @classmethod
    def of(cls, lists: list[tuple[np.ndarray, np.ndarray]]) -> "Lists":
        entries, weights = zip(*lists)
        return cls(np.cumsum([0, *map(len, entries)]), np.concatenate(entries), np.concatenate(weights))

    def of_words(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All entries of these words: the place of the word in ``terms``, the entry, its weight."""
        length = self.start[terms + 1] - self.start[terms]
        place = np.repeat(np.arange(len(terms)), length)
        at = np.arange(len(place)) + np.repeat(self.start[terms] - np.cumsum(length) + length, length)
        return place, self.entry[at], self.weight[at]


@dataclass
class Index:
    """Postings by word number; an item is retrieved where its weights reach 1 in sum."""

    items: list[Item]
    vocabulary: dict[bytes, int]
    postings: Lists
    blocks: Lists
    most: np.ndarray
    stride: int


def build_index(rows: list[tuple[object, str | None]], least_score: float = LEAST_SCORE,
                least_overlap: float = LEAST_OVERLAP) -> Index | None:
    """An index of (item id, text) pairs, or None if none has a word."""
    bodies = [(item_id, text, words(text)) for item_id, text in rows]
    bodies = [b for b in bodies if b[2]]
    if not bodies:
        return None
    holding = Counter(w for _, _, body in bodies for w in set(body))
    average = sum(len(body) for _, _, body in bodies) / len(bodies)
    vocabulary = {w: i for i, w in enumerate(holding)}
    found = defaultdict(list)
    items = []
    for number, (item_id, text, body) in enumerate(bodies):
        norm = K1 * (1 - B + B * len(body) / average)
        weights = {w: np.log(1 + (len(bodies) - holding[w] + 0.5) / (holding[w] + 0.5))
                   * n * (K1 + 1) / (n + norm) for w, n in Counter(body).items()}
        whole = sum(weights.values())
        # A copy may lack its heaviest words and must be retrieved all the same.
        kept = sorted(weights.values())[:max(1, len(weights) - int((1 - least_overlap) * len(body) + 1e-9))]
        least = min(least_score * whole, sum(kept)) * (1 - 1e-9)
        for w, weight in weights.items():
            found[vocabulary[w]].append((number, weight / least))
        items.append(Item(item_id, [Part.of(part) for part in parts_to_find(text)], len(body),
                          body if len(body) < SHORTEST_EDITED else None))
    postings, blocks = [], []
    for i in range(len(vocabulary)):
        number, weight = (np.array(x) for x in zip(*found[i]))
        block, first = np.unique(number // BLOCK_ITEMS, return_index=True)
        postings.append((number, weight))
        blocks.append((block, np.maximum.reduceat(weight, first)))
    return Index(items, vocabulary, Lists.of(postings), Lists.of(blocks),
                 np.array([weight.max() for _, weight in blocks]),
                 # Room for a copy with a quarter more words.
                 max(item.width for item in items) * 5 // 4 + 1)


def retrieve(index: Index, passage: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (passage, item) pairs that reach the item's least score.

    The passages come as pairs of passage number and word, each pair once and in
    order.  What can't reach the score is left out in three steps: passages by the
    largest weights of their words, blocks of items by the largest weights in the
    block, and items by their scores.
    """
    reached = np.bincount(passage, index.most[terms]) >= 1
    numbers, stays = np.flatnonzero(reached), reached[passage]
    passage, terms = (np.cumsum(reached) - 1)[passage[stays]], terms[stays]
    n_items = len(index.items)
    n_blocks = -(-n_items // BLOCK_ITEMS)
    at_once = max(1, SCORES_AT_ONCE // n_items)
    found = [np.empty((2, 0), int)]
    for first in range(0, len(numbers), at_once):
        part = slice(*np.searchsorted(passage, [first, first + at_once]))
        inside, words_inside = passage[part] - first, terms[part]
        place, block, bound = index.blocks.of_words(words_inside)
        is_open = np.bincount(inside[place] * n_blocks + block, bound,
                              minlength=min(at_once, len(numbers) - first) * n_blocks) >= 1
        place, item, weight = index.postings.of_words(words_inside)
        scored = is_open[inside[place] * n_blocks + item // BLOCK_ITEMS]
        pairs = np.flatnonzero(np.bincount(inside[place[scored]] * n_items + item[scored],
                                           weight[scored]) >= 1)
        found.append(np.stack([numbers[first + pairs // n_items], pairs % n_items]))
    return tuple(np.concatenate(found, axis=1))


def overlap(item: Item, passage: list[bytes], least: float) -> float:
    """The share of the item's words in a passage; 0 if less than ``least`` of a part is there.

    The words of a part must stand together: stretches of three times the item's
    length are compared, so that a long passage doesn't hold a short item by chance.
    """
    total = 0
    for part in item.parts:
        most = in_order(part, passage)
        if most >= least * part.width - 1e-9 and len(passage) > 3 * item.width:
            most = max(in_order(part, passage[i:i + 3 * item.width])
                       for i in range(0, len(passage) - 2 * item.width, item.width))
        if most < least * part.width - 1e-9:
            return 0.0
        total += most
    return total / item.width


def stands_verbatim(item: list[bytes], body: list[bytes], text: str) -> bool:
    """Whether a short item's words stand one after another in a text, whose words are ``body``."""
    found = places(body, item)
    if found and len(item) < SHORTEST_PART:
        cuts = set(accumulate((len(words(sentence)) for sentence in SENTENCE_END.split(text)), initial=0))
        found = [at for at in found if at in cuts and at + len(item) in cuts]
    return bool(found)


def _searcher(index: Index, least_overlap: float):
    number, stride = index.vocabulary.get, index.stride

    def search(text: str | None) -> tuple[list[dict]]:
        body = words(text)
        terms = np.array([number(w, -1) for w in body], np.int64)
        known = np.flatnonzero(terms >= 0)
        # A passage is two strides long, so each word stands in the one that starts
        # in its own stride and in the one before.
        later = known // stride * len(index.most) + terms[known]
        earlier = later[known >= stride] - len(index.most)
        passage, terms = np.divmod(np.unique(np.concatenate([later, earlier])), len(index.most))
        found: dict[int, float] = {}
        for start, i in zip(*(x.tolist() for x in retrieve(index, passage, terms))):
            item = index.items[i]
            if item.verbatim:
                share = found[i] if i in found else float(stands_verbatim(item.verbatim, body, text))
            else:
                share = overlap(item, body[start * stride:(start + 2) * stride], least_overlap)
            found[i] = max(share, found.get(i, 0.0))
        return ([{"item_id": index.items[i].item_id, "overlap": share}
                 for i, share in sorted(found.items()) if share],)

    return lambda texts: [search(text) for text in texts]


def item_searches(items: DataFrame, least_score: float = LEAST_SCORE,
                  least_overlap: float = LEAST_OVERLAP,
                  index_items: int = INDEX_ITEMS) -> Iterator[Callable[[Column], Column]]:
    """Column functions from a text to the items (``item_id``, ``overlap``) in it.

    The items come to the driver ``index_items`` or ``INDEX_CHARACTERS`` at a time, and each
    part gives one function.  A part is collected when its function is asked for, so write the
    results of one before taking the next.  Which items are found doesn't depend on
    the parts: word rarity, counted in each, only decides what is compared in vain.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    items = items.select("item_id", "text")
    n_items, characters = items.agg(F.count("*"), F.sum(F.char_length("text"))).head()
    parts = max(1, -(-n_items // index_items), -(-(characters or 0) // INDEX_CHARACTERS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    returns = f"items array<struct<item_id:{item_type},overlap:double>>"
    for k in range(parts):
        rows = items.filter(part == k).orderBy("item_id", "text").collect()
        if index := build_index([tuple(row) for row in rows], least_score, least_overlap):
            yield text_function(_searcher, returns, index, least_overlap)


def find_benchmark_items(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """``doc_id``, ``item_id`` and ``overlap`` for each item (``item_id``, ``text``) in a document."""
    found = [staged(docs.sparkSession, per_document(docs, search)
                    .select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.*"),
                    "benchmark-items")
             for search in item_searches(items, **settings)]
    if not found:
        return docs.select("doc_id", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"),
                           F.lit(0.0).alias("overlap")).filter("false")
    return reduce(DataFrame.unionByName, found)
