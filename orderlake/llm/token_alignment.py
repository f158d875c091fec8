"""How the tokens of two vocabularies lie over each other, in each text and over a corpus.

A text is encoded by a byte-level BPE (A) and by a SentencePiece model (B), both after
one added space.  Where tokens of both end at the same byte, the text can be cut.  The
cuts are found by divide and conquer: the shared end nearest to the middle of a
stretch is located by bisection, both halves are searched in turn, and a stretch
without a shared end inside is one group of tokens.  All stretches of a batch of
texts are halved together.

Tokens that share a byte are linked.  How good a link is shows over the corpus: the
number of documents that link the same two ids.  Documents are counted in blocks of bounded
size, so only a block's distinct links are shuffled, and its counts come back to
it without a table of all links in any one place.

A NULL or empty text has no tokens, nor has one whose tokens don't give back its
bytes, such as one with U+2581, which the model reads as a space.  Names of special tokens
in a text are ordinary text.  Repeated rows count as documents of their own.
"""

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from orderlake.llm import bpe
from orderlake.llm.common import per_document, read_bytes, staged, text_function
from orderlake.llm.secret_scan import load_ranks

#: Characters that are aligned at a time, or one longer text.
CHARACTERS_AT_ONCE = 200_000
#: Different links of a document, summed over the documents that make one block.
BLOCK_LINKS = 2_000_000
#: What stands between ids: within a side of a group, between its sides, after it, after the last one.
SEPARATORS = (",", "|", ";", "")


@lru_cache(maxsize=2)
def _piece_bytes(model: bytes) -> tuple[SentencePieceProcessor, list[bytes]]:
    """The model and the bytes that each of its pieces stands for."""
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [processor.id_to_piece(i) for i in range(len(processor))]
    return processor, [bytes([int(piece[3:-1], 16)]) if processor.is_byte(i) else piece.replace("▁", " ").encode()
                       for i, piece in enumerate(pieces)]


def _stretches(first: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from ``first`` up to ``stop`` of every row, each with its row."""
    length = stop - first
    row = np.repeat(np.arange(len(first)), length)
    return row, np.arange(len(row)) + np.repeat(first - np.cumsum(length) + length, length)


def _nearest_shared(a_ends, b_ends, low, high) -> np.ndarray:
    """For each stretch ``low`` to ``high``: the A token nearest to its middle that ends with a B token, or -1."""
    middle, nearest = (low + high) // 2, np.full(len(low), -1)
    todo, width = np.arange(len(low)), 1
    while len(todo):
        first = np.maximum(low[todo], middle[todo] - width + 1)
        stop = np.minimum(high[todo], middle[todo] + width)
        row, token = _stretches(first, stop)
        shared = b_ends[np.searchsorted(b_ends, a_ends[token])] == a_ends[token]
        row, token = todo[row[shared]], token[shared]
        order = np.lexsort((np.abs(token - middle[row]), row))
        rows, at = np.unique(row[order], return_index=True)
        nearest[rows] = token[order][at]
        todo = todo[(nearest[todo] < 0) & ((first > low[todo]) | (stop < high[todo]))]
        width *= 4
    return nearest


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The A tokens that end where a B token ends, in order.

    ``a_ends`` and ``b_ends`` are the bytes at which tokens end, counted through all
    texts, and ``last`` is the last A token of each text.
    """
    found = [last]
    low, high = np.concatenate([[0], last[:-1] + 1]), last
    while len(low):
        cut = _nearest_shared(a_ends, b_ends, low, high)
        low, high, cut = low[cut >= 0], high[cut >= 0], cut[cut >= 0]
        found.append(cut)
        low, high = np.concatenate([low, cut + 1]), np.concatenate([cut, high])
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found))


def _aligner(ranks: bytes, model: bytes, at_once: int, block_links: int):
    encoding, (processor, b_bytes) = load_ranks(ranks), _piece_bytes(model)
    a_length = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
    b_length = np.array([len(piece) for piece in b_bytes])
    n_b_ids = len(b_bytes)
    written = np.array([[f"{i}{separator}" for i in range(max(len(a_length), n_b_ids))]
                        for separator in SEPARATORS], object)
    task, linked = TaskContext.get(), 0

    def align(texts: list[str]) -> list[tuple]:
        """Rows for texts that aren't empty."""
        nonlocal linked
        a_ids, b_ids, whole = [], [], []
        for text, b in zip(texts, processor.encode(texts, num_threads=1)):
            data = f" {text}".encode()
            a = bpe.encode(encoding, f" {text}")
            if whole_text := b"".join([b_bytes[i] for i in b]) == data == encoding.decode_bytes(a):
                a_ids.append(a)
                b_ids.append(b)
            whole.append(whole_text)
        if not a_ids:
            return [nothing] * len(texts)
        a_stop, b_stop = (np.cumsum([len(ids) for ids in side]) for side in (a_ids, b_ids))
        a, b = (np.concatenate([np.array(ids, np.int64) for ids in side]) for side in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(a_length[a]), np.cumsum(b_length[b])

        a_cuts = shared_ends(a_ends, b_ends, a_stop - 1)
        b_cuts = np.searchsorted(b_ends, a_ends[a_cuts])
        tokens = np.empty(len(a) + len(b), object)
        separator = np.zeros(len(a), np.int8)
        separator[a_cuts] = 1
        # Before an A token stand the B tokens of earlier groups; before a B token also the A tokens of its own.
        groups_before = np.cumsum(separator) - separator
        tokens[np.arange(len(a)) + np.concatenate([[0], b_cuts + 1])[groups_before]] = written[separator, a]
        separator = np.zeros(len(b), np.int8)
        separator[b_cuts] = 1
        groups_before = np.cumsum(separator) - separator
        separator[b_cuts] = 2
        separator[b_stop - 1] = 3
        tokens[np.arange(len(b)) + (a_cuts + 1)[groups_before]] = written[separator, b]

        # Between two neighbouring ends, of whichever side, lies exactly one link.
        is_end = np.zeros((2, a_ends[-1] + 1), bool)
        is_end[0, a_ends] = is_end[1, b_ends] = True
        ends = np.flatnonzero(is_end[0] | is_end[1])
        a_linked, b_linked = (np.cumsum(side[ends]) - side[ends] for side in is_end)
        text_of_link = np.repeat(np.arange(len(a_ids)),
                                 np.diff(np.searchsorted(ends, a_ends[a_stop - 1], side="right"), prepend=0))
        n_pairs = len(a_length) * n_b_ids
        pairs, times = np.unique(text_of_link * n_pairs + a[a_linked] * n_b_ids + b[b_linked], return_counts=True)
        text_of_pair, pairs = np.divmod(pairs, n_pairs)
        parts = np.searchsorted(text_of_pair, np.arange(len(a_ids) + 1))
        n_groups = np.diff(np.searchsorted(a_cuts, a_stop), prepend=0)

        rows, k = [], 0
        for is_whole in whole:
            if not is_whole:
                rows.append(nothing)
                continue
            n_a, n_b = len(a_ids[k]), len(b_ids[k])
            start, part = a_stop[k] - n_a + b_stop[k] - n_b, slice(parts[k], parts[k + 1])
            rows.append((n_a, n_b, n_groups[k], "".join(tokens[start:start + n_a + n_b].tolist()),
                         pairs[part], times[part].astype(np.int32), block()))
            linked += len(pairs[part])
            k += 1
        return rows

    def block() -> int:
        return (task.partitionId() << 32) + linked // block_links

    nothing = (0, 0, 0, "", np.empty(0, np.int64), np.empty(0, np.int32), task.partitionId() << 32)

    def apply(texts: list[str | None]) -> list[tuple]:
        rows, waiting, length = [nothing] * len(texts), [], 0
        for i, text in enumerate(texts):
            if text:
                waiting.append(i)
                length += len(text)
            if waiting and (length >= at_once or i == len(texts) - 1):
                for k, row in zip(waiting, align([texts[k] for k in waiting])):
                    rows[k] = row
                waiting, length = [], 0
        return rows

    return apply


def align_tokens(docs: DataFrame, ranks: str, model: str, characters_at_once: int = CHARACTERS_AT_ONCE,
                 block_links: int = BLOCK_LINKS) -> DataFrame:
    """Each document's aligned tokens.

    ``ranks`` is the path of a tiktoken rank file (A), ``model`` that of a SentencePiece
    model (B).  Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b`` and of
    groups, the ``groups`` as ids (``a1,a2|b1;a3|b2,b3``), the different links as
    numbers (``pairs``: A id times the size of B, plus B id) with how often each
    occurs (``times``), and the ``block`` in which the document is counted.
    """
    return per_document(docs, text_function(
        _aligner, "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>, block long",
        read_bytes(ranks), read_bytes(model), characters_at_once, block_links))


def _weigh(documents: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    """Sums the corpus counts of each document's links; ``links`` has every link of the block once."""
    links = links.sort_values("pair")
    size = documents["pairs"].map(len).to_numpy()
    row = np.repeat(np.arange(len(documents)), size)
    at = np.searchsorted(links["pair"].to_numpy(), np.concatenate(documents["pairs"].to_numpy()))
    times = np.concatenate(documents["times"].to_numpy()).astype(np.int64)
    sums = np.zeros((3, len(documents)), np.int64)
    np.add.at(sums[0], row, times)
    np.add.at(sums[1], row, times * links["is_best"].to_numpy(bool)[at])
    np.add.at(sums[2], row, times * links["n_documents"].to_numpy(np.int64)[at])
    return documents.drop(columns=["pairs", "times", "block"]).assign(
        n_links=sums[0], n_best=sums[1], count_sum=sums[2])


def weigh_links(spark: SparkSession, aligned: DataFrame, model: str) -> DataFrame:
    """How common each document's links are over all documents.

    ``aligned`` comes from ``align_tokens`` with the same ``model``.  Its columns but
    ``pairs``, ``times`` and ``block`` are kept, and three are added: ``n_links``;
    ``n_best``, the links that no other link of the same A id outnumbers;
    and ``count_sum``, the sum of the links' document counts.
    """
    aligned = staged(spark, aligned, "aligned-tokens")
    in_block = (aligned.select("block", F.explode("pairs").alias("pair"))
                .groupBy("block", "pair").agg(F.count("*").alias("n")))
    n_b_ids = len(_piece_bytes(read_bytes(model))[1])
    counts = (in_block.groupBy("pair").agg(F.sum("n").alias("n_documents"))
              .withColumn("most", F.max("n_documents").over(Window.partitionBy(F.expr(f"pair div {n_b_ids}"))))
              .select("pair", "n_documents", (F.col("n_documents") == F.col("most")).alias("is_best")))
    links = in_block.select(F.col("block").alias("of_block"), "pair").join(counts, "pair")
    kept = [f for f in aligned.schema if f.name not in ("pairs", "times", "block")]
    returns = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in kept]
                        + ["n_links long", "n_best long", "count_sum long"])
    return aligned.groupBy("block").cogroup(links.groupBy("of_block")).applyInPandas(_weigh, returns)
