"""Byte-pair encoding and decoding of whole documents with a public vocabulary.

Long stretches that the vocabulary's split pattern leaves whole are encoded as a
tree: their parts are encoded in parallel, then neighbours are joined by
encoding growing windows around each join until the window agrees with both
sides.  All other text is split and encoded at once.

A NULL or empty text has no ids.  Special tokens written in a text count as
those tokens, as the tokenizers library has it for the same file.
"""

import json
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import accumulate

import numpy as np
import regex
import tiktoken
from pyspark.sql import Column, DataFrame

from orderlake.llm.common import SPLIT_PATTERN, per_document, read_bytes, text_function

#: Characters that are encoded in one go where the pattern doesn't split.
LEAF = 4096
_SPLIT = regex.compile(SPLIT_PATTERN)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The encoding of a tokenizers file with a byte-level BPE model, whose ids rank its merges."""
    file, alphabet = json.loads(vocabulary), _byte_alphabet()
    special = {token["content"]: token["id"] for token in file["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in token): i for token, i in file["model"]["vocab"].items()
             if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def _ends(encoding: tiktoken.Encoding, ids: list[int]) -> list[int]:
    """The byte at which each token ends."""
    return list(accumulate(len(encoding.decode_single_token_bytes(i)) for i in ids))


def _join(encoding: tiktoken.Encoding, data: bytes, left: tuple, right: tuple) -> tuple:
    """The encoding of ``data`` from those of its left and right part.

    Where the window around the cut shares its first token with the left side
    and its last with the right side, every pair of neighbouring tokens has come
    out of one encoding, which makes the whole the encoding of ``data``.
    """
    (left_ids, left_ends), (right_ids, right_ends) = left, right
    cut = left_ends[-1]
    right_ends = [cut + end for end in right_ends]

    def between_characters(at: int) -> bool:
        return at == len(data) or data[at] & 0xC0 != 0x80

    width = 8
    while True:
        i, j = max(0, len(left_ids) - width), min(len(right_ids), width)
        while i and not between_characters(left_ends[i - 1]):
            i -= 1
        while not between_characters(right_ends[j - 1]):
            j += 1
        start = left_ends[i - 1] if i else 0
        ids = encoding.encode_ordinary(data[start:right_ends[j - 1]].decode())
        ends = [start + end for end in _ends(encoding, ids)]
        last_start = ends[-2] if len(ids) > 1 else start
        if ((i == 0 or (ids[0], ends[0]) == (left_ids[i], left_ends[i]))
                and (j == len(right_ids) or (ids[-1], last_start) == (
                    right_ids[j - 1], right_ends[j - 2] if j > 1 else cut))):
            return left_ids[:i] + ids + right_ids[j:], left_ends[:i] + ends + right_ends[j:]
        width *= 2


def encode_unsplit(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF) -> list[int]:
    """Ids of one long stretch that the split pattern leaves whole."""
    pieces = [text[i:i + leaf] for i in range(0, len(text), leaf)]
    parts = [(ids, _ends(encoding, ids)) for ids in encoding.encode_ordinary_batch(pieces)]
    pieces = [piece.encode() for piece in pieces]
    while len(parts) > 1:
        pairs = range(0, len(parts) - 1, 2)
        odd = len(parts) % 2
        joined = [pieces[k] + pieces[k + 1] for k in pairs]
        parts = ([_join(encoding, data, parts[k], parts[k + 1]) for k, data in zip(pairs, joined)]
                 + parts[len(parts) - odd:])
        pieces = joined + pieces[len(pieces) - odd:]
    return parts[0][0]


def encode(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF) -> list[int]:
    """Ids of a text, its long unsplit stretches encoded as trees."""
    if len(text) <= leaf or max(map(len, text.split()), default=0) <= leaf:
        return encoding.encode(text, allowed_special="all")
    special = "|".join(map(re.escape, encoding.special_tokens_set))
    ids: list[int] = []
    for part in re.split(f"({special})", text) if special else [text]:
        if part in encoding.special_tokens_set:
            ids.append(encoding.encode_single_token(part))
            continue
        for piece in _SPLIT.findall(part):
            ids += (encoding.encode_ordinary(piece) if len(piece) <= leaf
                    else encode_unsplit(encoding, piece, leaf))
    return ids


def _coder(vocabulary: bytes, leaf: int):
    """A function from texts to their ids and the text that these decode to."""
    encoding = load_encoding(vocabulary)

    def code(text: str | None) -> tuple[np.ndarray, str]:
        ids = encode(encoding, text or "", leaf)
        return np.array(ids, np.int32), encoding.decode(ids)

    return lambda texts: [code(text) for text in texts]


def coding(vocabulary: str, leaf: int = LEAF) -> Callable[[Column], Column]:
    """A column function from a text to its token ``ids`` and the text ``decoded`` from them.

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers library.
    """
    return text_function(_coder, "ids array<int>, decoded string", read_bytes(vocabulary), leaf)


def encode_decode(docs: DataFrame, vocabulary: str, leaf: int = LEAF) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every document."""
    return per_document(docs, coding(vocabulary, leaf))
