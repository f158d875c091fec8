"""Aligned tokens, against a walk over the tokens of the two libraries."""

import hashlib
import random
from collections import Counter

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from orderlake.llm import token_alignment
from orderlake.llm.bpe import _byte_alphabet
from orderlake.llm.common import tokenizer_file
from orderlake.llm.queries import aligned_tokens

from .conftest import pairs, sorted_rows

MODEL = tokenizer_file("piece_bpe_32k.model")


def walk(texts):
    """For each text: numbers of tokens, the groups, and how often each two ids share a byte."""
    first = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second, alphabet = SentencePieceProcessor(model_file=MODEL), _byte_alphabet()

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes.fromhex(piece[3:5]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        of_a = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        of_b = [piece_bytes(i) for i in b]
        if not b"".join(of_a) == b"".join(of_b) == f" {text}".encode():
            yield 0, 0, [], Counter()
            continue
        groups, links, i, j, a_end, b_end = [([], [])], set(), 0, 0, len(of_a[0]), len(of_b[0])
        groups[0][0].append(a[0])
        groups[0][1].append(b[0])
        while True:
            links.add((i, j))
            next_a, next_b = a_end <= b_end, b_end <= a_end
            if next_a and next_b:
                if i == len(a) - 1:
                    break
                groups.append(([], []))
            if next_a:
                i += 1
                a_end += len(of_a[i])
                groups[-1][0].append(a[i])
            if next_b:
                j += 1
                b_end += len(of_b[j])
                groups[-1][1].append(b[j])
        yield len(a), len(b), groups, Counter((a[i], b[j]) for i, j in links)


def expected(docs):
    found = list(walk([text for _, text in docs]))
    holding = Counter(pair for *_, links in found for pair in links)
    best = {}
    for (a, _), n in holding.items():
        best[a] = max(n, best.get(a, 0))
    for (doc_id, _), (n_a, n_b, groups, links) in zip(docs, found):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (doc_id, n_a, n_b, len(groups), written, links.total(),
               sum(n for pair, n in links.items() if holding[pair] == best[pair[0]]),
               sum(n * holding[pair] for pair, n in links.items()))


def align(spark, docs, **sizes):
    found = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), MODEL, **sizes)
    return sorted_rows(token_alignment.weigh_links(spark, found, MODEL).collect())


def test_odd_texts(spark, odd_docs, empty_docs):
    assert align(spark, odd_docs) == sorted_rows(expected(pairs(odd_docs)))
    assert align(spark, empty_docs) == []
    assert align(spark, odd_docs.filter("text IS NULL")) == [(0, 0, 0, 0, "", 0, 0, 0)]


def test_special_names_unknown_characters_and_random_texts(spark):
    draw = random.Random(3)
    texts = ["<|endoftext|> x", "▁x", "<s>hi</s>", "<0x41>", "\x00a", "é\r\n\t  z", "漢字かな😀" * 50, "x" * 30000]
    texts += ["".join(chr(draw.choice([32, 97, 98, 10, 0x301, draw.randrange(0x4e00, 0x5600), draw.randrange(1, 0xd7ff)]))
                      for _ in range(draw.randrange(1, 40))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert align(spark, docs) == sorted_rows(expected(pairs(docs)))


def test_small_batches_and_blocks_change_nothing(spark, odd_docs):
    assert align(spark, odd_docs, characters_at_once=50, block_links=30) == align(spark, odd_docs)


def test_stored_documents(spark, stored_dir, stored_docs):
    def digest(groups):
        return hashlib.sha256(groups.encode()).hexdigest() if groups else ""

    assert sorted_rows(aligned_tokens(spark, stored_dir).collect()) == sorted_rows(
        (*row[:4], *row[5:], digest(row[4])) for row in expected(pairs(stored_docs)))
