r"""Secrets in texts: keys given by their form, and random strings given by token efficiency.

Three kinds have a fixed form: a value assigned to a password-like name
(``assign``), an access key id (``access``) and a long hexadecimal run
(``hex``).  A fourth kind (``random``) is found by how badly a tokenizer's
vocabulary compresses it: words of any language need few tokens for their
length, random strings many.  Digests, UUIDs and plain numbers are left out of
that test, as they are random-looking but no secrets.  Strings of letters, also in
groups or with a few final digits, are mostly names and long words.  Their runs of letters
must be compressed worse than other strings, by each of several vocabularies, as one for
English takes words of other languages for random.

A NULL text counts as empty.  Positions are code points, the end exclusive.  Texts are
searched whole, whatever their length; repeated rows give repeated results, and columns
other than ``doc_id`` and ``text`` are ignored.
"""

import base64
import re
from functools import lru_cache

import tiktoken
from pyspark.sql import DataFrame

from orderlake.llm.common import SPLIT_PATTERN, per_document, read_bytes, text_function

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                      r"""([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "random")
SHORTEST_VALUE = 12

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Digests by their usual lengths, UUIDs, and strings without letters.
KNOWN = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                   r"|[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
                   r"|[^a-z]*)", re.IGNORECASE)
#: What names and words look like.
NAME = re.compile(r"[^0-9]*|[a-z_/=-]+[0-9]{1,4}", re.IGNORECASE)
LETTERS = re.compile(r"[a-z]+", re.IGNORECASE)
#: Shorter runs are the particles and abbreviations of names; they don't count.
SHORTEST_RUN = 3
#: Letters that the runs of a random string have in sum at least.
LEAST_LETTERS = 12
CHARACTERS_PER_TOKEN = 2.2
#: The same for letters alone.  Long compound words have 2 or more, random letters mostly less.
LETTERS_PER_TOKEN = 2.1


@lru_cache(maxsize=4)
def load_ranks(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def _scanner(ranks: list[bytes], most: float, most_letters: float):
    encodings = [load_ranks(r) for r in ranks]

    def tokens(strings: list[str]) -> int:
        """Tokens that the strings take under the vocabulary that suits them best."""
        return min(sum(len(encoding.encode_ordinary(s)) for s in strings) for encoding in encodings)

    def is_random(candidate: str) -> bool:
        if KNOWN.fullmatch(candidate):
            return False
        if NAME.fullmatch(candidate):
            # Words in capitals are as long as in small letters, but vocabularies know few of them.
            runs = [run.lower() if run.isupper() else run for run in LETTERS.findall(candidate)
                    if len(run) >= SHORTEST_RUN]
            n_letters = sum(map(len, runs))
            return n_letters >= LEAST_LETTERS and n_letters < most_letters * tokens(runs)
        return len(candidate) < most * len(encodings[0].encode_ordinary(candidate))

    def scan(text: str | None) -> tuple[list[dict]]:
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text)
                 if len(m[2]) >= SHORTEST_VALUE]
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
        found += [(m.start(), 3, m.end()) for m in CANDIDATE.finditer(text) if is_random(m[0])]
        return ([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)],)

    return lambda texts: [scan(text) for text in texts]


def find_secrets(docs: DataFrame, ranks: list[str],
                 characters_per_token: float = CHARACTERS_PER_TOKEN,
                 letters_per_token: float = LETTERS_PER_TOKEN) -> DataFrame:
    """``doc_id`` and ``secrets``: kind, start and end of each, by start, then kind.

    ``ranks`` are the paths of tiktoken rank files.  A candidate with fewer characters
    per token of the first one than ``characters_per_token`` is reported as random; one of
    letters, if it has fewer than ``letters_per_token`` under each.
    """
    return per_document(docs, text_function(
        _scanner, "secrets array<struct<kind:string,start:int,end:int>>",
        [read_bytes(path) for path in ranks], characters_per_token, letters_per_token))
