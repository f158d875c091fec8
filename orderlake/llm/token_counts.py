"""Token counts under a unigram vocabulary, without building the tokens.

Each word is scored by the Viterbi recurrence: an Aho-Corasick automaton lists
the vocabulary pieces that end at each character, and every position carries
only its best score and the number of pieces behind it.  Of equally good paths
the one whose last piece is longest stands, as in the tokenizers library's
unigram model; a character outside the vocabulary costs ten below the worst
piece and counts as its UTF-8 bytes.

Words start at each space, which the vocabulary writes as U+2581.  A NULL or
empty text has no tokens.  Texts are counted whole, however long they or their words
are; repeated rows are counted each, and columns other than ids and texts are ignored.
"""

from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from orderlake.llm.common import per_document, read_bytes, text_function

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
#: Characters of different words whose counts a task remembers; longer words are counted each time.
CACHED_CHARACTERS = 3_000_000
LONGEST_CACHED = 100


def read_pieces(model: bytes) -> list[tuple[str, float]]:
    """Pieces and scores of a SentencePiece model, in order of their ids."""
    processor = SentencePieceProcessor(model_proto=model)
    return [(processor.id_to_piece(i), processor.get_score(i)) for i in range(len(processor))]


@lru_cache(maxsize=2)
def _automaton(model: bytes):
    pieces = read_pieces(model)
    automaton = ahocorasick.Automaton()
    for piece, score in pieces:
        automaton.add_word(piece, (len(piece), score))
    automaton.make_automaton()
    return automaton, min(score for _, score in pieces) - UNKNOWN_PENALTY


def count_word(automaton, unknown: float, word: str) -> tuple[int, float]:
    """Pieces in the best split of one word, and its score."""
    best, pieces = [0.0], [0]
    ends = automaton.iter(word)
    end, match = next(ends, (len(word), None))
    for i, character in enumerate(word):
        score, count, single = None, 0, False
        while end == i:
            length, gain = match
            total = best[i + 1 - length] + gain
            if score is None or total > score:
                score, count = total, pieces[i + 1 - length] + 1
            single = single or length == 1
            end, match = next(ends, (len(word), None))
        if not single and (score is None or best[i] + unknown > score):
            score, count = best[i] + unknown, pieces[i] + len(character.encode())
        best.append(score)
        pieces.append(count)
    return pieces[-1], best[-1]


def _counter(model: bytes):
    automaton, unknown = _automaton(model)
    known: dict[str, tuple[int, float]] = {}
    held = 0

    def of_word(word: str) -> tuple[int, float]:
        nonlocal held
        found = known.get(word)
        if found is None:
            found = count_word(automaton, unknown, SPACE + word)
            if len(word) <= LONGEST_CACHED:
                if held > CACHED_CHARACTERS:
                    known.clear()
                    held = 0
                known[word] = found
                held += len(word) + 1
        return found

    def count(text: str | None) -> tuple[int, int, float]:
        if not text:
            return 0, 0, 0.0
        text = text.replace(SPACE, " ")
        words = text.split(" ")
        if not words[0]:
            del words[0]
        found = [of_word(word) for word in words]
        return len(words), sum([f[0] for f in found]), sum([f[1] for f in found])

    return lambda texts: [count(text) for text in texts]


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` and the best split's ``score`` per document.

    ``model`` is the path of a SentencePiece model, whose pieces and scores serve
    as the unigram vocabulary.
    """
    return per_document(docs, text_function(
        _counter, "n_words long, n_tokens long, score double", read_bytes(model)))
