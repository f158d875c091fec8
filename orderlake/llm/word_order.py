"""Words of a phrase or a longer passage, found in the words of a text."""

from collections import defaultdict
from dataclasses import dataclass


def places(text_words: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the words of a phrase stand one after another."""
    found, at = [], -1
    while True:
        try:
            at = text_words.index(phrase[0], at + 1)
        except ValueError:
            return found
        if text_words[at:at + len(phrase)] == phrase:
            found.append(at)


@dataclass
class Part:
    """The places of each word, as bits, and how many words there are."""

    places: dict[bytes, int]
    width: int

    @classmethod
    def of(cls, part: list[bytes]) -> "Part":
        places = defaultdict(int)
        for i, word in enumerate(part):
            places[word] |= 1 << i
        return cls(dict(places), len(part))


def in_order(part: Part, passage: list[bytes]) -> int:
    """How many words of a part stand in a passage in the same order.

    The longest common subsequence, with one bit for each word of the part.
    """
    whole = missing = (1 << part.width) - 1
    for word in passage:
        if places := part.places.get(word):
            hit = missing & places
            missing = (missing + hit | missing - hit) & whole
    return part.width - missing.bit_count()
