r"""Near-duplicates by SimHash fingerprints that differ in few bits.

A document's fingerprint has a bit set where over half of its word shingles'
hashes have it set.  Documents are near-duplicates when their fingerprints
differ in at most ``MAX_DISTANCE`` bits, and groups are connected components.

Candidates come from a generalised pigeonhole.  The bits are dealt to parts,
correlated bits together, and every part has a distance of its own, such that
fingerprints within the whole distance are within that distance in some part.
Which part gets how much is chosen by dynamic programming on the candidates that
the fingerprints' own values would give.  Fingerprints with company in some part
go on.

Near fingerprints are verified without comparing pairs.  Two of them differ in
at most two bits exactly if they have a common neighbour: a value that is one
bit or none away from both.  At most 65 fingerprints surround a value, so groups
stay small however many near copies there are.  The same holds for any even
distance and neighbours half of it away.

A text without words has fingerprint zero and is linked like any other.  Rows
with the same id are linked by their texts alone; a NULL id is never a group's
smallest unless it has no other.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.common import staged, text_function
from orderlake.llm.components import component_labels

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_BLOCK = 100_000
_LANES = np.uint64(0x0101010101010101)


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """In how many hashes each bit is set, lowest bit first."""
    counts = np.zeros((8, 8), np.int64)
    starts = np.arange(0, len(hashes), 255)
    for shift in range(8):
        lanes = (hashes >> np.uint64(shift)) & _LANES
        sums = np.add.reduceat(lanes, starts)
        counts[:, shift] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's shingles of ``width`` words, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    body = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(body, np.uint8) == 32)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(body)][min(width, len(words)) - 1:]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(ends), _BLOCK):
        counts += _bit_counts(np.array([
            digest(body[a:b], 42) for a, b in zip(starts[at:at + _BLOCK], ends[at:at + _BLOCK])],
            np.uint64))
    bits = np.packbits(counts * 2 > len(ends), bitorder="little")
    return int(bits.view(np.int64)[0])


def _fingerprinter(width: int):
    return lambda texts: [(fingerprint(text, width),) for text in texts]


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, a hash of the text as ``body``, and ``simhash`` of every document."""
    find = text_function(_fingerprinter, "simhash long", width)
    return (docs.select("doc_id", F.xxhash64("text").alias("body"), find("text").alias("found"))
            .select("doc_id", "body", "found.simhash"))


def agreement(values: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how far each two bits are from being independent."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch["simhash"].to_numpy(np.int64).view(np.uint8), bitorder="little")
            bits = bits.reshape(-1, BITS).astype(np.float32)
            total, both = total + len(bits), both + bits.T @ bits
        yield pd.DataFrame({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), total)})

    cells = (values.select("simhash").mapInPandas(count, "cell int, n double")
             .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    table = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        table[cell] = n
    total = int(table[-1])
    share = table[:-1].reshape(BITS, BITS) / max(total, 1)
    single = np.diag(share)
    return total, np.abs(share - np.outer(single, single))


def correlated_parts(bound: np.ndarray, parts: int) -> list[list[int]]:
    """Deals the bits to parts of equal width, each bit to the part it depends on most."""
    left, dealt = list(range(BITS)), []
    for k in range(parts, 0, -1):
        part = [left.pop(0)]
        while len(part) < -(-(len(left) + len(part)) // k):
            part.append(left.pop(int(np.argmax([bound[i, part].sum() for i in left]))))
        dealt.append(part)
    return dealt


def _ball(bits: list[int], radius: int) -> list[int]:
    """Everything that differs from zero in at most ``radius`` of the bits, as signed numbers."""
    flips = {sum(1 << b for b in chosen) for r in range(radius + 1) for chosen in combinations(bits, r)}
    return sorted(flip - (1 << BITS) if flip >> (BITS - 1) else flip for flip in flips)


def _masked(bits: list[int]) -> Column:
    mask = sum(1 << b for b in bits)
    return F.col("simhash").bitwiseAND(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask))


def plan_parts(values: DataFrame, distance: int) -> list[tuple[list[int], int]]:
    """Parts of the bits with the distance to search in each, at the least estimated cost.

    Distances d of the parts must add up so that their sum of d + 1 is the whole
    distance + 1; a part with none is left out.  A part's cost is the keys it
    takes and, for fingerprints that would have company there, their neighbours.
    """
    total, bound = agreement(values)
    best: tuple[float, list] = (float("inf"), [])
    for parts in range(min(2, distance + 1), distance + 2):
        dealt = correlated_parts(bound, parts)
        distinct = values.agg(*[F.approx_count_distinct(_masked(bits)) for bits in dealt]).head()
        plans = {0: (0.0, [])}
        for bits, n in zip(dealt, distinct):
            extended: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in plans.items():
                for units in range(distance + 2 - used):
                    keys = len(_ball(bits, units - 1)) if units else 0
                    company = min(total, keys * max(total - n, 0))
                    plan = (cost + keys * total + (BITS + 1) * company,
                            chosen + [(bits, units - 1)] * bool(units))
                    if used + units not in extended or plan < extended[used + units]:
                        extended[used + units] = plan
            plans = extended
        best = min(best, plans[distance + 1])
    return best[1]


def near_links(values: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links that connect all distinct fingerprints at most ``distance`` bits apart, an even number."""
    if distance % 2:
        raise ValueError("the distance must be even")
    keys = None
    for number, (bits, radius) in enumerate(plan_parts(values, distance)):
        flips = F.array(*[F.lit(flip).cast("long") for flip in _ball(bits, radius)])
        part = (values.select("simhash", F.lit(number).alias("part"), F.explode(flips).alias("flip"))
                .select("simhash", "part", _masked(bits).bitwiseXOR(F.col("flip")).alias("key")))
        keys = part if keys is None else keys.unionByName(part)
    # Two fingerprints that meet by chance are told apart at once.
    crowded = (keys.groupBy("part", "key")
               .agg(F.count("*").alias("n"), F.min("simhash").alias("low"), F.max("simhash").alias("high"))
               .filter((F.col("n") > 2) | (F.col("n") == 2) & (
                   F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= distance))
               .select("part", "key"))
    company = keys.join(crowded, ["part", "key"], "left_semi").select("simhash").distinct()

    flips = F.array(*[F.lit(flip).cast("long") for flip in _ball(list(range(BITS)), distance // 2)])
    around = (company.select("simhash", F.explode(flips).alias("flip"))
              .select("simhash", F.col("simhash").bitwiseXOR(F.col("flip")).alias("neighbour")))
    hub = F.min("simhash").over(Window.partitionBy("neighbour"))
    apart = F.bit_count(F.col("simhash").bitwiseXOR(F.col("hub")))
    return (around.select("simhash", hub.alias("hub"))
            .filter(apart.between(1, distance)).distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``body``, ``simhash``, ``label`` and ``component_id``.

    ``label`` names the group, ``component_id`` is the smallest id in it, and
    ``body`` is a hash of the text, which tells rows with the same id apart.
    """
    rows = staged(spark, fingerprints(docs, width), "fingerprints")
    values = staged(spark, rows.groupBy("simhash").agg(F.min("doc_id").alias("least_id")), "fingerprints")
    labels = component_labels(spark, near_links(values.select("simhash"), distance))
    groups = (values.join(labels.withColumnRenamed("node", "simhash"), "simhash", "left")
              .select("simhash", "least_id", F.coalesce("label", "simhash").alias("label")))
    least = groups.groupBy("label").agg(F.min("least_id").alias("component_id"))
    groups = staged(spark, groups.join(least, "label").select("simhash", "label", "component_id"), "groups")
    return rows.join(groups, "simhash").select("doc_id", "body", "simhash", "label", "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, width: int = SHINGLE_WORDS,
                      distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``docs`` without near copies: the smallest id of each group stays.

    Of rows with that id one text stays; rows equal in both are one document.
    """
    chosen = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "body")).alias("kept")
    kept = (near_duplicates(spark, docs, width, distance).groupBy("label").agg(chosen)
            .select(F.col("kept.doc_id").alias("kept_id"), F.col("kept.body").alias("kept_body")))
    return docs.join(kept.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("kept_id"))
                     & (F.xxhash64("text") == F.col("kept_body")), "left_semi")
