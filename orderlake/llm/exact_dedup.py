r"""Exact duplicates, by merging sorted runs of text digests as a tree.

Every document gives a digest of its text without white space.  Documents are
dealt to runs; each run keeps one row per digest, in digest order, with the
identifier that stays and the number of copies.  Runs then merge ``FAN_IN`` at a
time until one is left.  A digest brings at most one row per run into a merge,
so a text with any number of copies is never gathered in one place.  Every merge
checks that rows of one digest also agree in length.

Of equal texts the longest original stays, then the smallest id; a NULL id comes
last.  A NULL text counts as empty.  Rows with the same id are rows of their own, and
of equal rows any one stays, so that each group keeps exactly one row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import WHITE_SPACE, staged

FAN_IN = 8
ROUNDS = 3


def without_white_space(text: Column) -> Column:
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def digests(docs: DataFrame) -> DataFrame:
    """Per document, a row number, the digest and length of its squeezed text, and the original's length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.char_length(text).alias("n_chars"),
                        without_white_space(text).alias("squeezed"))
            .select("doc_id", "row", "n_chars", F.unhex(F.sha2("squeezed", 256)).alias("digest"),
                    F.octet_length("squeezed").alias("n_bytes")))


def merge_runs(rows: DataFrame, fan_in: int = FAN_IN, rounds: int = ROUNDS) -> DataFrame:
    """One row per digest: the best row's ``keep_id`` and ``keep_row``, and the ``group_size``."""
    runs = fan_in ** rounds
    merged = rows.select(
        "digest", "n_bytes", F.pmod(F.xxhash64("row"), F.lit(runs)).alias("run"),
        F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"),
                 "doc_id", "row").alias("best"), F.lit(1).cast("long").alias("group_size"))
    for _ in range(rounds + 1):
        merged = (merged.groupBy("digest", "run")
                  .agg(F.min("best").alias("best"), F.sum("group_size").alias("group_size"),
                       F.min("n_bytes").alias("n_bytes"), F.max("n_bytes").alias("most_bytes"))
                  .withColumn("n_bytes", F.when(F.col("n_bytes") == F.col("most_bytes"), F.col("n_bytes"))
                              .otherwise(F.raise_error(F.lit("texts of different length share a digest"))))
                  .drop("most_bytes").withColumn("run", F.expr(f"run div {fan_in}")))
    return merged.select("digest", "n_bytes", F.col("best.doc_id").alias("keep_id"),
                         F.col("best.row").alias("keep_row"), "group_size")


def find_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    rows = staged(spark, digests(docs), "digests")
    groups = staged(spark, merge_runs(rows).filter("group_size > 1"), "copies")
    alone = F.col("group_size").isNull()
    return (rows.join(groups.drop("n_bytes"), "digest", "left")
            .select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (alone | (F.col("row") == F.col("keep_row"))).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))
