"""What the corpus operators share: text functions run in Arrow batches, staged tables."""

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import scratch_dir

#: Rows whose results a text function holds before it hands them on.
ROWS_AT_ONCE = 1000
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: How the byte-level vocabularies split text before they merge bytes.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


def text_function(make: Callable, returns: str, *settings) -> Callable[[Column], Column]:
    """A column function over whole texts, computed in Python a batch at a time.

    ``make(*settings)`` runs once in each task and gives a function from a list
    of texts (NULL as None) to a list of tuples, one field per column of
    ``returns``.  Rows never leave their partition.
    """
    names = [field.split()[0] for field in returns.split(", ")]

    @F.pandas_udf(returns)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        apply = make(*settings)
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                rows = apply([None if t is None or t != t else t for t in batch[at:at + ROWS_AT_ONCE]])
                yield pd.DataFrame({name: pd.Series([row[i] for row in rows], dtype=object)
                                    for i, name in enumerate(names)})

    return run


def per_document(docs: DataFrame, function: Callable[[Column], Column]) -> DataFrame:
    """``doc_id`` and what a text function gives for the document's text."""
    return (docs.select("doc_id", function(F.col("text")).alias("found"))
            .select("doc_id", "found.*"))


def staged(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once to the shared folder and read back.

    Cuts the lineage, so a lost executor costs no recomputation of what came
    before, and gives adaptive execution exact sizes.
    """
    path = f"{scratch_dir(spark, purpose)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    """A vocabulary file's contents, read where the job starts and sent along to the tasks."""
    with open(path, "rb") as file:
        return file.read()
