"""Each stage of the corpus pipeline on odd rows beside stored documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

from .conftest import odd_texts, sorted_rows

#: Columns of the caller's that bear names used inside the stages.
CLASHING = ["body", "bitmap", "words", "all_lines", "kept_text", "simhash", "component_id", "language", "found", "ids"]


@pytest.fixture(scope="module")
def docs(spark, stored_docs):
    """The stored documents, then made-up odd ones: NULLs in any column, blanks, long texts, repeated rows."""
    rows = [(100_000 + i, text, None, "odd", None) for i, text in enumerate(odd_texts())]
    rows += [rows[-5], (None, "the river and the stone", None, None, None)]
    odd = spark.createDataFrame(rows, stored_docs.schema)
    return stored_docs.union(odd).withColumns({c: F.lit(c) for c in CLASHING}).cache()


def whole(df):
    return sorted_rows(df.select(*pipeline.COLUMNS).collect())


def test_language_stage_keeps_known_languages_unchanged(spark, docs, stored_dir):
    kept = whole(pipeline.keep_known_languages(spark, docs, stored_dir))
    assert set(kept) <= set(whole(docs)) and all(text and text.strip() for _, text, *_ in kept)
    english = {row[0] for row in whole(docs.filter("lang = 'en' AND n_chars > 200"))}
    assert len(english & {row[0] for row in kept}) >= 0.95 * len(english)


def test_line_stage_keeps_every_document_and_the_first_of_shared_lines(spark, docs, stored_dir):
    found = pipeline.drop_shared_lines(spark, docs, stored_dir)
    assert found.columns == pipeline.COLUMNS
    before, after = whole(docs), whole(found)
    assert sorted(map(repr, ((row[0], row[2], row[3]) for row in before))) == sorted(
        map(repr, ((row[0], row[2], row[3]) for row in after)))
    shared = "A line that Many documents share, École."
    places = [i for i, text, *_ in after for line in text.split("\n") if line.strip() in (shared, shared.replace("Many", "many"))]
    assert len(places) == 1
    assert all(n == len(text) for _, text, _, _, n in after)


def test_near_copy_stage_keeps_one_of_each_group(spark, docs, stored_dir):
    kept = whole(pipeline.keep_one_near_copy(spark, docs, stored_dir))
    texts = [text for _, text, *_ in kept]
    assert set(kept) <= set(whole(docs)) and len(kept) < docs.count()
    # Rows equal in id and text are one document.
    assert len(set(texts)) == len({row[:2] for row in kept})


def test_benchmark_stage_drops_exactly_documents_with_an_item(spark, docs, stored_dir):
    items = [row.text for row in spark.read.parquet(f"{stored_dir}/benchmark.parquet").collect()]
    kept = whole(pipeline.drop_benchmark_leaks(spark, docs, stored_dir))
    dropped = {row[0] for row in whole(docs)} - {row[0] for row in kept}
    assert dropped and {i for i, text, *_ in whole(docs) if any(item in (text or "") for item in items)} <= dropped
    assert not any(i is None or i >= 100_000 for i in dropped)


def test_encoding_stage_gives_texts_back(spark, docs, stored_dir):
    found = pipeline.encode(spark, docs, stored_dir)
    assert sorted_rows(found.select("doc_id", "text").collect()) == sorted_rows(
        (row[0], row[1] or "") for row in whole(docs))
    assert found.filter("n_tokens != size(ids) OR (n_tokens = 0) != (text = '')").count() == 0


@pytest.mark.parametrize("name,stage", pipeline.STAGES, ids=[name for name, _ in pipeline.STAGES])
def test_stages_take_empty_tables_and_textless_documents(spark, docs, stored_dir, name, stage):
    assert stage(spark, docs.limit(0), stored_dir).count() == 0
    textless = docs.withColumn("text", F.lit(None).cast("string")).limit(3)
    assert stage(spark, textless, stored_dir).count() in {"language ID": [0], "SimHash near-dedup": [1]}.get(name, [3])
