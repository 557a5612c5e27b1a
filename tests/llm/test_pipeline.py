"""The corpus pipeline over the small tables."""

import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names
        docs = kept.checkpoint()
        counts.append(docs.count())
    assert counts[1] >= 0.95 * counts[0] and counts[3] < counts[2] < counts[1]
    packed = corpus_pipeline.sequence_packing(spark, docs, folder)
    assert packed.where("start = 0").count() == counts[4]


def test_stages_take_odd_rows(spark):
    """Rows made up for this test: nulls everywhere, empty and very long texts, repeated rows, a further column."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    good = " ".join(f"the word{i} with{i} that" for i in range(40))
    rows = [(1, good, "en", "a", 1), (1, good, "en", "a", 1), (None, good + " of with", None, None, None), (2, None, None, None, None),
            (3, "", "en", "a", 0), (4, " ".join(f"the place{i} of{i} this" for i in range(20_000)), "en", None, 9)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n int").repartition(3)
    for docs, least in ((odd, 1), (odd.where("false"), 0)):
        for _, stage in corpus_pipeline.STAGES[:4]:
            kept = stage(spark, docs, folder)
            assert kept.columns == docs.columns
            docs = kept.checkpoint()
            assert docs.count() >= least and docs.where("coalesce(text, '') = ''").isEmpty()
        assert corpus_pipeline.sequence_packing(spark, docs, folder).count() >= least
