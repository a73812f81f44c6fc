from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from huddle.llm import common
from huddle.llm.common import ROW, number_by_file, stored


def test_stages_pass_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stored(stage(spark, docs, small_dir), "stage")
        assert after.schema.names == docs.schema.names, name
        if name != "source mix":
            assert after.exceptAll(docs).isEmpty()
        docs = after
        sizes.append(docs.count())
    assert sizes[1] > sizes[2] >= sizes[3] > 0
    packed = corpus_pipeline.pack_sequences(spark, docs, small_dir)
    assert packed.where("start = 0").count() == docs.count()


def test_odd_and_no_rows(spark, odd_docs, no_docs, tmp_path):
    for docs, n in ((odd_docs, "odd"), (no_docs, "none")):
        docs.write.parquet(f"{tmp_path}/{n}/documents.parquet")
        assert (corpus_pipeline.run(spark, f"{tmp_path}/{n}").count() > 0) == (n == "odd")


def test_unlabelled_documents_stay_if_they_have_letters(spark, odd_docs):
    unlabelled = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    stay = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert stay.columns == odd_docs.columns
    assert sorted(r["doc_id"] or 0 for r in stay.collect()) == [0, 1, 1, 6, 7, 8, 9]


def test_stages_number_rows_without_another_copy_of_the_texts(spark, odd_docs, monkeypatch):
    docs, labels = stored(odd_docs, "docs"), []
    assert len(docs.inputFiles()) > 1
    assert number_by_file(docs).select(ROW).distinct().count() == docs.count()
    monkeypatch.setattr(common, "stored", lambda df, label: labels.append(label) or stored(df, label))
    for _, stage in corpus_pipeline.STAGES[1:4]:
        stage(spark, docs, "")
    assert labels and "rows" not in labels
