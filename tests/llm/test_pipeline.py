"""The stages from raw documents to tokens, one after the other, with unusual rows among them."""

from __future__ import annotations

import pytest

import corpus_pipeline
from lexitrace.llm.queries import table


@pytest.fixture(scope="module")
def stages(spark, small_dir):
    """Input and output of every stage, each computed once."""
    docs = table(spark, small_dir, "documents")
    # Made-up rows: nulls everywhere, an empty text, and a repeated row.
    odd = spark.createDataFrame([(None, None, None, None, None), (-1, "", "de", None, 0), (-2, None, None, "web", None)], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.unionByName(odd.select(*[odd[f.name].cast(f.dataType) for f in docs.schema])).unionByName(docs.limit(1)).checkpoint()
    steps = {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, small_dir).checkpoint()
        steps[name], docs = (docs, result), result
    return steps


def test_all_stages_but_the_last_hand_on_documents(stages):
    *filters, last = corpus_pipeline.STAGES
    for name, _ in filters:
        before, after = stages[name]
        assert after.columns == before.columns
        assert after.count() > 0 and after.select("doc_id").subtract(before.select("doc_id")).isEmpty()
    before, tokens = stages[last[0]]
    assert tokens.columns == ["doc_id", "n_tokens", "tokens"] and tokens.count() == before.count()


def test_good_documents_pass_and_copies_do_not(spark, small_dir, stages):
    before, after = stages["quality rules"]
    assert after.where("text IS NULL OR text = ''").isEmpty()
    good = table(spark, small_dir, "labels").where("quality = 1").join(before, "doc_id").where("size(split(trim(text), '\\\\s+')) >= 50")
    assert good.count() > 20 and good.join(after, "doc_id", "left_anti").isEmpty()
    unique = stages["near duplicates"][1]
    assert unique.count() == unique.select("text").distinct().count()


def test_no_documents_pass_through_every_stage(spark, small_dir, stages):
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, stages[name][0].limit(0), small_dir).count() == 0
