"""Memory of tasks that read whole texts does not follow the number of rows."""

import pandas as pd
import pytest

import corpus_pipeline
from emporium.llm import near_dedup
from emporium.session import BATCH_ROWS


@pytest.mark.parametrize("limit, largest", [("10000", 1000), ("0", 1000), ("300", 300)])
def test_stages_hand_few_documents_to_python(spark, docs, limit, largest):
    before = spark.conf.get(BATCH_ROWS)
    try:
        spark.conf.set(BATCH_ROWS, limit)
        corpus_pipeline.tokens(spark, docs, "")
        sizes = spark.range(0, 2500, 1, 1).mapInPandas(lambda batches: (pd.DataFrame({"n": [len(b)]}) for b in batches), "n long")
        assert max(r["n"] for r in sizes.collect()) == largest
    finally:
        spark.conf.set(BATCH_ROWS, before)


def test_signatures_of_many_texts(spark):
    """Made-up texts, more than are signed at once, some without words."""
    texts = [None if i % 3 == 0 else f"Text {i % 7}" for i in range(1201)]
    signed = near_dedup.signatures(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").coalesce(1)).collect()
    assert [(r["doc_id"], r["n_shingles"]) for r in signed] == [(i, int(t is not None)) for i, t in enumerate(texts)]
    assert len({r["fingerprint"] for r in signed}) == 8
