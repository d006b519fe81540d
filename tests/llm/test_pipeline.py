import math
import os

import numpy as np

import corpus_pipeline
from fleetpulse.llm import toxicity


def test_every_stage_keeps_clean_documents_and_the_columns(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns, name
        assert 0.5 * docs.count() < left.count() <= docs.count(), name
    result = corpus_pipeline.run(spark, folder)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = result.collect()
    assert len(rows) > 0.5 * len(texts) and all(r.text == texts[r.doc_id] and r.token_ids for r in rows)
    assert len({r.text for r in rows}) == len(rows)


def test_drops_every_document_predicted_toxic(spark, docs, tmp_path, monkeypatch):
    table = docs(["some text"])
    for name in ("documents", "labels"):
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    for score, left in ((0.4, 0), (0.2, 1)):
        model = toxicity.ToxicityModel(["blorg"], frozenset(), np.array([math.log(score / (1 - score)), 0, 0, 0, 0]))
        monkeypatch.setattr(toxicity, "fit", lambda *_: model)
        assert corpus_pipeline.without_toxic(spark, table, str(tmp_path)).count() == left
