import numpy as np
from text_rows import store
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.llm import queries
from runledger.llm.common import table
from runledger.llm.quality import fit, keep_good, score_quality

LABELS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("quality", T.IntegerType())])


def test_held_out_accuracy(spark, folder):
    """Balanced accuracy on labelled documents whose labels were not learned from."""
    scored = queries.document_quality(spark, folder)
    assert scored.count() == table(spark, folder, "documents").count()
    rows = scored.where("held_out").join(table(spark, folder, "labels"), "doc_id").toPandas()
    right = rows.predicted == rows.quality
    assert np.mean([right[rows.quality == q].mean() for q in (0, 1)]) > 0.85
    assert rows.score.between(0, 1).all()


def test_odd_rows(spark, odd_docs, tmp_path):
    labels = store(spark, tmp_path, [(k, k % 2) for k in range(18)] + [(3, None), (None, 1), (3, 0)], LABELS, "labels")
    rows = score_quality(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r.score <= 1 for r in rows)
    assert keep_good(odd_docs, labels).columns == odd_docs.columns


def test_empty(spark, no_docs, tmp_path):
    none = store(spark, tmp_path, [], LABELS, "labels")
    assert score_quality(no_docs, none).count() == 0


def test_temperature_calibrates():
    """Labels flipped at random bound the confidence that scores may show."""
    random = np.random.default_rng(1)
    x = random.normal(size=(4000, 5))
    y = ((x[:, 0] > 0) ^ (random.random(4000) < 0.2)).astype("f8")
    scores = fit(x, y).score(random.normal(size=(2000, 5)) + [3, 0, 0, 0, 0])
    assert 0.7 < scores.mean() < 0.92
