from rows import prose

from corpus_pipeline import one_of_each_class


def test_one_document_of_each_class_stays_whatever_its_id(spark):
    a, b, c, d = (prose(k, 30) for k in range(4))
    rows = [(1, a), (1, a), (2, a + " more"), (3, b), (3, c), (None, c), (None, d), (None, d), (None, None), (4, None)]
    kept = one_of_each_class(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (3, b), (3, c), (None, d), (None, None), (4, None)], key=str)
