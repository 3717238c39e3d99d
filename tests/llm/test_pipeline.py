import pytest

from corpus_pipeline import STAGES, encode, keep_one_of_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXT = "A first paragraph about the harbour and the boats that lay there in the winter of that year. "


def rows():
    other = lambda i: " ".join(f"{'abcdefghij'[i % 10]}{w}{'klmnopqrst'[k % 7]}" for k, w in enumerate(TEXT.split() * 5))
    docs = [(i, other(i), "en", "web", 400) for i in range(1, 9)]
    return [*docs, docs[0], docs[0], (1, docs[1][1], "en", "web", 1), (None, docs[0][1], None, None, None), (None, TEXT * 6, "en", "s", 5), (None, TEXT * 6, "en", "s", 5),
            (90, None, None, None, None), (91, "", "en", "", 0)]


def test_one_row_of_each_group_stays(spark):
    found = keep_one_of_near_duplicates(spark, spark.createDataFrame(rows(), SCHEMA), "")
    texts = [(r.doc_id, r.text) for r in found.collect()]
    assert len(texts) == len({t for _, t in texts}) == 10  # no text twice; NULL and empty texts are alike
    assert {i for i, _ in texts} == {1, *range(3, 9), 90, None} and found.columns == ["doc_id", "text", "lang", "source", "n_chars"]


@pytest.mark.parametrize("name, stage", STAGES)
def test_stages_take_odd_and_empty_tables(spark, name, stage):
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = stage(spark, docs, "")
    assert found.count() > 0
    assert stage(spark, docs.limit(0), "").count() == 0
    if name != STAGES[-1][0]:
        assert found.columns == docs.columns


def test_texts_are_encoded_and_decoded_in_one_pass(spark):
    found = encode(spark, spark.createDataFrame(rows(), SCHEMA), "")
    assert all(r.exact and r.n_tokens == len(r.ids) for r in found.collect())
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
