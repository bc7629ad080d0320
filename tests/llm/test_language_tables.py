"""Language identification on tables without labels, without rows and with a very long text."""

from __future__ import annotations

from bioflow.llm.language import fit, identified_documents, identify

SCHEMA = "doc_id long, text string, lang string, score string"


def test_tables_without_labels(spark, tmp_path):
    docs = spark.createDataFrame([(i, "some words", None, "") for i in range(9)] + [(None, None, "en", "")], SCHEMA)
    for name, rows in (("unlabelled", docs), ("empty", docs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = identified_documents(spark, f"{tmp_path}/{name}").collect()
        assert len(found) == rows.count() and {(r["lang_pred"], r["score"]) for r in found} <= {("und", 0.0)}


def test_long_and_repeated_texts(spark):
    rows = [(i, f"the cat and the dog {i}", "en", "") for i in range(20)]
    rows += [(100 + i, f"der Hund und die Katze {i}", "de", "") for i in range(20)]
    labelled = spark.createDataFrame(rows, SCHEMA)
    model = fit(labelled, per_language=5)
    asked = [(1, "the dog and the cat " * 100_000, "", ""), (1, "die Katze und der Hund", "", ""), (2, "12 34", "", "")]
    assert sorted((r["doc_id"], r["lang_pred"]) for r in identify(spark.createDataFrame(asked, SCHEMA), model).collect()) == [
        (1, "de"), (1, "en"), (2, "und")]
