from tests.llm.corpus import documents, edge_case_texts
from tests.support import assert_matches_sql, row_multiset, data_dir
from worthbook.definitions import load_sql_definition
from worthbook.llm import exact_dedup, queries

SQL = load_sql_definition("exact_duplicates")


def test_matches_sql_on_sample_tables(spark):
    sf_dir = data_dir("sf0.01")
    assert_matches_sql(queries.exact_duplicates(spark, sf_dir), SQL, sf_dir)


def test_matches_sql_on_edge_cases(spark, tmp_path, as_if_large):
    documents(spark, edge_case_texts()).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_sql(
        queries.exact_duplicates(spark, str(tmp_path)), SQL, str(tmp_path)
    )


def test_computes_full_hash_only_when_length_and_prefix_collide(spark):
    texts = ["abcd", "abcd", "abcx", "xbcd", "abcde"]
    marked = exact_dedup.mark_duplicates(documents(spark, list(enumerate(texts))), 2)
    assert row_multiset(
        marked.selectExpr("doc_id", "keep_id", "isnotnull(full_hash)")
    ) == row_multiset(
        [(0, 0, True), (1, 0, True), (2, 2, True), (3, 3, False), (4, 4, False)]
    )


def test_saturated_bitmap_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_BITMAP_WORDS", 1)
    docs = documents(spark, [(doc_id, f"text {doc_id % 150}") for doc_id in range(200)])
    assert row_multiset(exact_dedup.drop_duplicates(docs)) == row_multiset(
        docs.filter("doc_id < 150")
    )
