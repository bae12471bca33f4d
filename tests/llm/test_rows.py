from pyspark.sql import functions as F

from tests.llm.corpus import with_conflicting_columns
from tests.support import row_multiset, table
from worthbook.llm.rows import row_key, replicate_rows


def test_replicate_rows_sums_counts_for_duplicate_rows(spark, as_if_large):
    rows_with_counts = [
        (1, "a", 2),
        (1, "a", 1),
        (1, "b", 0),
        (None, None, 1),
        (None, None, 0),
        (0, None, 1),
    ]
    counts_df = table(spark, "doc_id long, text string, times int", rows_with_counts)
    key = row_key("doc_id", "text")
    docs = with_conflicting_columns(counts_df.drop("times"))
    result = replicate_rows(docs, key, counts_df.select(key, "times"), F.col("times"))
    assert result.columns == docs.columns
    assert row_multiset(result.select("doc_id", "text")) == {
        (1, "a"): 3,
        (None, None): 1,
        (0, None): 1,
    }
