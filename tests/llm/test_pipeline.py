from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_texts,
    generate_text,
    words,
)
from tests.support import row_multiset, table
from worthbook.llm import queries

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "conversations": "conv_id long, turn long, role string, text string",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    table_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        table(spark, schema, []).write.parquet(f"{table_dir}/{name}.parquet")
    return str(table_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [
        (n, generate_text(n, 150), "en", f"source{n % 4}") for n in range(100, 220)
    ]
    long_text = generate_text(7, 5000)
    # Synthetic text, deliberately corrupted for this test.
    corrupted = (
        300,
        "!! ".join(generate_text(5, 100).upper().split()),
        "en",
        "source0",
    )
    duplicates = [
        (301, long_text),
        (302, long_text.replace(" ", "\n")),
        (303, long_text + " w1"),
    ]
    docs = documents(
        spark,
        [*clean, corrupted, *[(*row, "en") for row in duplicates], *edge_case_texts()],
    )
    labels = table(spark, SCHEMAS["labels"], [(row[0], 1, 0) for row in clean])
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    input_rows, outputs = row_multiset(docs), []
    for stage_index, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{stage_index}")
        docs = spark.read.parquet(f"{tmp_path}/{stage_index}")
        outputs.append(docs.collect())
    filtered, exact_deduped, near_deduped, mixed, _ = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )

    assert all(tuple(row) in input_rows for rows in outputs[:-1] for row in rows)
    assert (
        {300, 5, 6, 7}.isdisjoint(filtered) and filtered[1] == 2 and filtered[302] == 1
    )
    assert exact_deduped[1] == 1 and exact_deduped[302] == 0 and exact_deduped[303] == 1
    assert near_deduped[303] == 0 and all(
        near_deduped[n] == 1 for n in [*range(100, 220), 301]
    )
    assert set(mixed) <= set(near_deduped) and max(mixed[row[0]] for row in clean) == 2
    assert sum(row.n_tokens for row in outputs[4]) == sum(
        len(words(row.text)) for row in outputs[3]
    )


@pytest.mark.parametrize(
    "stage, rows_left",
    [
        (corpus_pipeline.filter_quality, 0),
        (corpus_pipeline.drop_exact_copies, 1),
        (corpus_pipeline.drop_near_copies, 1),
        (corpus_pipeline.mix_sources, 6),
        (corpus_pipeline.pack_batches, 3),
    ],
)
def test_each_stage_handles_duplicate_null_rows(spark, empty_dir, stage, rows_left):
    assert (
        stage(spark, documents(spark, [(None, None)] * 3), empty_dir).count()
        == rows_left
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.threaded_conversations,
        queries.repeated_passages,
        queries.nearest_embeddings,
        queries.language_model_scores,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
