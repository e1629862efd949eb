"""Tests that each pipeline stage filters out exactly the expected documents from its input."""

import pytest

import corpus_pipeline
from gangway.llm.frames import stored
from gangway.session import create_local_df
from gangway.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    generate_text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_ITEM = f"{generate_text('question', 25)} {generate_text('answer', 5)}"


def write_tables(spark, output_dir, docs, labels, benchmark_items) -> str:
    tables = {
        "documents": with_clashing_columns(
            create_local_df(
                spark, [(*doc, None, None) for doc in docs], DOCUMENTS_SCHEMA
            )
        ),
        "labels": create_local_df(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": create_local_df(
            spark, benchmark_items, "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean = [
        (n, generate_text(n, 120, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    low_quality = [
        (100 + n, generate_text(-n, 80).upper().replace(" ", "!! "), "aa")
        for n in range(20)
    ]
    # "blorp" is a placeholder for a toxic term.
    toxic = [(200 + n, f"{generate_text(n + 0.5, 100)} blorp", "aa") for n in range(20)]
    dropped_by_stage = {
        "quality": [*low_quality, *toxic, (300, None, None), (301, " ", "aa")],
        "language": [(400, "слово и дело " * 30, None), (401, "1 2 3", "aa")],
        "near_duplicates": [
            (500, clean[0][1], "aa"),
            (501, f"{clean[1][1]} more", "bb"),
        ],
        "decontamination": [
            (600, f"{generate_text('before', 90)} {BENCHMARK_ITEM}", "aa")
        ],
    }
    docs = [
        *clean,
        clean[5],
        *(doc for stage_docs in dropped_by_stage.values() for doc in stage_docs),
    ]
    labels = [
        (doc[0], int(doc not in low_quality), int(doc in toxic))
        for doc in clean[9:] + low_quality[3:] + toxic[3:]
    ]
    sf_dir = write_tables(
        spark,
        tmp_path,
        docs,
        [*labels, (0, None, None)],
        [(0, BENCHMARK_ITEM), (1, None)],
    )

    docs_df, remaining_ids = read_table(spark, sf_dir, "documents"), {
        doc[0] for doc in docs
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs_df = docs_df.dtypes, stored(stage(spark, docs_df, sf_dir))
        remaining_ids -= {doc[0] for doc in dropped_by_stage[name]}
        assert docs_df.dtypes == input_dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids, name

    encoded = sorted(corpus_pipeline.run(spark, sf_dir).collect())
    assert [row.doc_id for row in encoded] == [doc[0] for doc in clean]
    assert all(row.round_trip and row.n_pieces > 120 for row in encoded)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS], ids=["empty", "odd"])
def test_keeps_distinct_documents_without_labels_or_benchmark_items(
    spark, tmp_path, texts
):
    docs = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    encoded_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs, [], []))
    assert sorted(row.doc_id for row in encoded_df.collect()) == list(range(len(texts)))
