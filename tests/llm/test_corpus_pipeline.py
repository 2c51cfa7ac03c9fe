"""Test that each stage's output propagates to the next. The documents and email address are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from riskframe.sources.workspace import materialize
from tests.llm import corpora


def run_stages(spark, docs) -> list[list]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        output_df = materialize(stage(spark, docs, ""))
        assert name == "packing" or output_df.dtypes == docs.dtypes
        results.append((docs := output_df).collect())
    return results


def test_stages_filter_deduplicate_pseudonymize_and_pack_with_edge_cases(spark):
    texts = {100 + n: corpora.generate_text(100 + n, 400) for n in range(40)}
    passage = corpora.generate_text(1_000, 70)
    texts[200], texts[201] = texts[100], texts[101].capitalize()
    texts[102], texts[103] = f"{texts[102]}\n{passage}", f"{passage}\n{texts[103]}"
    texts[104] += " kalo@miren.example"
    texts[202] = "kalo mi ren " * 40
    rows = [
        *corpora.make_edge_case_rows(20_000),
        *((doc_id, text, "xx") for doc_id, text in texts.items()),
    ]
    docs = corpora.with_conflicting_columns(corpora.create_documents_df(spark, rows))
    docs = docs.withColumns({"n_chars": length("text").cast("long"), "kept": lit(7)})
    filtered, deduped, passage_deduped, pseudonymized, packed = run_stages(spark, docs)

    assert {row.doc_id for row in filtered} == {7, 9, 10, None, *texts} - {202}
    assert {row.doc_id for row in deduped} == {row.doc_id for row in filtered} - {
        200,
        201,
    }
    assert (
        len(deduped) == len(filtered) - 3 == len(passage_deduped) == len(pseudonymized)
    )
    final_texts = {row.doc_id: row.text for row in pseudonymized}
    assert {
        doc_id for doc_id in range(100, 140) if final_texts[doc_id] != texts[doc_id]
    } == {102, 103, 104}
    assert (
        final_texts[102] + passage == texts[102]
        and passage + final_texts[103] == texts[103]
    )
    assert "kalo@miren" not in final_texts[104] and "@" in final_texts[104]
    assert all((row.n_chars, row.kept) == (len(row.text), 7) for row in pseudonymized)
    corpora.assert_conflicting_columns_preserved(pseudonymized)
    assert sum(chunk.start == 0 for chunk in packed) == len(pseudonymized)


def test_stages_handle_empty_corpus(spark):
    assert run_stages(spark, corpora.create_documents_df(spark, [])) == [[]] * 5


@pytest.mark.parametrize(
    "stage",
    [corpus_pipeline.cut_repeated_passages, corpus_pipeline.replace_personal_data],
)
def test_rewriting_stages_preserve_null_and_empty_texts(spark, stage):
    output_df = stage(spark, corpora.create_documents_from_texts(spark, [None, ""]), "")
    assert [row.text for row in output_df.orderBy("doc_id").collect()] == [None, ""]


def test_run_writes_intermediate_outputs(spark, small_dir, tmp_path):
    packed = corpus_pipeline.run(spark, small_dir, str(tmp_path))
    row_counts = [
        spark.read.parquet(f"{tmp_path}/{name}.parquet").count()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert 200 > row_counts[0] > row_counts[1] >= row_counts[2] == row_counts[3] > 100
    assert packed.filter("start = 0").count() == row_counts[3]
