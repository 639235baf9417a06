"""Test the pipeline end to end on a corpus that exercises all five stages."""

import pytest
from pyspark.sql.functions import expr, length

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    documents,
    replace_random_words,
    random_text,
)
from tests.llm.test_packing import count_valid_sequences
from wardsight.runtime import create_literal_df

QUESTION = random_text("question", 30)


def run_pipeline_on_rows(spark, work_dir, rows):
    lang_col = expr("CASE WHEN doc_id < 100 THEN 'aa' WHEN doc_id < 200 THEN 'bb' END")
    docs = documents(spark, rows).withColumns(
        {"lang": lang_col, "n_chars": length("text").cast("long")}
    )
    docs.write.parquet(f"{work_dir}/documents.parquet")
    create_literal_df(
        spark, [(1, QUESTION)], "item_id long, text string"
    ).write.parquet(f"{work_dir}/benchmark.parquet")
    packed_df = corpus_pipeline.run(spark, str(work_dir), f"{work_dir}/out")
    stage_dfs = [
        spark.read.parquet(f"{work_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    return [df.collect() for df in stage_dfs], packed_df.collect()


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(i, random_text(i, 80)) for i in range(20)]
    clean_rows += [(i, random_text(i, 80, ["да", "не", "то"])) for i in range(100, 120)]
    dirty_rows = [
        (50, "1 + 1"),
        (51, replace_random_words(random_text(3, 80), 0, 1)),
        (52, QUESTION),
    ]
    # This token is a fake credential.
    dirty_rows += [(53, f"{random_text(53, 9)} token=madeup12345")]
    stage_outputs, packed_rows = run_pipeline_on_rows(
        spark, tmp_path, clean_rows + dirty_rows + EDGE_CASE_DOCUMENTS
    )
    known_lang_ids, deduped_ids, decontaminated_ids, redacted_ids = (
        {row.doc_id for row in rows} for rows in stage_outputs
    )
    assert not known_lang_ids & {50, 1001, 1002, 1003}
    assert (
        known_lang_ids - deduped_ids,
        deduped_ids - decontaminated_ids,
        decontaminated_ids - redacted_ids,
    ) == ({51}, {52}, set())
    assert [row.doc_id for row in stage_outputs[1]].count(1009) == 1
    final_docs = {row.doc_id: row for row in stage_outputs[3]}
    assert all(final_docs[doc_id].text == text for doc_id, text in clean_rows)
    assert final_docs[53].text == f"{random_text(53, 9)} [REDACTED]" and final_docs[
        53
    ].n_chars == len(final_docs[53].text)
    assert sum(row.piece == 0 for row in packed_rows) == len(stage_outputs[3])
    count_valid_sequences(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 4096
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_fully_filtered_input_produces_empty_output(spark, tmp_path, rows):
    assert run_pipeline_on_rows(spark, tmp_path, rows) == ([[]] * 4, [])
