import shutil

import pytest

import corpus_pipeline
from tablewright.llm.queries import read_table

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


@pytest.fixture
def data_dir(frame, sample_dir, tmp_path):
    def write_input_tables(*rows):
        shutil.copyfile(
            f"{sample_dir('0.001')}/benchmark.parquet", tmp_path / "benchmark.parquet"
        )
        documents = frame(
            DOCUMENT_SCHEMA,
            *((*row, "test", len(row[1] or ""), "extra") for row in rows),
        )
        documents.write.parquet(str(tmp_path / "documents.parquet"))
        return str(tmp_path)

    return write_input_tables


def test_applies_every_stage_and_preserves_clean_documents(
    spark, data_dir, sample_rows
):
    english = "the children walked through the wood and thought that they would never find their way home again"
    german = "die Kinder gingen durch den Wald und dachten dass sie nie wieder nach Hause finden würden"
    clean_rows = [
        (1, english, "en"),
        (2, german, "de"),
        (3, "they thought that the wood was their home", None),
    ]
    # The email address is synthetic test data.
    pii_row = (4, "write to the children at kim@mail.example.org", "en")
    rejected_rows = [
        (5, None, "en"),
        (6, "12345 !!!", "de"),
        (7, english.upper(), "en"),
        (8, german + " wohl", "de"),
        clean_rows[0],
    ]
    rejected_rows.append(
        (9, f"{english[::-1]} {sample_rows('benchmark', '0.001')[0]['text']}", "en")
    )

    rows = (
        corpus_pipeline.run(spark, data_dir(*clean_rows, pii_row, *rejected_rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[:3] for row in rows] == [
        *clean_rows,
        (4, "write to the children at [EMAIL]", "en"),
    ]
    assert all(
        row.n_chars == len(row.text) and row.n_tokens == len(row.ids) > 0
        for row in rows
    )
    assert all(row.lossless and row.score == "extra" for row in rows)


def test_empty_table_preserves_schema_until_final_stage(spark, data_dir):
    input_dir = data_dir()
    docs = read_table(spark, input_dir, "documents")
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, input_dir)
        assert result_df.count() == 0
        assert result_df.dtypes == docs.dtypes or name == corpus_pipeline.STAGES[-1][0]
