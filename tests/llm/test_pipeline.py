from random import Random

import pytest

import corpus_pipeline
from playmart.llm.corpus import document_key, read_table, join_verdicts
from playmart.llm.queries import word_vocabulary
from playmart.sources.scratch import materialize
from tests.helpers import sort_rows, rows
from tests.llm.samples import EDGE_CASE_ROWS, create_documents_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


def count_total_words(docs) -> int:
    return sum(len((text or "").encode().split()) for _, text in docs)


def test_stages_filter_injected_documents_then_mix_and_tokenize(spark, corpus_dir):
    corpus_df = read_table(spark, corpus_dir, "documents")
    high_quality_df = corpus_df.join(
        read_table(spark, corpus_dir, "labels").filter("quality = 1"), "doc_id"
    )
    lines = [
        line
        for (text,) in rows(high_quality_df, "text")
        for line in text.split("\n")
        if "|" not in line
    ]
    clean_text = "\n".join(
        Random(0).sample([line for line in lines if line.endswith(".")], 25)
    )
    injected_texts = [
        clean_text,
        clean_text.replace(" ", "### "),
        clean_text.replace(" ", "\t", 1),
        clean_text + " And so.",
    ]
    input_rows = rows(corpus_df)
    input_rows += [
        (doc_id, text, "en", "src1", len(text))
        for doc_id, text in enumerate(injected_texts, 5000)
    ]
    docs_df = create_documents_df(spark, input_rows, SCHEMA)
    outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs_df, corpus_dir))
        assert result_df.dtypes == docs_df.dtypes
        docs_df = result_df
        outputs.append(rows(docs_df, "doc_id", "text"))
    retained_ids = [
        [doc_id for doc_id, _ in output if doc_id >= 5000] for output in outputs[:3]
    ]
    assert retained_ids == [[5000, 5002, 5003], [5000, 5003], [5000]]
    assert (
        len(input_rows) * 0.7
        < len(outputs[2])
        < len(outputs[1])
        < len(outputs[0])
        < len(input_rows)
    )
    assert outputs[3] != outputs[2] and count_total_words(outputs[3]) == pytest.approx(
        count_total_words(outputs[2]), abs=10
    )
    encode = word_vocabulary().encoder()
    tokens = rows(
        corpus_pipeline.tokenize(spark, docs_df, corpus_dir), "doc_id", "token_ids"
    )
    assert tokens == sort_rows(
        (doc_id, encode(text).tolist()) for doc_id, text in outputs[3]
    )


@pytest.mark.parametrize(
    "name, expected",
    [
        ("quality", [9004, 9005, 9005, 9006, 9007, None]),
        ("exact_dedup", [9003, 9004, 9005, 9005, 9006, 9007, None]),
        ("near_dedup", [9001, 9002, 9003, 9004, 9005, 9005, 9006, 9007, None]),
        ("mix", [9004, 9004, 9005, 9005, 9006, 9007, None]),
        ("tokenize", [9001, 9002, 9003, 9004, 9004, 9005, 9005, 9006, 9007, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, corpus_dir, name, expected
):
    docs_df = create_documents_df(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMA
    )
    assert [
        doc_id for (doc_id,) in rows(STAGES[name](spark, docs_df, corpus_dir), "doc_id")
    ] == expected
    assert STAGES[name](
        spark, create_documents_df(spark, [], SCHEMA), corpus_dir
    ).isEmpty()


def test_join_verdicts_shuffles_documents_once(spark, corpus_dir, large_plans, capsys):
    docs_df = read_table(spark, corpus_dir, "documents")
    join_verdicts(docs_df, materialize(docs_df.select(document_key()))).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_run_pipeline_cleans_up_intermediate_outputs(spark, data_dir, tmp_path):
    spark.sparkContext.setLocalProperty("playmart.scratch.scope", str(tmp_path))
    try:
        result_df = corpus_pipeline.run_pipeline(spark, str(data_dir / "sf0.001"))
    finally:
        spark.sparkContext.setLocalProperty("playmart.scratch.scope", None)
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens"]
    assert result_df.filter("n_tokens > 0").count() == result_df.count() > 100
    assert len(list(tmp_path.iterdir())) == 1
