"""Tests for the corpus pipeline on synthetic data that exercises every stage."""

import pytest

import corpus_pipeline
from grantbook.llm import stages
from tests.llm.corpus import make_documents_df, make_random_text
from tests.support.tables import tuples

FOOTER = "Printed on recycled electrons only"
BENCHMARK_ITEM = make_random_text(100, 40)


def write_corpus(spark, data_dir, rows):
    docs_df = make_documents_df(spark, rows, "lang").selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return docs_df


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input DataFrame, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        return name, lambda spark, docs_df, data_dir: stage(
            spark, stage_inputs.setdefault(name, docs_df), data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer, inputs):
    clean_texts = {i: make_random_text(i, 100) for i in range(1, 5)} | {
        5: make_random_text(5, 20_000)
    }
    texts = clean_texts | {
        1: f"{clean_texts[1]}\n{FOOTER}",
        2: f"{FOOTER}\n{clean_texts[2]}",
        0: FOOTER,
        6: None,
        7: "12 + 34",
        8: f"{clean_texts[3]} and more",
        9: f"{make_random_text(9, 50)} {BENCHMARK_ITEM}",
        None: make_random_text(10, 100),
    }
    rows = [(i, text, None if i == 4 else "xx") for i, text in texts.items()]
    docs_df = write_corpus(spark, tmp_path, [*rows, rows[3]])
    actual = tuples(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids")

    def get_input_doc_ids(stage):
        return sorted({i for (i,) in tuples(inputs[stage], "doc_id")})

    assert all(input_df.dtypes == docs_df.dtypes for input_df in inputs.values())
    assert get_input_doc_ids("line_dedup") == [0, 1, 2, 3, 4, 5, 8, 9]
    assert get_input_doc_ids("near_duplicates") == [1, 2, 3, 4, 5, 8, 9]
    assert get_input_doc_ids("decontamination") == [1, 2, 3, 4, 5, 9]
    assert inputs["bpe_encoding"].where("n_chars != length(text)").isEmpty()
    expected_texts = clean_texts | {2: texts[2]}
    assert sorted(actual) == [
        (i, tokenizer.encode(expected_texts[i]).ids) for i in range(1, 6)
    ]


def test_deduplication_retains_every_group_when_texts_share_an_id(spark, tmp_path):
    first_text = make_random_text(1, 60)
    second_text = make_random_text(2, 60)
    rows = [(1, first_text), (2, first_text), (2, second_text), (3, second_text)]
    deduplicated_df = stages.drop_near_duplicates(
        spark, make_documents_df(spark, rows), str(tmp_path)
    )
    assert sorted(tuples(deduplicated_df, "doc_id", "text")) == sorted(rows[:3])


def test_language_filter_retains_texts_in_unlabeled_corpus(spark, tmp_path):
    texts = {
        1: make_random_text(1, 30),
        2: "日本語",
        3: "12 + 34",
        4: "",
        5: None,
        None: make_random_text(2, 30),
    }
    docs_df = make_documents_df(
        spark, [(i, text, None) for i, text in texts.items()], "lang"
    )
    filtered_df = stages.keep_identified_languages(spark, docs_df, str(tmp_path))
    assert filtered_df.dtypes == docs_df.dtypes
    assert sorted(tuples(filtered_df, "doc_id")) == [(1,), (2,)]
    filtered_df = stages.keep_identified_languages(
        spark, docs_df.drop("lang"), str(tmp_path)
    )
    assert sorted(tuples(filtered_df, "doc_id")) == [(1,), (2,)]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (stages.strip_repeated_lines, [4, 4]),
        (stages.drop_near_duplicates, [1, 2, 3, 4]),
        (stages.drop_contaminated, [1, 2, 3, 4, 4]),
        (stages.tokenize, [1, 2, 3, 4, 4]),
    ],
)
def test_downstream_stages_handle_null_empty_and_duplicate_rows(
    spark, tmp_path, stage, kept
):
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, make_random_text(1, 30)),
        (4, make_random_text(1, 30)),
    ]
    docs_df = write_corpus(spark, tmp_path, rows)
    assert (
        sorted(i for (i,) in tuples(stage(spark, docs_df, str(tmp_path)), "doc_id"))
        == kept
    )


def test_handles_empty_corpus(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert tuples(corpus_pipeline.run(spark, str(tmp_path))) == []
