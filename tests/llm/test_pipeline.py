"""End-to-end corpus pipeline tests. The injected insult and credential are synthetic."""

import pytest

import corpus_pipeline
from tailrace.llm.queries import read_table
from tailrace.sources.scratch import materialize
from tests.llm.corpus import collect_by_doc_id, documents, ids, prose, stored


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.001")


def results(spark, docs, data_dir):
    """Return each stage's output by name, materializing it before passing it to the next stage."""
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, data_dir))
    return stage_outputs


def test_each_stage_affects_only_its_target_documents(spark, data_dir):
    benchmark_text = stored(data_dir, "benchmark")[0]["text"]
    injected_texts = {
        -1: f"{prose(30, 1)}. You are a worthless idiot.",
        -2: prose(3_000, 2) + " one more",
        -3: prose(3_000, 2),
        -4: f"{prose(40, 4)} {benchmark_text}",
        -5: f"{prose(40, 5)} password = correct-horse-1 end",
        -6: prose(100, 6),
    }
    docs = read_table(spark, data_dir, "documents").union(
        documents(spark, list(injected_texts.items()))
    )
    stage_outputs = results(spark, docs, data_dir)
    remaining_ids = {
        name: set(ids(df)) & set(injected_texts) for name, df in stage_outputs.items()
    }
    assert remaining_ids["toxicity"] == {-2, -3, -4, -5, -6}
    assert remaining_ids["near_duplicates"] == {-3, -4, -5, -6}
    assert remaining_ids["decontamination"] == remaining_ids["secrets"] == {-3, -5, -6}
    redacted = collect_by_doc_id(stage_outputs["secrets"])
    assert redacted[-5].text == f"{prose(40, 5)} password = <SECRET> end"
    assert (
        redacted[-5].n_chars == len(redacted[-5].text)
        and redacted[-6].text == injected_texts[-6]
    )
    assert [df.dtypes for df in stage_outputs.values()][:-1] == [docs.dtypes] * 4
    sampled_ids = ids(stage_outputs["mixing"])
    assert set(sampled_ids) < set(redacted) and max(sampled_ids.values()) > 1


def test_all_stages_handle_edge_case_rows(spark, odd_docs, data_dir):
    stage_outputs = results(spark, odd_docs, data_dir)
    assert stage_outputs["secrets"].dtypes == odd_docs.dtypes
    assert ids(stage_outputs["secrets"]) == {
        1: 1,
        4: 1,
        5: 1,
        6: 2,
        None: 2,
        -8: 1,
        9: 1,
        10: 1,
    }
    assert stage_outputs["mixing"].count() > 0 and 1 not in ids(stage_outputs["mixing"])


def test_handles_empty_input_tables(spark, data_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, data_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    corpus_df = corpus_pipeline.run(spark, str(tmp_path))
    assert corpus_df.collect() == [] and corpus_df.columns[-1] == "copy"
