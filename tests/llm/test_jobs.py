"""End-to-end tests for the jobs and the corpus pipeline."""

from __future__ import annotations

import hashlib
import random
import shutil

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import assert_matches_sql, collect_dicts, collect_tuples
from tests.llm import made_up
from tillhouse.llm import __main__ as command
from tillhouse.llm import jobs, sql
from tillhouse.llm.corpus import DOCUMENT_COLUMNS, read_table, work_table
from tillhouse.operators.frames import create_small_df

REFERENCE_SQL = {
    jobs.exact_dedup: sql.EXACT_DUPLICATE_GROUPS,
    jobs.substring_dedup: sql.REPEATED_PASSAGES,
    jobs.decontamination: sql.BENCHMARK_HITS,
}


@pytest.fixture(scope="module")
def no_documents(spark, sample, tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("no_documents")
    for name in ("documents", "labels", "conversations"):
        read_table(spark, sample, name).limit(0).write.parquet(
            f"{dataset_dir}/{name}.parquet"
        )
    shutil.copy(f"{sample}/benchmark.parquet", dataset_dir)
    return str(dataset_dir)


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample, job):
    assert_matches_sql(job(spark, sample), sample, REFERENCE_SQL[job])


@pytest.mark.parametrize(
    "job", [*jobs.JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_no_rows(spark, no_documents, job):
    assert collect_dicts(job(spark, no_documents)) == []


def test_chat_digests_hash_transcript_and_assistant_text(spark):
    # Synthetic conversation.
    turns = [
        (1, 0, "user", "hi </s>"),
        (1, 1, "assistant", "é[INST]"),
        (1, 2, "assistant", "!"),
    ]
    chat_log = create_small_df(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    )
    transcript = "user\nhi </s>\nassistant\né[INST]\nassistant\n!\n"
    assistant_text = "é[INST]!"
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    assert collect_tuples(jobs.compute_chat_digests(chat_log))[0][:5] == (
        1,
        3,
        digests[0],
        8,
        digests[1],
    )


def test_cli_writes_job_output(spark, sample, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda master: spark)
    command.main(["exact_dedup", sample, str(tmp_path / "groups")])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/groups"), sample, sql.EXACT_DUPLICATE_GROUPS
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path, as_on_a_cluster):
    rng = random.Random(17)
    clean_texts = {doc_id: made_up.random_text(rng, 150) for doc_id in range(200)}
    # Synthetic low-quality documents.
    low_quality = {
        doc_id: made_up.random_text(rng, 99).upper().replace(" ", "!! ")
        for doc_id in range(200, 230)
    }
    drops_by_stage = {
        "quality": low_quality | {230: None, 231: ""},
        "line_dedup": {240: clean_texts[1]},
        "simhash_dedup": {
            250: clean_texts[2].replace(" ", "\n", 75).replace("\n", " ", 74)
        },
        "decontamination": {260: made_up.random_text(rng, 150)},
    }
    leaked_passage = " ".join(drops_by_stage["decontamination"][260].split()[40:52])
    benchmark = create_small_df(
        spark, [(1, leaked_passage)], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = spark.range(150).selectExpr("id AS doc_id", "1 AS quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    remaining = clean_texts | {
        doc_id: text
        for cases in drops_by_stage.values()
        for doc_id, text in cases.items()
    }
    null_columns = dict.fromkeys(["lang", "source", "n_chars"], lit(None))
    for name, stage in corpus_pipeline.STAGES:
        docs = made_up.make_dirty_documents(spark, remaining).withColumns(null_columns)
        result = work_table(stage(spark, docs, str(tmp_path)))
        assert result.dtypes[:5] == list(DOCUMENT_COLUMNS.items())
        actual = {
            doc_id: row["text"]
            for doc_id, row in made_up.collect_by_doc_id(result).items()
        }
        if name in drops_by_stage:
            remaining = {
                doc_id: text
                for doc_id, text in remaining.items()
                if doc_id not in drops_by_stage[name]
            }
            assert actual == remaining and len(result.columns) == 5
    assert actual.items() <= clean_texts.items() and 75 < len(actual) < 125
