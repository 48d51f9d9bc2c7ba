"""End-to-end pipeline tests on the sample documents with injected synthetic cases."""

from collections import Counter
from shutil import copyfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import read_sample_rows
from tests.support import records


def run_pipeline_stages(spark, sample_dir, work_dir, docs):
    """Run the pipeline on the given documents and return the rows written by each stage."""
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist(docs, schema), work_dir / "documents.parquet")
    copyfile(f"{sample_dir}/benchmark.parquet", work_dir / "benchmark.parquet")
    corpus_pipeline.run(spark, str(work_dir), str(work_dir / "out"))
    stage_dfs = [
        spark.read.parquet(str(work_dir / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.columns == schema.names for df in stage_dfs[:-1])
    return list(map(records, stage_dfs))


def test_each_stage_produces_expected_output(spark, sample_dir, tmp_path):
    docs = read_sample_rows(sample_dir, "documents")
    base_doc = max(docs, key=lambda row: len(set(row["text"].split())))
    injected_texts = {
        10_001: "12 345 !?",
        10_002: None,
        10_003: base_doc["text"] + " more",
        10_004: base_doc["text"][:900]
        + " "
        + read_sample_rows(sample_dir, "benchmark")[0]["text"],
    }
    input_docs = (
        docs
        + docs[:5]
        + [
            {**base_doc, "doc_id": doc_id, "text": text}
            for doc_id, text in injected_texts.items()
        ]
    )
    stage_outputs = run_pipeline_stages(spark, sample_dir, tmp_path, input_docs)
    identified, deduplicated, decontaminated, mixed, sharded = (
        Counter(row["doc_id"] for row in rows) for rows in stage_outputs
    )

    assert [
        set(injected_texts) & set(ids)
        for ids in (identified, deduplicated, decontaminated)
    ] == [{10_003, 10_004}, {10_004}, set()]
    assert (
        decontaminated <= deduplicated <= identified
        and max(deduplicated.values()) == 1
        and len(decontaminated) > 0.8 * len(docs)
    )
    assert (
        set(mixed) < set(decontaminated)
        and 1 < max(mixed.values()) <= 3
        and sharded == mixed
    )
    word_counts = [
        sum(len(row["text"].encode().split()) for row in rows)
        for rows in stage_outputs[2:4]
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.001)
    originals = {row["doc_id"]: row for row in docs}
    assert all(row == originals[row["doc_id"]] for row in stage_outputs[3])
    shard_sizes = Counter(row["shard"] for row in stage_outputs[4])
    assert (
        set(shard_sizes) == set(range(40))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_empty_input_produces_empty_output_at_every_stage(spark, sample_dir, tmp_path):
    assert run_pipeline_stages(spark, sample_dir, tmp_path, []) == [[]] * 5
