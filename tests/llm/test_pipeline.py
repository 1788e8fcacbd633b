from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from indexloom.llm.queries import read_documents
from indexloom.storage.scratch import write_table
from tests.llm import plain


def test_each_stage_processes_previous_stage_output(spark, sample_dir, tmp_path):
    tables = [read_documents(spark, sample_dir)]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(
            write_table(stage(spark, tables[-1], sample_dir), str(tmp_path / name))
        )
    assert all(df.dtypes == tables[0].dtypes for df in tables[1:-1])
    raw, filtered, exact_deduped, near_deduped, mixed = (
        [row[:2] for row in df.collect()] for df in tables[:-1]
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    filtered_by_id = dict(filtered)
    assert set(filtered) < set(raw)
    assert sum(
        (row["doc_id"] in filtered_by_id) == row["quality"] for row in labels
    ) > 0.97 * len(labels)
    assert sorted(dict(exact_deduped)) == sorted(
        {keep_id for _, keep_id, *_ in plain.exact_copies(filtered)}
    )
    assert sorted(dict(near_deduped)) == sorted(
        {component_id for *_, component_id in plain.near_copies(exact_deduped)}
    )
    assert len(near_deduped) < len(exact_deduped) < len(filtered)
    assert set(mixed) <= set(near_deduped)
    assert set(Counter(mixed).values()) == {1, 2}
    encoded = sorted(
        (row.doc_id, row.token_ids, row.round_trips) for row in tables[-1].collect()
    )
    assert encoded == sorted(
        (doc_id, plain.tokenizer().encode_ordinary(text or ""), True)
        for doc_id, text in mixed
    )


def test_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{name}").empty_table(), tmp_path / name
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
