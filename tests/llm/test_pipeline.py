"""Tests that run the corpus pipeline stages in sequence."""

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support import arrow_table, collect_dicts
from vacantia.llm.queries import SCHEMAS
from vacantia.sources.scratch import materialize

CONFLICTING_COLUMNS = ("kept", "n_lines", "clean_text", "_key", "given_0", "odd.name")


def write_corpus(data_dir, rows: list[tuple], benchmark_items: list[str]) -> str:
    schema = ", ".join(
        [SCHEMAS["documents"], *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    records = [
        {"doc_id": doc_id, "text": text} | {name: name for name in CONFLICTING_COLUMNS}
        for doc_id, text in rows
    ]
    pq.write_table(arrow_table(schema, records), data_dir / "documents.parquet")
    pq.write_table(
        arrow_table(SCHEMAS["benchmark"], [{"text": item} for item in benchmark_items]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_changes_only_its_target_documents(spark, tmp_path):
    footer = generate_prose(90, 8)
    benchmark_item = generate_prose(91, 24)
    long_text = generate_prose(1, 30_000)
    texts = {
        1: f"{long_text}\n{footer}",
        2: f"{generate_prose(2, 80)}\nHome | News | Contact",
        3: f"{generate_prose(3, 80)}\n{footer}",
        4: f"{long_text} Edited.",
        5: f"{generate_prose(5, 40)} {benchmark_item}",
        6: generate_prose(6, 80).replace(" ", " | "),
        None: generate_prose(7, 80),
    }
    data_dir = write_corpus(
        tmp_path,
        [*texts.items(), (3, texts[3]), *enumerate(EDGE_CASE_TEXTS, 10)],
        [benchmark_item],
    )
    expected_changes = {
        "quality_rules": {2: generate_prose(2, 80), 6: None},
        "line_dedup": {3: generate_prose(3, 80)},
        "simhash_near_dedup": {4: None},
        "benchmark_decontamination": {5: None},
    }
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    assert [name for name, _ in filter_stages] == list(expected_changes)
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        texts = {
            doc_id: text
            for doc_id, text in (texts | expected_changes[name]).items()
            if text
        }
        rows = collect_dicts(docs_df)
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row["doc_id"]: row["text"] for row in rows} == texts
        )
        assert all(
            row["n_chars"] == len(row["text"]) and row[column] == column
            for row in rows
            for column in CONFLICTING_COLUMNS
        )
    assert len(rows) == len(texts)
    assert {
        row["doc_id"] for row in collect_dicts(packing_stage(spark, docs_df, data_dir))
    } == set(texts)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_dicts(
            corpus_pipeline.run(spark, write_corpus(tmp_path, [], ["an item"]))
        )
        == []
    )
