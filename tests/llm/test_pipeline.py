"""Test the corpus pipeline end to end under simulated executor loss. All documents are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import edge_case_documents, generate_text
from tests.test_executor_loss import simulate_executor_loss

COLUMNS = "doc_id text source"


def write_tables(folder, docs, labels, benchmark):
    corpus.write(
        folder, "documents", corpus.make_table_with_conflicting_columns(docs, COLUMNS)
    )
    corpus.write(folder, "labels", corpus.make_table(labels, "doc_id quality"))
    corpus.write(folder, "benchmark", corpus.make_table(benchmark, "item_id text"))


def test_stages_drop_expected_documents_and_tokens_follow_mix_order(
    spark, tmp_path, monkeypatch
):
    benchmark_text = generate_text("item", 20)
    clean = [
        (n, generate_text(n, 60 + n), "hot" if n < 70 else f"s{n % 5}")
        for n in range(120)
    ]
    spam = [(n, f"BUY!! {n} $$$ " * 30, "s0") for n in range(200, 230)]
    duplicates = [
        (300, clean[100][1], "s1"),
        (301, clean[101][1].replace(" ", "  ", 3), "s1"),
    ]
    contaminated = [(400, f"{generate_text('before')} {benchmark_text}", "s2")]
    edge_cases = [(doc_id, text, None) for doc_id, text in edge_case_documents()]
    labels = [(n, 1) for n, *_ in clean[:100] + edge_cases] + [
        (n, 0) for n, *_ in spam[:25]
    ]
    write_tables(
        tmp_path,
        clean + spam + duplicates + contaminated + edge_cases,
        labels,
        [(1, benchmark_text)],
    )
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_write(*args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    result = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        .orderBy("start")
        .collect()
    )

    tables = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.column_names
        == corpus.make_table_with_conflicting_columns([], COLUMNS).column_names
        for table in tables
    )
    filtered, deduplicated, decontaminated, mixed = (
        Counter(table["doc_id"].to_pylist()) for table in tables
    )
    assert filtered.keys() >= {
        n for n, *_ in clean + duplicates + contaminated
    } and not filtered.keys() & {n for n, *_ in spam}
    assert {300, 301, 906} <= (filtered - deduplicated).keys() <= {
        300,
        301,
        901,
        902,
        906,
        None,
    } and deduplicated[906] == 1
    assert deduplicated - decontaminated == {400: 1}
    assert (decontaminated - mixed).keys() < set(range(70))
    # The hot source reaches its cap and also gets the first slot of the second period.
    assert (
        Counter(tables[-1]["source"].to_pylist())["hot"]
        == decontaminated.total() * 2 // 7 + 1
    )
    assert [row.doc_id for row in result] == tables[-1]["doc_id"].to_pylist()


def test_empty_tables(spark, tmp_path):
    write_tables(tmp_path, [], [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result.isEmpty()
    )
