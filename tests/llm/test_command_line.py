"""Tests for running a corpus job from the command line."""

from aislewatch.llm.__main__ import main
from tests.llm import corpus


def test_job_writes_index_and_token_files(spark, tmp_path):
    corpus.write(
        tmp_path, "documents", corpus.make_table([(2, "Hello world"), (1, None)])
    )
    main(
        [
            "token_stream",
            str(tmp_path),
            f"{tmp_path}/index",
            "--out-dir",
            f"{tmp_path}/tokens",
        ]
    )
    index = spark.read.parquet(f"{tmp_path}/index")
    assert corpus.collect_row_counts(index, "doc_id", "start", "n_tokens").keys() == {
        (1, 0, 1),
        (2, 1, 3),
    }
    assert list((tmp_path / "tokens").glob("*.tokens"))
