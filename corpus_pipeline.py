"""Corpus pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage consumes the previous stage's output. All but the last return whole rows with their columns unchanged.
See the operator docstrings for how nulls, empty texts and duplicate rows are handled. Empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.llm import decontamination, jobs, mixing, quality, simhash, token_files
from aislewatch.llm.shipping import ship_library
from aislewatch.workspace import new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using rules learned from the labelled documents."""
    return quality.drop_low_quality(docs, jobs.quality_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest ID in each cluster of SimHash near-duplicates."""
    ship_library(spark)
    return simhash.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    return decontamination.drop_contaminated(
        docs, jobs.read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample each source to at most twice a uniform share of the input, then interleave the sources."""
    return mixing.select_mixed_documents(docs, mixing.build_capped_weight_table(docs))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents to token files in interleaved order and return the document index read back from them."""
    ship_library(spark)
    folder = folder or new_run_dir(spark, "tokens")
    token_files.write_tokens(docs, folder, order_by=token_files.input_file_order())
    return token_files.read_tokens(spark, folder, with_ids=False)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return each remaining document's position in the token stream.

    Each stage writes Parquet to ``out_dir/<stage name>``. Token files are written to ``out_dir/tokens``.
    """
    out_dir = out_dir or new_run_dir(spark, "corpus")
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_kwargs = (
            {"folder": f"{out_dir}/tokens"} if stage is write_token_files else {}
        )
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs
