"""Jobs that run each corpus operator on a directory of tables with production settings.

The input tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewatch.llm import (
    decontamination,
    embedding_dedup,
    language_model,
    mixing,
    quality,
    secret_scan,
    simhash,
    token_files,
    toxicity,
    warc,
)
from aislewatch.llm.frames import doc_id_hash_bucket
from aislewatch.llm.shipping import ship_library
from aislewatch.sources.tables import table_path
from aislewatch.workspace import new_run_dir, scratch_folder


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table with its stored schema, and ship the library so executors can run the operators."""
    ship_library(spark)
    return spark.read.parquet(table_path(data_dir, table_name))


def _is_held_out(modulus: int = 5, remainder: int = 0) -> Column:
    """Flag documents held out from training for evaluation. Documents with a null id are never held out."""
    return doc_id_hash_bucket(modulus).eqNullSafe(remainder).alias("held_out")


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document training order, downsampling each source to at most twice a uniform share of the input."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.build_capped_weight_table(docs))


def quality_model(spark: SparkSession, data_dir: str) -> quality.RuleEnsemble:
    """Train the quality rule ensemble on 80% of the labelled documents."""
    return quality.fit_quality(
        read_corpus_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality and whether it passes the quality filter."""
    scored = quality.score_quality(
        read_corpus_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on 80% of the labelled documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), "score", "predicted"
    )


def build_secret_report(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Train on ``findings``, then report each document's base match counts and digest, plus all detected spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return secret_scan.scan_secrets(
        docs, secret_scan.fit_secret_model(findings)
    ).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ],
        F.sha2(serialize_spans(filter_by_kind(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words per document covered by benchmark 10-grams, with a digest of the matched item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the minimum id in its near-duplicate cluster."""
    clusters = simhash.cluster_by_simhash(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity with a model trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_held_out(modulus=7, remainder=2)
    with scratch_folder(spark, "language-model") as model_dir:
        model = language_model.fit_language_model(docs.filter(~held_out), model_dir)
        scores = language_model.score_texts(docs, model)
    train_tokens = F.lit(model.totals.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def page_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each page's record metadata."""
    out_dir = out_dir or new_run_dir(spark, "page-archives")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{out_dir}/archives"
    )
    records = warc.read_archives(
        spark, f"{out_dir}/archives", f"{out_dir}/quarantine", with_payloads=False
    )
    return warc.resolve_revisits(records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("original_page_id").alias("refers_to"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count at cosine similarity >= 0.95, its cluster id and a representative flag."""
    return embedding_dedup.cluster_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def token_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files in id order, then read them back and return per-document metadata."""
    out_dir = out_dir or new_run_dir(spark, "token-stream")
    token_files.write_tokens(read_corpus_table(spark, data_dir, "documents"), out_dir)
    return token_files.read_tokens(spark, out_dir, with_ids=False)
