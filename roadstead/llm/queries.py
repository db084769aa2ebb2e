"""Queries that run each operator on its full table in a folder of `<table>.parquet` files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstead.llm import credentials
from roadstead.llm.archive import read_archive
from roadstead.llm.chat import conversation_digests, format_turn_log
from roadstead.llm.decontamination import contamination_report
from roadstead.llm.embeddings import similar_vector_groups
from roadstead.llm.licenses import find_licenses
from roadstead.llm.packing import pack_documents, explode_pieces
from roadstead.llm.simhash import near_duplicate_groups
from roadstead.llm.token_counts import count_tokens
from roadstead.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from roadstead.llm.vocabularies import vocabulary_path
from roadstead.llm.warc import archive_pages, index_pages
from roadstead.scratch import new_scratch_path
from roadstead.sources.dataset import table_path

PACKING_VOCABULARY = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table with its stored schema."""
    return spark.read.parquet(table_path(folder, name))


def is_holdout() -> Column:
    """Return whether `doc_id` is in the 20% holdout set that is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, folder: str
) -> ToxicityModel:
    """Train a toxicity model on `docs` with the labels in `folder`, excluding the holdout set."""
    return fit_toxicity(docs, read_table(spark, folder, "labels").filter(~is_holdout()))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_table(spark, folder, "documents")).select(
        "document.doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's near-duplicate count, group, and group representative flag."""
    return similar_vector_groups(read_table(spark, folder, "embeddings"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per license notice with its differences, or nulls if a document has none."""
    doc_notices = find_licenses(read_table(spark, folder, "documents"))
    notices = doc_notices.select("doc_id", F.inline_outer("notices"))
    return notices.withColumn("differences", F.to_json("differences"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with a mask marking the assistant turns."""
    return format_turn_log(read_table(spark, folder, "conversations"))


def formatted_turn_digests(turns: DataFrame) -> DataFrame:
    """Format a turn log for training and return the digests of each conversation."""
    return conversation_digests(format_turn_log(turns)).drop("branch")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score, prediction (threshold 0.5) and contributing terms."""
    docs = read_table(spark, folder, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, docs, folder)).select(
        "doc_id",
        is_holdout().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join("terms", ",").alias("terms"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return all secret spans per document, plus counts and a digest for the strong kinds.

    The span of an assignment runs from its keyword to the end of its value.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    strong_kinds = credentials.STRONG_KINDS
    docs = read_table(spark, folder, "documents")
    return credentials.find_secrets(docs, whole_assignments=True).select(
        "document.doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in strong_kinds
        ],
        F.sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages as WARC records, then read the records back and index them."""
    archive_path = new_scratch_path(spark, "archive")
    archive_pages(read_table(spark, folder, "pages"), archive_path)
    return index_pages(read_archive(spark, archive_path))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum."""
    tokenizer_path = vocabulary_path(PACKING_VOCABULARY, tokenizers)
    sequences = pack_documents(read_table(spark, folder, "documents"), tokenizer_path)
    return explode_pieces(sequences).drop("token_ids")


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    tokenizer_path = vocabulary_path(COUNTING_VOCABULARY, tokenizers)
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
