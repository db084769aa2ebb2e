"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the directory containing the
`labels` and `benchmark` tables. Its output is checkpointed as Parquet under `spark.checkpoint.dir`,
so losing an executor never requires recomputing more than one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from roadstead.llm.credentials import redact_secrets
from roadstead.llm.decontamination import drop_contaminated
from roadstead.llm.packing import pack_documents, explode_pieces
from roadstead.llm.queries import PACKING_VOCABULARY, read_table, train_toxicity_model
from roadstead.llm.simhash import drop_near_duplicates
from roadstead.llm.toxicity import drop_toxic
from roadstead.llm.vocabularies import vocabulary_path
from roadstead.scratch import checkpoint_to_parquet
from roadstead.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon trained on the labels.

    Null labels are ignored; if there are no labels, all documents are kept. Duplicate rows are
    either all kept or all dropped.
    """
    return drop_toxic(docs, train_toxicity_model(spark, docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest id in each SimHash group.

    Texts with no words, including null texts, form one group. Duplicate rows are reduced to one.
    A row with a null id is kept only if every id in its group is null.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item.

    Texts with no words are kept, and items with no words never match.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update `n_chars`, without dropping any documents.

    Rows with no secrets are unchanged, even if their text or `n_chars` is null.
    """
    return redact_secrets(docs, length="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with its position and token ids.

    A null or empty text yields only the end token id. Every row is packed, including duplicates.
    """
    return explode_pieces(pack_documents(docs, vocabulary_path(PACKING_VOCABULARY)))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secrets", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`.

    Every stage treats null text as empty and accepts an empty table. All stages except the last
    preserve the input columns.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="holds documents, labels and benchmark as <name>.parquet"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    options = parser.parse_args()
    run(build_session(), options.folder).write.parquet(options.output)
