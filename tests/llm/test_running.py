"""Tests for running corpus jobs from the CLI and recovering from executor loss."""

import pytest

from roadstead.llm import queries
from roadstead.llm.__main__ import main
from roadstead.llm.packing import pack_documents
from roadstead.llm.simhash import near_duplicate_groups
from roadstead.llm.vocabularies import vocabulary_path


def packed(docs):
    return pack_documents(docs, vocabulary_path(queries.PACKING_VOCABULARY))


@pytest.mark.parametrize("operator", [near_duplicate_groups, packed])
def test_results_are_unchanged_after_executor_loss(spark, small_dataset, operator):
    result_df = operator(
        queries.read_table(spark, small_dataset, "documents").repartition(3)
    )
    expected = result_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == sorted(expected)


def test_cli_writes_output(spark, small_dataset, tmp_path):
    main(["token_counts", small_dataset, f"{tmp_path}/counts"], spark)
    documents_df = queries.read_table(spark, small_dataset, "documents")
    assert spark.read.parquet(f"{tmp_path}/counts").count() == documents_df.count()


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        vocabulary_path(queries.PACKING_VOCABULARY)
