"""Toxicity scoring with a weighted lexicon, normalized by text length.

The lexicon can be supplied, learned from labelled documents, or both. The score is a logistic
function of the matched weight per hundred words, so a rare match in a long text has little effect.
"""

from collections import Counter
from dataclasses import dataclass, replace
from itertools import islice
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadstead.llm.documents import sanitize_text
from roadstead.llm.lexicon import Lexicon, normalize_words
from roadstead.llm.workers import make_scalar_udf
from roadstead.scratch import prepare_lookup_table, checkpoint_to_parquet

MAX_EXAMPLES = 200_000
MAX_TERMS = 50_000

_MATCHES_SCHEMA = "STRUCT<n_words: BIGINT, weight: DOUBLE, terms: ARRAY<STRING>>"
_NUM_FOLDS = 5
_MINHASH_SHINGLE_WORDS = 5

# Terms are whole words and word prefixes. Each term's count is capped per example.
_STEM_LENGTHS = (5, 7)
_MAX_TERM_LENGTH = 40
_MAX_TERM_COUNT = 4

# Prior: about 1 in 1,000 terms is abusive, and those are 30 times as common in toxic text.
_PRIOR_LOG_ODDS = -7.0
_ABUSE_RATIO = 30
_MIN_TERM_WEIGHT = 0.05

# Strength of the regularization toward the default bias and slope during calibration.
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and its calibration: the log-odds are `bias + slope * ln(1 + density)`."""

    lexicon: Lexicon
    bias: float = -4.0
    slope: float = 8.0


def _log_density(matches: Column) -> Column:
    return F.log1p(matches["weight"] / (1 + matches["n_words"] / 100))


def _minhash(text: bytes) -> int:
    """Return the minimum shingle hash, which exact duplicates and most near-duplicates share."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, start, None)
            for start in range(min(_MINHASH_SHINGLE_WORDS, len(words)))
        )
    )
    return min(map(xxh64_intdigest, map(b" ".join, shingles)), default=0) >> 1


def _capped_term_counts(text: str) -> list[tuple[str, int]]:
    words = set(normalize_words(text))
    stems = Counter(
        f"{word[:length]}*"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    )
    word_counts = [(word, 1) for word in words if len(word) <= _MAX_TERM_LENGTH]
    return word_counts + [
        (stem, min(count, _MAX_TERM_COUNT)) for stem, count in stems.items()
    ]


def _labelled_sample(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled ids with one text each, checkpointed so fitting scans the corpus once."""
    valid_labels = labels.select("doc_id", "toxic").dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    matched = doc_labels.join(docs.select("doc_id").groupBy("doc_id").count(), "doc_id")
    sampled = prepare_lookup_table(
        matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = checkpoint_to_parquet(
        docs.select("doc_id", sanitize_text().alias("text")).join(sampled, "doc_id")
    )
    # Only shuffle the texts of rows with duplicate ids.
    deduplicated = (
        examples.filter("count > 1")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
    )
    return (
        examples.filter("count = 1")
        .drop("count")
        .unionByName(checkpoint_to_parquet(deduplicated))
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Deduplicate by MinHash and label, so rare words in duplicates aren't learned as abusive."""
    minhash = make_scalar_udf(sample.sparkSession, _minhash, "BIGINT")(
        F.col("text").cast("binary")
    )
    return prepare_lookup_table(
        sample.select(
            "doc_id", "toxic", minhash.alias("family"), F.length("text").alias("size")
        )
        .groupBy("family", "toxic")
        .agg(F.min(F.struct("doc_id", "size")).alias("first"))
        .select("first.*", "toxic", F.pmod("family", F.lit(_NUM_FOLDS)).alias("fold"))
    )


def _fit_term_weights(
    examples: DataFrame, toxic_fraction: float, max_terms: int
) -> list[dict[str, float]]:
    """Estimate P(abusive) per term with each fold held out in turn, and then on all folds."""
    count_udf = make_scalar_udf(
        examples.sparkSession,
        _capped_term_counts,
        "ARRAY<STRUCT<term: STRING, votes: INT>>",
    )
    exploded = examples.select("toxic", "fold", F.inline(count_udf("text")))
    count_exprs = {
        "texts": "int(toxic)",
        "pro": "IF(toxic, votes, 0)",
        "con": "IF(toxic, 0, votes)",
    }
    term_counts = exploded.groupBy("term").agg(
        *[
            F.expr(f"sum(IF(fold = {fold}, {expr}, 0)) AS {name}_{fold}")
            for name, expr in count_exprs.items()
            for fold in range(_NUM_FOLDS)
        ]
    )
    log_normalizer = log(1 + (_ABUSE_RATIO - 1) * toxic_fraction)

    def estimate_weight(held_out_fold: int) -> Column:
        toxic_docs, pos_count, neg_count = (
            sum(
                F.col(f"{name}_{fold}")
                for fold in range(_NUM_FOLDS)
                if fold != held_out_fold
            )
            for name in count_exprs
        )
        log_odds = (
            _PRIOR_LOG_ODDS
            + pos_count * log(_ABUSE_RATIO)
            - (pos_count + neg_count) * log_normalizer
        )
        return F.when(toxic_docs >= 2, 1 / (1 + F.exp(-log_odds))).otherwise(0.0)

    weights = F.array(*map(estimate_weight, range(_NUM_FOLDS + 1))).alias("weights")
    candidates = term_counts.select("term", weights).filter(
        F.array_max("weights") >= _MIN_TERM_WEIGHT
    )
    top_terms = candidates.orderBy(F.desc(F.col("weights")[_NUM_FOLDS]), "term").take(
        max_terms
    )
    return [
        {
            term: weights[fold]
            for term, weights in top_terms
            if weights[fold] >= _MIN_TERM_WEIGHT
        }
        for fold in range(_NUM_FOLDS + 1)
    ]


def _calibrate(examples: DataFrame, lexicons: list[Lexicon]) -> list[float]:
    """Fit the bias and slope by logistic regression on out-of-fold lexicon matches."""
    spark = examples.sparkSession
    lexicons_bc = spark.sparkContext.broadcast(lexicons)
    search_udf = make_scalar_udf(
        spark, lambda text, fold: lexicons_bc.value[fold].search(text), _MATCHES_SCHEMA
    )
    training_data = examples.select(
        _log_density(search_udf("text", "fold")), "toxic"
    ).toArrow()
    log_density, labels = (column.to_numpy() for column in training_data.columns)
    features = np.column_stack([np.ones(len(log_density)), log_density])
    default_coefs = np.array([ToxicityModel.bias, ToxicityModel.slope])
    coefs = np.zeros(2)
    for _ in range(50):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (probs - labels) + _L2_PENALTY * (coefs - default_coefs)
        hessian = (features.T * probs * (1 - probs)) @ features + _L2_PENALTY * np.eye(
            2
        )
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs.round(9).tolist()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Extend `base_lexicon` using `labels` (`doc_id`, `toxic`) and calibrate its scores.

    Learns up to `max_terms` terms from a hash-based sample of up to `max_examples` labelled
    documents. Null and unmatched labels are ignored, and conflicting labels resolve to toxic. For
    duplicate ids, only the text that sorts last is used. If there are no labels, `base_lexicon`
    keeps the default calibration.
    """
    sample = _labelled_sample(docs, labels, max_examples)
    deduplicated = _deduplicate_examples(sample)
    examples = sample.drop("toxic").join(deduplicated, "doc_id")
    toxic_fraction_sql = (
        "(zeroifnull(sum(IF(toxic, size, 0))) + 1) / (zeroifnull(sum(size)) + 2)"
    )
    term_weights = _fit_term_weights(
        examples, deduplicated.selectExpr(toxic_fraction_sql).first()[0], max_terms
    )
    *fold_lexicons, full_lexicon = (
        replace(base_lexicon, weights={**terms, **base_lexicon.weights})
        for terms in term_weights
    )
    return ToxicityModel(full_lexicon, *_calibrate(examples, fold_lexicons))


def _match_lexicon(spark: SparkSession, model: ToxicityModel) -> Column:
    lexicon_bc = spark.sparkContext.broadcast(model.lexicon)
    return make_scalar_udf(
        spark, lambda text: lexicon_bc.value.search(text), _MATCHES_SCHEMA
    )(sanitize_text())


def _toxicity_score(matches: Column, model: ToxicityModel) -> Column:
    return 1 / (1 + F.exp(-model.bias - model.slope * _log_density(matches)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return a `score` from 0 to 1 and the matched `terms` per row of `docs` (`doc_id`, `text`).

    The score depends only on the text. Null or empty text is scored as having no matches.
    """
    matches = docs.select(
        "doc_id", _match_lexicon(docs.sparkSession, model).alias("evidence")
    )
    return matches.select(
        "doc_id",
        _toxicity_score(F.col("evidence"), model).alias("score"),
        "evidence.terms",
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the unmodified rows of `docs` that score below `threshold`.

    Null or empty text is scored as having no matches. Duplicate rows are either all kept or all
    dropped.
    """
    return docs.filter(
        _toxicity_score(_match_lexicon(docs.sparkSession, model), model) < threshold
    )
