"""Toxicity scoring with a weighted lexicon.

A text's score is the sigmoid of a bias plus the summed weights of its term matches, with the sum
normalized by the square root of the text length. The lexicon is seeded with a list of insults.
Training on labels adds corpus-specific words and stems in any language and fits all the weights.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.llm.arrays import (
    RaggedArray,
    SparseRows,
    apply_text_udf,
    sigmoid,
    slice_batches_by_text_size,
)
from streakline.llm.labels import collect_examples, sample_labelled_documents
from streakline.llm.lexicon import (
    STEM_WILDCARD,
    TermMatcher,
    extract_normalized_words,
    canonicalize_term,
)
from streakline.storage.scratch import scratch_scope

# Common English insults, mild insults that also have benign uses, and benign phrases containing either.
_INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dumbass",
        "fuck you",
        "idiot",
        "idiots",
    ),
    *(
        "imbecile",
        "kill yourself",
        "moron",
        "morons",
        "piece of shit",
        "scum",
        "scumbag",
    ),
)
_MILD_INSULTS = (
    "clown",
    "disgusting",
    "loser",
    "pathetic",
    "shut up",
    "stupid",
    "trash",
    "worthless",
)
_ALLOWED_PHRASES = (
    *(
        "bastard sword",
        "circus clown",
        "clown fish",
        "idiot proof",
        "idiot-proof",
        "pond scum",
    ),
    *(
        "pathetic fallacy",
        "soap scum",
        "take out the trash",
        "trash bag",
        "trash bin",
        "trash can",
    ),
)

# Weights are log odds per match in a text of this many words.
_REFERENCE_WORD_COUNT = 250
# Added to every text's word count to bound the weight of matches in very short texts.
_SMOOTHING_WORDS = 50
_MAX_LEARNED_TERM_LENGTH = 40
# Limits for a learned stem: minimum length, maximum suffix length and minimum number of word forms.
_SHORTEST_STEM = 4
_LONGEST_ENDING = 6
_LEAST_FORMS = 4
# A learned term whose initial fitted weight exceeds the first value gets a prior of up to the second.
_EARNED_WEIGHT, _EXPECTED_WEIGHT = 0.1, 4.0


@dataclass(frozen=True)
class Lexicon:
    """Term ``weights``, allowlisted ``exceptions``, and the ``bias`` (log odds with no matches)."""

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -4.0


ENGLISH_LEXICON = Lexicon(
    dict.fromkeys(_INSULTS, 6.0) | dict.fromkeys(_MILD_INSULTS, 5.0), _ALLOWED_PHRASES
)


def toxicity(lexicon: Lexicon = ENGLISH_LEXICON) -> Column:
    """Return a struct with the ``score`` (0 to 1) and matched ``terms`` for a row's full ``text``.

    The result depends only on that text. A null or empty text scores like any text with no matches.
    """
    terms = [*lexicon.weights]
    weights = np.array([*lexicon.weights.values()], float)
    matcher = TermMatcher(terms, lexicon.exceptions)
    term_names = pa.array(terms, pa.string())

    def score_batch(batch: pa.RecordBatch) -> pa.StructArray:
        term_ids, frequencies = _compute_term_frequencies(matcher, batch["text"])
        scores = sigmoid(
            lexicon.bias + term_ids.reduce(weights[term_ids.values] * frequencies)
        )
        matched_terms = RaggedArray(
            term_names.take(term_ids.values), term_ids.offsets
        ).to_lists()
        return pa.record_batch(
            {"score": scores, "terms": matched_terms}
        ).to_struct_array()

    return apply_text_udf(score_batch, "score double, terms array<string>")


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    base_lexicon: Lexicon = ENGLISH_LEXICON,
    max_examples: int = 20_000,
    max_terms: int = 10_000,
) -> Lexicon:
    """Extend and refit ``base_lexicon`` on ``labels``, which has ``doc_id`` and a 0/1 ``label_col``.

    Uses at most ``max_examples`` labelled documents, deduplicated by text. Words and stems strongly
    associated with toxic documents become candidates, limited to the top ``max_terms``. Stems also
    match forms of an insult that appear in no labelled document.

    All weights are then fitted jointly, so a benign word that merely co-occurs with insults gets no
    weight. Insults also co-occur with each other, which underweights each for texts containing only
    a few. A second fit therefore gives the terms selected by the first a prior scaled by their
    evidence. With no labels, the result equals ``base_lexicon``.
    """
    sample = sample_labelled_documents(
        docs.select("doc_id", "text"), labels, label_col, max_examples
    )
    with scratch_scope(docs.sparkSession) as checkpoint:
        examples = checkpoint(sample)
        llr_by_term = _select_toxic_terms(
            examples, checkpoint(_count_document_frequencies(examples)), max_terms
        )
        terms = [
            *{
                canonicalize_term(term): term
                for term in [*llr_by_term, *base_lexicon.weights]
            }.values()
        ]
        matcher = TermMatcher(terms, base_lexicon.exceptions)
        features, is_toxic = collect_examples(
            examples, lambda batch: _compute_term_frequencies(matcher, batch["text"])
        )
    prior = np.array([base_lexicon.weights.get(term, 0.0) for term in terms])
    is_selected = (
        _fit_weights(features, is_toxic, prior, base_lexicon.bias)[0] > _EARNED_WEIGHT
    )
    log_odds = np.array([llr_by_term.get(term, 0.0) for term in terms]) - np.log1p(
        len(is_toxic)
    )
    prior = np.where(
        prior > 0, prior, is_selected * sigmoid(log_odds) * _EXPECTED_WEIGHT
    )
    weights, bias = _fit_weights(features, is_toxic, prior, base_lexicon.bias)
    nonzero_weights = {
        terms[idx]: float(weights[idx]) for idx in np.flatnonzero(weights)
    }
    return replace(base_lexicon, weights=nonzero_weights, bias=bias)


def _compute_term_frequencies(matcher: TermMatcher, texts: pa.Array) -> SparseRows:
    """Return the matched term ids and their length-normalized counts for each text."""
    match_counts, word_counts = zip(
        *(matcher.count(text or "") for text in texts.to_pylist()), strict=True
    )
    entries = [entry for matches in match_counts for entry in matches.items()]
    flat_term_ids, counts = np.array(entries, int).reshape(-1, 2).T
    term_ids = RaggedArray.of_lengths(flat_term_ids, [*map(len, match_counts)])
    scale = np.sqrt(
        (_REFERENCE_WORD_COUNT + _SMOOTHING_WORDS)
        / (np.array(word_counts) + _SMOOTHING_WORDS)
    )
    return SparseRows(term_ids, counts * scale[term_ids.rows])


def _select_toxic_terms(
    examples: DataFrame, words: DataFrame, max_terms: int
) -> dict[str, float]:
    """Return the log-likelihood ratios of terms in at least two toxic documents and few others."""
    (base_rate,) = examples.select(
        (F.count_if("label") + 1) / (F.count("*") + 2)
    ).first()
    toxic, total = F.col("toxic"), F.col("total")
    is_mostly_toxic = toxic / total >= (2 + base_rate) / 3
    stems = _find_candidate_stems(words, words.where(is_mostly_toxic), max_terms)
    candidates = words.unionByName(stems).where(is_mostly_toxic & (toxic >= 2))
    llr = _log_likelihood_term(toxic, total * base_rate) + _log_likelihood_term(
        total - toxic, total * (1 - base_rate)
    )
    return dict(
        candidates.orderBy(llr.desc(), "term").select("term", llr).take(max_terms)
    )


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Return each word as a ``term`` with its ``toxic`` and ``total`` document frequencies."""

    def count_batch_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_text_size(batches, megabytes=4):
            word_sets = (
                extract_normalized_words(text or "")
                for text in batch["text"].to_pylist()
            )
            words = pa.array(word_sets, pa.list_(pa.string()))
            toxic = batch["label"].take(pc.list_parent_indices(words)).cast(pa.int64())
            by_term = pa.table({"term": words.flatten(), "toxic": toxic}).group_by(
                "term", False
            )
            yield from by_term.aggregate(
                [("toxic", "sum"), ([], "count_all")]
            ).to_batches()

    return (
        examples.mapInArrow(
            count_batch_terms, "term string, toxic_sum long, count_all long"
        )
        .where(F.length("term") <= _MAX_LEARNED_TERM_LENGTH)
        .groupBy("term")
        .agg(F.sum("toxic_sum").alias("toxic"), F.sum("count_all").alias("total"))
    )


def _find_candidate_stems(
    words: DataFrame, toxic_words: DataFrame, max_stems: int
) -> DataFrame:
    """Return up to ``max_stems`` prefixes where ``toxic_words`` branch, with counts over all words."""
    stems = (
        _explode_prefixes(toxic_words)
        .groupBy("term")
        .agg(
            F.count_distinct("next_letter").alias("forms"),
            F.sum("toxic").alias("toxic"),
        )
        .where(F.col("forms") >= _LEAST_FORMS)
        .orderBy(F.desc("toxic"), "term")
        .limit(max_stems)
    )
    word_forms = _explode_prefixes(words).join(F.broadcast(stems), "term", "semi")
    return word_forms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )


def _explode_prefixes(words: DataFrame) -> DataFrame:
    """Return one row per word and possible stem, with the word's counts and the ``next_letter``."""
    word_length = F.length("term")
    prefix_length = F.col("cut")
    prefix_lengths = F.sequence(
        F.greatest(word_length - _LONGEST_ENDING, F.lit(_SHORTEST_STEM)), word_length
    )
    exploded = words.where(word_length >= _SHORTEST_STEM).withColumn(
        "cut", F.explode(prefix_lengths)
    )
    return exploded.select(
        F.concat(F.left("term", prefix_length), F.lit(STEM_WILDCARD)).alias("term"),
        F.ascii(F.substr("term", prefix_length + 1)).alias("next_letter"),
        "toxic",
        "total",
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _fit_weights(
    features: SparseRows,
    labels: np.ndarray,
    prior: np.ndarray,
    prior_bias: float,
    l2_penalty: float = 0.02,
    l1_penalty: float = 0.05,
    n_steps: int = 1000,
) -> tuple[np.ndarray, float]:
    """Fit logistic regression with non-negative weights by accelerated projected gradient descent.

    ``l2_penalty`` regularizes weights towards their ``prior``. Weights with a prior below 1 also
    incur ``l1_penalty``, which keeps terms with no independent predictive value at 0.
    """
    term_ids, values = features
    rows = term_ids.rows
    weights = prior
    bias = prior_bias
    curvature_bound = (
        np.bincount(
            term_ids.values, values * (1 + term_ids.reduce(values))[rows], len(prior)
        )
        / 4
    )
    bias_curvature_bound = (len(labels) + values.sum()) / 4
    lookahead_weights, lookahead_bias = weights, bias
    for step in range(n_steps):
        errors = (
            sigmoid(
                lookahead_bias
                + term_ids.reduce(lookahead_weights[term_ids.values] * values)
            )
            - labels
        )
        gradient = np.bincount(term_ids.values, errors[rows] * values, len(prior))
        gradient = (
            gradient
            + l2_penalty * (lookahead_weights - prior)
            + l1_penalty * (prior < 1)
        )
        new_weights = np.maximum(
            lookahead_weights - gradient / (curvature_bound + l2_penalty), 0
        )
        new_bias = lookahead_bias - (errors.sum() + lookahead_bias - prior_bias) / (
            bias_curvature_bound + 1
        )
        momentum = step / (step + 3)
        lookahead_weights = new_weights + momentum * (new_weights - weights)
        weights = new_weights
        lookahead_bias = new_bias + momentum * (new_bias - bias)
        bias = new_bias
    return weights, float(bias)
