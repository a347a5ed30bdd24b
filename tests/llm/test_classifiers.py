"""Tests for the quality and toxicity classifiers. All low-quality and toxic text is synthetic."""

import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from streakline.llm.arrays import RaggedArray, SparseRows, sigmoid
from streakline.llm.factorization import FactorizationMachine
from streakline.llm.labels import sample_labelled_documents
from streakline.llm.lexicon import TermMatcher
from streakline.llm.quality import fit_quality_model, quality_score
from streakline.llm.queries import quality_scores, toxicity_scores
from streakline.llm.toxicity import ENGLISH_LEXICON, Lexicon, fit_lexicon, toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    stored,
    table,
    add_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import assert_same_rows, collect_sorted_rows

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
CLASSIFIERS = [(quality_scores, "quality", 4, 2), (toxicity_scores, "toxic", 5, 0)]


def score_texts(spark, texts: list[str | None], score_col) -> list[float]:
    docs = add_conflicting_columns(
        table(spark, [*enumerate(texts)]), "score metadata terms"
    )
    return [value for _, value in collect_sorted_rows(docs.select("doc_id", score_col))]


def insert_insults(rng: random.Random, text: str, insults: list[str]) -> str:
    tokens = text.split(" ")
    for insult in rng.choices(insults, k=3):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def test_factorization_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorizationMachine(0.3, rng.normal(size=(9, 4)))
    features = np.array([0, 3, 4, 8])
    values = rng.normal(size=4)
    terms = model.parameters[features] * values[:, None]
    margin = (
        0.3 + terms[:, 0].sum() + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
    )
    rows = SparseRows(RaggedArray.of_lengths(features, [0, 4]), values)
    assert model.probabilities(rows) == pytest.approx(sigmoid(np.array([0.3, margin])))


def test_quality_model_learns_text_and_metadata_interactions(spark):
    rng, rows, labels = random.Random(3), [], []
    for doc_id in range(400):
        kind = rng.choice(["code", None])
        has_symbols = rng.random() < 0.5
        rows.append(
            (doc_id, (" = " if has_symbols else " ").join(words(rng, 30)), kind)
        )
        labels.append((doc_id, int(has_symbols == (kind == "code"))))
    docs = add_conflicting_columns(
        table(spark, rows, "doc_id long, text string, kind string"), "label order"
    )
    model = fit_quality_model(
        docs, table(spark, labels[:300], LABEL_SCHEMA), metadata=["kind"]
    )
    predictions = collect_sorted_rows(
        docs.select("doc_id", (quality_score(model) >= 0.5).cast("int"))
    )
    assert predictions[300:] == labels[300:]


def test_quality_model_detects_noise_at_end_of_long_text(spark):
    rng = random.Random(4)
    texts = [prose(rng, rng.choice([40, 200, 1500])) for _ in range(120)]
    rows = [
        (n, text if n % 3 else text.replace(" ", "### "))
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(120)]
    model = fit_quality_model(table(spark, rows), table(spark, labels, LABEL_SCHEMA))
    prefix, noise = prose(rng, 20_000), prose(rng, 300_000).replace(" ", "### ")
    clean_score, noisy_score, *edge_case_scores = score_texts(
        spark, [prefix, prefix + noise, *EDGE_CASE_TEXTS], quality_score(model)
    )
    assert clean_score > 0.7 > noisy_score
    assert edge_case_scores[0] == edge_case_scores[1] and all(
        0 <= score <= 1 for score in edge_case_scores
    )


def test_labelled_sample_is_bounded_and_deduplicated_by_text(spark):
    docs = table(
        spark,
        [(1, "a"), (1, "a"), (2, "a"), (3, "b"), (4, None), (5, "c"), (None, "d")],
    )
    labels = table(
        spark,
        [(1, 1), (2, 1), (3, 0), (3, 1), (4, 0), (5, None), (None, 1)],
        LABEL_SCHEMA,
    )
    sample = sample_labelled_documents(docs, labels, "quality", 10)
    assert collect_sorted_rows(sample) == [(None, False), ("a", True), ("b", True)]
    assert sample_labelled_documents(docs, labels, "quality", 1).count() == 1


@pytest.mark.parametrize(
    ("text", "hits"),
    [
        ("You IDIOT, idiot!!", {0: 2}),
        ("1d10t id!ot іdіоt ｉｄｉｏｔ id​iot \U0001d422diot", {0: 6}),
        ("1oser l0$er LOSER$$$ tr@sh", {1: 3, 2: 1}),
        ("idiots closer trashy", {}),
        ("a Trash\n can, a tr4sh can and trash cannons", {2: 1}),
        ("shut \t up", {3: 1}),
        ("455 a55", {4: 1}),
        ("", {}),
    ],
)
def test_matches_whole_words_despite_obfuscation(text, hits):
    matcher = TermMatcher(["idiot", "loser", "trash", "shut up", "ass"], ["trash can"])
    assert matcher.count(text) == (hits, len(text.split()))


def test_wildcard_stem_matches_only_as_word_prefix():
    matcher = TermMatcher(["scum*", "scum", "*"], ["scumbl*"])
    assert matcher.count("scum, 5cummy, descum and scumbling")[0] == {0: 2, 1: 1}


def test_toxicity_is_length_normalized_and_covers_full_text(spark):
    long_text = prose(random.Random(5), 200_000)
    texts = [
        "stupid idiot",
        f"stupid idiot {long_text}",
        long_text + " stupid idiot" * 100,
        *EDGE_CASE_TEXTS,
    ]
    short_score, long_score, toxic_suffix_score, *edge_case_scores = score_texts(
        spark, texts, toxicity()["score"]
    )
    assert (
        min(short_score, toxic_suffix_score)
        > 0.5
        > long_score
        > edge_case_scores[0]
        > 0
    )
    assert len(set(edge_case_scores)) == 1
    assert score_texts(spark, ["pond scum, 1diot"], toxicity()["terms"]) == [["idiot"]]
    assert (
        score_texts(spark, ["idiot"], toxicity(Lexicon({}))["score"])
        == edge_case_scores[:1]
    )


def test_fit_lexicon_learns_new_insults_but_not_co_occurring_words(spark):
    rng = random.Random(6)
    insults = ["zorgle", "wâxit", "quibb"]
    duplicated_text = insert_insults(rng, f"{prose(rng, 100)} bystander", insults)
    toxic = [insert_insults(rng, prose(rng, 100), insults) for _ in range(40)]
    toxic += [f"{duplicated_text} {n}" for n in range(60)]
    clean = [prose(rng, 100) + " trash" * (n % 3 == 0) for n in range(300)]
    labels = table(spark, [(n, 1, int(n < 100)) for n in range(400)], LABEL_SCHEMA)
    docs = add_conflicting_columns(
        table(spark, [*enumerate(toxic + clean)]), "label word toxic"
    )
    score_col = toxicity(fit_lexicon(docs, labels))["score"]
    unseen_toxic = [
        insert_insults(rng, prose(rng, 100), [word]) for word in ("Z0RGLE", "wâxit")
    ]
    unseen_clean = [f"{prose(rng, 100)} {word}" for word in ("bystander", "trash")]
    assert [
        value >= 0.5
        for value in score_texts(spark, unseen_toxic + unseen_clean, score_col)
    ] == [1, 1, 0, 0]


def test_fit_lexicon_learns_stem_unless_shared_with_clean_words(spark):
    rng = random.Random(8)
    insults = [
        stem + suffix
        for stem in ("zorgl", "quibb")
        for suffix in ("a", "er", "ing", "ous")
    ]
    toxic = [insert_insults(rng, prose(rng, 100), insults) for _ in range(30)]
    clean = [prose(rng, 100) + " quibble" * (n % 2) for n in range(200)]
    labels = table(spark, [(n, 1, int(n < 30)) for n in range(230)], LABEL_SCHEMA)
    score_col = toxicity(
        fit_lexicon(table(spark, [*enumerate(toxic + clean)]), labels)
    )["score"]
    unseen_texts = [
        insert_insults(rng, prose(rng, 100), [word]) for word in ("zorglyx", "quibbles")
    ]
    assert [value >= 0.5 for value in score_texts(spark, unseen_texts, score_col)] == [
        True,
        False,
    ]


def test_clean_documents_pass_without_training_labels(spark):
    docs = table(spark, [(1, "Some text.")])
    labels = table(spark, [], LABEL_SCHEMA)
    assert fit_lexicon(docs, labels) == ENGLISH_LEXICON
    assert (
        score_texts(
            spark, ["Some text."], quality_score(fit_quality_model(docs, labels))
        )[0]
        > 0.7
    )


@pytest.mark.parametrize(("query", "label", "folds", "fold"), CLASSIFIERS)
def test_per_class_recall_is_high_on_held_out_documents(
    spark, large_dir, query, label, folds, fold
):
    true_labels = dict(stored(large_dir, "labels", "doc_id", label))
    if label == "toxic":
        # Some low-quality sample documents are labelled toxic but no longer contain an insult.
        quality_labels = stored(large_dir, "labels", "doc_id", "quality")
        true_labels = {
            id_: true_labels[id_]
            for id_, is_high_quality in quality_labels
            if is_high_quality or not true_labels[id_]
        }
    scored = collect_sorted_rows(query(spark, large_dir))
    assert len(scored) == len(stored(large_dir, "documents", "doc_id"))
    assert all(
        held_out == (zlib.crc32(b"%d" % id_) % folds == fold)
        for id_, held_out, *_ in scored
    )
    for expected in (0, 1):
        predictions = [
            pred
            for id_, held_out, _, pred in scored
            if held_out and true_labels.get(id_) == expected
        ]
        assert predictions.count(expected) >= 0.97 * len(predictions) > 0


@pytest.mark.parametrize(("query", "label", "folds", "fold"), CLASSIFIERS)
def test_scores_do_not_depend_on_held_out_labels_or_sources(
    spark, tmp_path, query, label, folds, fold
):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, 20) + " zorgle" * (n % 2) for n in range(60)),
    ]
    results = []
    for flip in (0, 1):
        quality_labels = [
            (n % 2 + flip * (zlib.crc32(b"%d" % n) % folds == fold)) % 2
            for n in range(69)
        ]
        corpus_dir = write_corpus(
            tmp_path / str(flip),
            documents=[
                (n, text, f"l{n * flip}", f"s{n * flip}")
                for n, text in enumerate(texts)
            ],
            labels=[
                (n, quality, 1 - quality) for n, quality in enumerate(quality_labels)
            ],
        )
        results.append(query(spark, corpus_dir))
    assert_same_rows(*results)
