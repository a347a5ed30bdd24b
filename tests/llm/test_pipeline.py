"""End-to-end tests for the corpus pipeline. All low-quality and toxic text is synthetic."""

import random
from collections import Counter

import corpus_pipeline
from streakline.llm.tables import CORPUS_SCHEMAS
from streakline.storage.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import collect_sorted_rows

CLEAN = range(100)
JUNK = range(100, 130)
TOXIC = range(130, 160)
COPIES = range(160, 180)


def write_synthetic_corpus(corpus_dir) -> str:
    rng = random.Random(12)
    texts = [prose(rng, rng.randint(100, 300)) for _ in range(COPIES.start)]
    texts += [texts[doc_id % 5] + " again" * (doc_id % 2) for doc_id in COPIES]
    for doc_id in JUNK:
        texts[doc_id] = texts[doc_id].upper().replace(" ", "!! ")
    for doc_id in TOXIC:
        texts[doc_id] += " " + " ".join(rng.choices(["zorgle", "1diot", "loser"], k=4))
    return write_corpus(
        corpus_dir,
        documents=[
            (n, text, "xx", f"src{n % 3}", len(text)) for n, text in enumerate(texts)
        ],
        labels=[
            (n, int(n not in JUNK), int(n in TOXIC))
            for n in range(COPIES.start)
            if n % 3
        ],
    )


def count_doc_ids(df) -> Counter:
    return Counter(doc_id for (doc_id,) in collect_sorted_rows(df.select("doc_id")))


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, monkeypatch):
    stage_inputs = []

    def spy_on(stage):
        def record_input_and_run(spark, docs, corpus_dir):
            stage_inputs.append(count_doc_ids(docs))
            return stage(spark, docs, corpus_dir)

        return record_input_and_run

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    chunks = corpus_pipeline.run(spark, write_synthetic_corpus(tmp_path))

    _, high_quality, non_toxic, deduplicated, mixed = stage_inputs
    assert high_quality == Counter([*CLEAN, *TOXIC, *COPIES])
    assert non_toxic == Counter([*CLEAN, *COPIES])
    assert deduplicated == Counter(CLEAN)
    assert {mixed[doc_id] for doc_id in CLEAN} == {
        0,
        1,
        2,
    } and mixed.keys() <= deduplicated.keys()
    assert count_doc_ids(chunks.where("piece = 0")) == mixed


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, tmp_path):
    corpus_dir = write_synthetic_corpus(tmp_path)
    clean_text = prose(random.Random(13), 200)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, clean_text, "xx", "src0", 1)] * 2,
        (None, clean_text),
        (None,),
    ]
    docs = table(spark, rows, CORPUS_SCHEMAS["documents"])
    docs = add_conflicting_columns(
        docs, "score label kept component_id size key copies ids col"
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        result = materialize(stage(spark, docs, corpus_dir))
        assert result.dtypes == docs.dtypes
        assert count_doc_ids(result)[50] == {"near_duplicates": 1, "mixing": 4}.get(
            name, 2
        )
    assert count_doc_ids(
        pack(spark, docs, corpus_dir).where("piece = 0")
    ) == count_doc_ids(docs)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
