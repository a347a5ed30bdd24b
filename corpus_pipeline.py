"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a session, the previous stage's output, and the data directory, whose labels are
used to train the two filters. All stages except the last preserve the input schema, including any
extra columns. Empty input produces empty output.
"""

from argparse import ArgumentParser
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from streakline.llm import recipe
from streakline.llm.mixing import measure_documents
from streakline.llm.quality import quality_score
from streakline.llm.tables import load_corpus
from streakline.llm.text_dedup import drop_near_duplicates
from streakline.llm.toxicity import toxicity
from streakline.session import session_builder
from streakline.storage.scratch import materialize, scratch_scope

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Wrap a stage to limit Arrow batches to 4 MB, unless the session already sets a limit.

    Each batch is copied several times off-heap, where executor memory is limited. The setting is
    not restored, because the stage's result is evaluated lazily after the stage returns.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(_BATCH_BYTES_SETTING, spark.conf.get(_BATCH_BYTES_SETTING, "4m"))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_arrow_batch_limit
def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose quality score meets the threshold. Null text is scored as an empty string."""
    return docs.where(
        quality_score(recipe.train_quality_model(spark, sf_dir))
        >= recipe.QUALITY_THRESHOLD
    )


@_with_arrow_batch_limit
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the lexicon scores as toxic. Null text is scored as an empty string."""
    return docs.where(
        toxicity(recipe.train_toxicity_lexicon(spark, sf_dir))["score"]
        < recipe.TOXICITY_THRESHOLD
    )


@_with_arrow_batch_limit
def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using five-word shingles and a similarity threshold of 0.8.

    Each group keeps one row with the lowest id, even if that id is repeated. Rows with no words or
    no id are always kept.
    """
    return drop_near_duplicates(docs)


@_with_arrow_batch_limit
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows for the training mix, at most twice each. Rows without words are dropped."""
    measured_docs = measure_documents(docs)
    with scratch_scope(spark) as materialize_temp:
        return recipe.plan_training_mix(
            materialize_temp(measured_docs.drop("document"))
        ).apply(measured_docs)


@_with_arrow_batch_limit
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates. Return the pieces with their token ids."""
    return recipe.pack_training_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load_corpus(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as materialize_temp:
        for _, stage in upstream_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline on a data directory and write the packed pieces to a new table."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="where the table goes")
    args = parser.parse_args()
    with session_builder().getOrCreate() as spark:
        run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
