"""Queries that run each operator on a full table, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm import recipe
from streakline.llm.embedding_dedup import find_similar_vectors
from streakline.llm.mixing import measure_documents
from streakline.llm.neighbours import find_nearest_neighbours
from streakline.llm.quality import quality_score
from streakline.llm.tables import load_corpus
from streakline.llm.text_dedup import SimilarityConfig, find_near_duplicates
from streakline.llm.token_counts import count_section_tokens
from streakline.llm.tokenizer import load_encoder
from streakline.llm.toxicity import toxicity
from streakline.llm.url_filter import apply_listed_rules, classify_urls, mine_url_rules
from streakline.storage.scratch import materialize


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality_score(recipe.train_quality_model(spark, data_dir))
    docs_df = load_corpus(spark, data_dir, "documents")
    return _with_predictions(
        docs_df, score, recipe.QUALITY_THRESHOLD, recipe.in_quality_holdout()
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    score = toxicity(recipe.train_toxicity_lexicon(spark, data_dir))["score"]
    docs_df = load_corpus(spark, data_dir, "documents")
    return _with_predictions(
        docs_df, score, recipe.TOXICITY_THRESHOLD, recipe.in_toxicity_holdout()
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the listed rules, falling back to mined rules.

    Rules are mined from all labelled pages. A page's label is the verdict of a listed rule or, if
    none matches, the label of the document whose id is the first number in the URL path.
    """
    pages_df = load_corpus(spark, data_dir, "pages")
    listed_rules_df = recipe.build_listed_url_rules(spark)
    doc_id = F.regexp_extract("path", r"\d+", 0).try_cast("long").alias("doc_id")
    verdicts_df = apply_listed_rules(pages_df, listed_rules_df).select(
        "url", "verdict", doc_id
    )
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1).alias("is_bad")
    labels_df = load_corpus(spark, data_dir, "labels").select("doc_id", is_bad)
    should_block = F.coalesce(F.col("verdict") == "block", "is_bad")
    labelled_df = verdicts_df.join(labels_df, "doc_id", "left").withColumn(
        "unwanted", should_block
    )
    return classify_urls(pages_df, listed_rules_df, mine_url_rules(labelled_df))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using two-word shingles and a 0.8 similarity threshold."""
    return find_near_duplicates(
        load_corpus(spark, data_dir, "documents"), SimilarityConfig(width=2)
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count and cluster within its label, at cosine >= 0.98."""
    return find_similar_vectors(
        load_corpus(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of those with an id divisible by 100."""
    vectors_df = load_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors_df, vectors_df.where(F.col("vec_id") % 100 == 0), k=10
    )


def line_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Count tokens per line, tokenizing each document as a whole."""
    return count_section_tokens(
        load_corpus(spark, data_dir, "documents"), load_encoder(tokenizer_path)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    pieces_df = recipe.pack_training_pieces(
        load_corpus(spark, data_dir, "documents"), tokenizer_path
    )
    return pieces_df.select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, with its source's size and target."""
    measured_df = measure_documents(load_corpus(spark, data_dir, "documents"))
    sizes_df = materialize(
        measured_df.select("document.doc_id", "source", "size", "key")
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    allocated_df = recipe.plan_training_mix(sizes_df).allot(sizes_df)
    return allocated_df.select("doc_id", "size", "source_size", "target", sampled_words)


def _with_predictions(
    docs_df: DataFrame, score: Column, threshold: float, is_holdout: Column
) -> DataFrame:
    scores_df = docs_df.select(
        "doc_id", is_holdout.alias("held_out"), score.alias("score")
    )
    return scores_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
