"""Production configuration shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streakline.llm.labels import in_fold
from streakline.llm.mixing import MixPlan, plan_mix
from streakline.llm.packing import pack_documents
from streakline.llm.quality import QualityModel, fit_quality_model
from streakline.llm.tables import load_corpus
from streakline.llm.tokenizer import load_encoder
from streakline.llm.toxicity import Lexicon, fit_lexicon
from streakline.operators.ordering import number_rows

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = [3, 1, 2]
MIX_VOLUME = 1.5
MAX_EPOCHS = 2
# Allowlist and blocklist rules as (host, path, verdict).
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def in_quality_holdout() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the quality model."""
    return in_fold(2, folds=4)


def in_toxicity_holdout() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate the toxicity lexicon."""
    return in_fold(0, folds=5)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model, omitting metadata features to avoid language or source bias."""
    train_labels_df = load_corpus(spark, data_dir, "labels").where(
        ~in_quality_holdout()
    )
    return fit_quality_model(load_corpus(spark, data_dir, "documents"), train_labels_df)


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train the toxicity lexicon on the labels in ``data_dir``, excluding the holdout set."""
    train_labels_df = load_corpus(spark, data_dir, "labels").where(
        ~in_toxicity_holdout()
    )
    return fit_lexicon(load_corpus(spark, data_dir, "documents"), train_labels_df)


def build_listed_url_rules(spark: SparkSession) -> DataFrame:
    """Build a DataFrame of ``URL_RULES`` from literals, so reading it needs no Python worker."""
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    return spark.range(1).select(F.inline(rules)).toDF("host", "path", "verdict")


def plan_training_mix(measured_df: DataFrame) -> MixPlan:
    """Plan the mix, assigning ``SOURCE_WEIGHTS`` round-robin by source name (nulls last)."""
    sort_keys = [F.col("source").asc_nulls_last()]
    sources_df = number_rows(
        measured_df.select("source").distinct(), sort_keys, "number", start=0
    )
    weight = F.get(
        F.lit(SOURCE_WEIGHTS), (F.col("number") % len(SOURCE_WEIGHTS)).cast("int")
    )
    return plan_mix(
        measured_df, sources_df.withColumn("weight", weight), MIX_VOLUME, MAX_EPOCHS
    )


def pack_training_pieces(
    docs_df: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into sequences and add an ``ids_crc32`` checksum of each piece's ``ids``."""
    pieces_df = pack_documents(docs_df, load_encoder(tokenizer_path), SEQUENCE_TOKENS)
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))
