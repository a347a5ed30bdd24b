"""URL filtering with a host and path rule list, falling back to rules mined from labelled URLs.

A mined rule is a set of URL tokens, such as ``host:casino`` with ``path:bonus``, that is frequent
among unwanted URLs and rare among the rest. All transformations run in the JVM.
"""

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streakline.storage.scratch import Materializer, materialize, scratch_scope

_URL_PARTS = ("host", "path", "query")
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TOKENS_PER_RUN = 3


def extract_url_part(name: str) -> Column:
    """Extract the ``host`` (with A-Z lowercased), ``path`` or ``query`` from the ``url`` column.

    Parsing starts after the first ``://``. All parts are empty if the URL is null or has no ``://``.
    """
    part = F.regexp_extract(
        F.coalesce("url", F.lit("")), _URL_PATTERN, _URL_PARTS.index(name) + 1
    )
    if name == "host":
        part = F.translate(part, string.ascii_uppercase, string.ascii_lowercase)
    return part.alias(name)


def extract_url_tokens() -> Column:
    """Extract the distinct alphabetic tokens from ``url``, each prefixed with its URL part name."""

    def tokenize_part(part: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(extract_url_part(part)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(F.concat(*map(tokenize_part, _URL_PARTS)))


def mine_url_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_confidence: float = 0.9,
    min_urls: int = 5,
    max_items: int = 3,
) -> DataFrame:
    """Mine blocking rules from rows with a ``url`` and a boolean ``unwanted`` label.

    A rule is a set of up to ``max_items`` tokens. They must co-occur in at least ``min_urls`` unwanted
    URLs, which must make up at least ``min_support`` of all URLs and ``min_confidence`` of the URLs
    containing the tokens. Every such rule is found regardless of URL length, and supersets of other
    rules are pruned. Returns each rule's ``items``, ``support``, ``confidence`` and ``anchor`` (its
    rarest item, used as the index key).

    URLs are deduplicated and count as unwanted if any of their rows is. Rows with a null URL or
    label are dropped.
    """
    if max_items < 1:
        raise ValueError(f"a rule needs at least one token, not {max_items}")
    with scratch_scope(labelled_urls.sparkSession) as checkpoint:
        by_url = labelled_urls.select("url", "unwanted").dropna().groupBy("url")
        url_labels = by_url.agg(F.max("unwanted").alias("unwanted"))
        examples = checkpoint(
            url_labels.select(extract_url_tokens().alias("tokens"), "unwanted")
        )
        total_urls = examples.count()
        min_count = max(math.ceil(min_support * total_urls), min_urls)
        candidates = checkpoint(
            _find_frequent_itemsets(examples, min_count, max_items, checkpoint)
        )

        known_tokens = _filter_known_tokens(F.col("tokens"), candidates)
        token_set_counts = examples.groupBy(
            known_tokens.alias("tokens"), "unwanted"
        ).count()
        unwanted_count = F.sum(F.when(F.col("unwanted"), F.col("count")))
        rules = checkpoint(
            _matches(token_set_counts, candidates)
            .groupBy("items", "anchor")
            .agg(
                unwanted_count.alias("urls"),
                (unwanted_count / F.sum("count")).alias("confidence"),
            )
            .where(
                (F.col("urls") >= min_count) & (F.col("confidence") >= min_confidence)
            )
            .select(
                "items",
                "anchor",
                (F.col("urls") / total_urls).alias("support"),
                "confidence",
            )
        )
        subset_matches = _matches(rules.select(F.col("items").alias("tokens")), rules)
        supersets = subset_matches.where(F.size("tokens") > F.size("items")).select(
            "tokens"
        )
        return materialize(rules.join(supersets.toDF("items"), "items", "anti"))


def apply_listed_rules(pages: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``host`` and ``path``, with any matching ``rule`` and ``verdict``.

    ``listed_rules`` has ``host``, ``path`` and ``verdict`` columns; rows with a null are ignored. A
    rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
    rule takes precedence, with ties going to the longer host and then to ``block``.
    """
    urls = pages.select(
        "page_id", "url", extract_url_part("host"), extract_url_part("path")
    )
    # Materialize so that Spark knows the size and can split a skewed join on a hot host.
    rules_by_host = materialize(
        _group_rules_by_host(urls.select("host").distinct(), listed_rules)
    )
    best_match = F.array_max(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"]))
    )
    return urls.join(rules_by_host, "host", "left").select(
        *urls.columns,
        best_match["rule"].alias("rule"),
        best_match["verdict"].alias("verdict"),
    )


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame
) -> DataFrame:
    """Allow or block each page by ``listed_rules``; if none match, block on a ``mined_rules`` match.

    Returns ``page_id``, ``host``, ``path``, the listed ``rule``, the ``verdict``, and the matching
    ``mined_rule`` with the highest confidence, along with that ``confidence``. Every input row yields
    one output row, including duplicates. A null URL has an empty host and path and no tokens, so it
    is allowed.
    """
    tokens = _filter_known_tokens(extract_url_tokens(), mined_rules).alias("tokens")
    best_rule_by_tokens = materialize(
        _matches(pages.select(tokens).distinct(), mined_rules)
        .groupBy("tokens")
        .agg(F.max(F.struct("confidence", "support", "items")).alias("mined"))
    )
    urls = (
        apply_listed_rules(pages, listed_rules)
        .select("*", tokens)
        .join(best_rule_by_tokens, "tokens", "left")
    )
    mined_verdict = F.when(F.isnull("mined"), "allow").otherwise("block")
    return urls.select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", mined_verdict).alias("verdict"),
        F.array_join("mined.items", " ").alias("mined_rule"),
        "mined.confidence",
    )


def _find_frequent_itemsets(
    examples: DataFrame, min_count: int, max_items: int, checkpoint: Materializer
) -> DataFrame:
    """Find all itemsets of up to ``max_items`` tokens in at least ``min_count`` unwanted URLs.

    Returns ``items`` and ``anchor``. An itemset can appear in several baskets of one long URL, so the
    result may also include less frequent itemsets.
    """
    occurrences = examples.select("unwanted", F.explode("tokens").alias("token"))
    token_counts = occurrences.groupBy("token").agg(
        F.count("*").alias("urls"), F.count_if("unwanted").alias("unwanted_urls")
    )
    frequent_tokens = checkpoint(
        token_counts.where(F.col("unwanted_urls") >= min_count)
    )
    known_tokens = _filter_known_tokens(
        F.col("tokens"), frequent_tokens.select(F.array("token").alias("items"))
    )
    baskets = _build_baskets(
        checkpoint(examples.where("unwanted").select(known_tokens.alias("tokens"))),
        max_items,
    )
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        numPartitions=examples.sparkSession.sparkContext.defaultParallelism,
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("items")
    )
    return (
        itemsets.where(F.size("items") <= max_items)
        .withColumn("token", F.explode("items"))
        .join(frequent_tokens, "token")
        .groupBy("items")
        .agg(F.min(F.struct("urls", "token"))["token"].alias("anchor"))
    )


def _build_baskets(urls: DataFrame, max_items: int) -> DataFrame:
    """Build small baskets of ``items`` so that any ``max_items`` of a URL's ``tokens`` share a basket.

    FP-growth enumerates every subset of a frequent basket, so a long URL cannot be a single basket.
    Its tokens are split into short chunks, and each combination of ``max_items`` chunks is a basket.
    A typical URL has at most that many chunks and stays in one basket.
    """
    n_chunks = F.greatest(
        F.ceil(F.size("tokens") / _TOKENS_PER_RUN).cast("int"), F.lit(max_items)
    )
    chunk_tokens = F.slice(
        "tokens", F.col("run") * _TOKENS_PER_RUN + 1, _TOKENS_PER_RUN
    )
    baskets = urls.withColumns({"run": F.lit(-1), "items": F.slice("tokens", 1, 0)})
    for remaining in range(max_items, 0, -1):
        baskets = baskets.withColumn(
            "run", F.explode(F.sequence(F.col("run") + 1, n_chunks - remaining))
        )
        baskets = baskets.withColumn("items", F.concat("items", chunk_tokens))
    return baskets.select("items")


def _filter_known_tokens(tokens: Column, rules: DataFrame) -> Column:
    """Return the sorted tokens that appear in any rule, so URLs with the same result are matched once.

    The rule tokens are collected to the driver. Each is frequent, so their number is bounded by the
    average token count per URL divided by ``min_support``.
    """
    known_tokens = [
        token for (token,) in rules.select(F.explode("items")).distinct().collect()
    ]
    return F.sort_array(F.filter(tokens, lambda token: token.isin(known_tokens)))


def _matches(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``items`` are a subset of the row's ``tokens``.

    The join acts as an inverted index: a row is only checked against rules anchored on its tokens.
    """
    candidates = df.withColumn("anchor", F.explode("tokens")).join(rules, "anchor")
    return candidates.where(F.size(F.array_except("items", "tokens")) == 0)


def _group_rules_by_host(hosts: DataFrame, listed_rules: DataFrame) -> DataFrame:
    """Collect the ``rules`` for each host and its parent domains. The largest struct takes precedence."""
    rule_text = F.concat("host", "path")
    rule = F.struct(
        F.length(rule_text),
        F.length("host"),
        "verdict",
        "path",
        rule_text.alias("rule"),
    )
    rules = listed_rules.select("host", "path", "verdict").dropna().distinct()
    (max_depth,) = rules.select(F.max(F.size(F.split("host", r"\.")))).first()
    domains = [
        F.substring_index("host", ".", -depth)
        for depth in range(1, (max_depth or 1) + 1)
    ]
    return (
        hosts.withColumn("domain", F.explode(F.array_distinct(F.array(*domains))))
        .join(rules.select(F.col("host").alias("domain"), rule.alias("rule")), "domain")
        .groupBy("host")
        .agg(F.collect_list("rule").alias("rules"))
    )
