"""URL filtering using a curated allow/block list, with mined association rules as a fallback.

FP-growth finds frequent itemsets of URL tokens among pages labeled as unwanted. Itemsets with
enough support and confidence become rules, which are matched to URLs through an inverted index on
each rule's rarest token. No Python code runs on the executors.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from piecework.llm.frames import skew_safe_join, quoted
from piecework.operators.keyed import replicate_rows, union_all
from piecework.session import get_shuffle_partitions
from piecework.sources.scratch import broadcast_if_small, materialize, row_count

MIN_SUPPORT = 0.002
MIN_URLS = 3
MIN_CONFIDENCE = 0.9
MAX_RULE_TOKENS = 3

# Keywords that flag a host as gambling, adult, pharmacy, advertising or generic spam.
SPAM_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "viagra",
    "ads",
    "spam",
)

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
# Spark's FP-growth enumerates all 2^n subsets of a transaction, so longer ones are mined level-wise.
_SHORT_PATH_TOKENS = 8


@dataclass(frozen=True)
class HostRule:
    """An allow or block rule for a lowercase host and its subdomains, under the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is 'allow' or 'block', not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing only A-Z."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, prefixed by URL component, e.g. ``host:blog``."""

    def tokenize_part(part_name: str, group: int) -> Column:
        tokens = F.regexp_extract_all(
            F.lower(_extract_url_part(url, group)), F.lit(r"\p{L}+"), 0
        )
        return F.transform(
            tokens, lambda token: F.concat(F.lit(f"{part_name}:"), token)
        )

    return F.array_distinct(
        F.concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def generate_weak_labels(
    pages: DataFrame,
    host_rules: Sequence[HostRule],
    spam_words: Sequence[str] = SPAM_WORDS,
    url_column: str = "url",
) -> DataFrame:
    """Return ``url`` with a heuristic ``unwanted`` label, for mining rules without manual labels.

    A URL is unwanted if its host has a token in ``spam_words`` or ``host_rules`` blocks it. All
    other URLs are kept as negative examples. Without them, any token that appears only in block
    rules would be learned as a sign of unwanted pages.
    """
    url = F.col("url")
    spam_tokens = F.array(*(F.lit(f"host:{word}") for word in spam_words)).cast(
        "array<string>"
    )
    is_blocked = _match_host_rule(extract_host(url), extract_path(url), host_rules)[
        "verdict"
    ].eqNullSafe("block")
    is_unwanted = F.arrays_overlap(tokenize_url(url), spam_tokens) | is_blocked
    return pages.select(quoted(url_column).alias("url")).withColumn(
        "unwanted", is_unwanted
    )


def mine_rules(
    labeled_df: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_urls: int = MIN_URLS,
    max_rule_tokens: int = MAX_RULE_TOKENS,
) -> DataFrame:
    """Mine blocking rules from the ``url`` and ``unwanted`` columns, ignoring null labels.

    Each rule has the following columns:

    - ``tokens``: up to ``max_rule_tokens`` sorted tokens, matched in any order within a URL;
    - ``key``: the rarest of these tokens;
    - ``support``: the number of unwanted rows containing all the tokens, which must be at least
      ``min_urls`` and at least the fraction ``min_support`` of all unwanted rows;
    - ``confidence``: the fraction of rows containing all the tokens that are unwanted.

    Rules that are supersets of another rule are dropped. The result is empty if there are no
    unwanted rows.
    """
    baskets_df = materialize(
        labeled_df.where(F.col("unwanted").isNotNull())
        .groupBy(tokenize_url(F.col("url")).alias("basket"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("unwanted").cast("boolean")).alias("bad"),
        )
        .withColumn("basket_id", F.monotonically_increasing_id())
    )
    (unwanted_count,) = baskets_df.agg(F.sum("bad")).first()
    min_count = max(min_urls, math.ceil(min_support * (unwanted_count or 0)), 1)
    tokens_df = baskets_df.select(
        "basket_id", F.explode("basket").alias("token"), "rows", "bad"
    )
    token_counts_df = materialize(
        tokens_df.groupBy("token")
        .agg(F.sum("rows").alias("rows"), F.sum("bad").alias("support"))
        .where(F.col("support") >= min_count)
    )
    itemsets_df = _find_frequent_itemsets(
        _build_transactions(tokens_df, token_counts_df, min_confidence),
        min_count,
        max_rule_tokens,
    )

    candidates_df = (
        itemsets_df.where(F.size("tokens") <= max_rule_tokens)
        .withColumn("token", F.explode("tokens"))
        .join(token_counts_df, "token")
        .groupBy("tokens")
        .agg(F.min(F.struct("rows", "token"))["token"].alias("key"))
    )
    rules_df = materialize(
        _matches(baskets_df, candidates_df)
        .groupBy("tokens", "key")
        .agg(
            F.sum("bad").alias("support"),
            (F.sum("bad") / F.sum("rows")).alias("confidence"),
        )
        .where(
            (F.col("support") >= min_count) & (F.col("confidence") >= min_confidence)
        )
    )
    subset_pairs_df = _matches(
        rules_df.select(F.col("tokens").alias("basket")), rules_df
    )
    redundant_df = subset_pairs_df.where(F.size("basket") > F.size("tokens")).select(
        "basket"
    )
    return rules_df.join(redundant_df.toDF("tokens"), "tokens", "left_anti")


def filter_urls(
    pages: DataFrame,
    host_rules: Sequence[HostRule],
    mined_rules_df: DataFrame,
    url_column: str = "url",
) -> DataFrame:
    """Classify each URL in ``pages`` as allowed or blocked.

    Adds the following columns, replacing any existing columns with the same names:

    - ``host`` and ``path``: both empty if the URL is null or has no ``://``;
    - ``rule``: the longest matching host rule (the first listed on ties), or null;
    - ``mined_rule`` and ``confidence``: the highest-confidence match from ``mine_rules``, or null;
    - ``verdict``: that of the matching host rule if there is one, otherwise ``block`` if a mined
      rule matches, otherwise ``allow``.

    The verdict depends only on the URL, so duplicate rows get the same result. URLs without
    ``://`` are allowed.
    """
    url = F.col("url")
    urls_df = pages.select(F.struct("*").alias("row"), quoted(url_column).alias("url"))
    urls_df = urls_df.withColumns(
        {
            "host": extract_host(url),
            "path": extract_path(url),
            "basket": tokenize_url(url),
        }
    )
    best_mined_rule = F.max(F.struct("confidence", "support", "tokens")).alias("mined")
    matches_df = (
        _matches(materialize(urls_df.select("basket").distinct()), mined_rules_df)
        .groupBy("basket")
        .agg(best_mined_rule)
    )
    host_rule = _match_host_rule(F.col("host"), F.col("path"), host_rules)
    mined_verdict = F.when(F.col("mined").isNull(), "allow").otherwise("block")
    added_columns = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": host_rule["rule"],
        "verdict": F.coalesce(host_rule["verdict"], mined_verdict),
        "mined_rule": F.array_join("mined.tokens", " "),
        "confidence": F.col("mined.confidence"),
    }
    input_columns = {
        name: F.col("row")[name] for name in pages.drop(*added_columns).columns
    }
    joined_df = skew_safe_join(urls_df, matches_df, ["basket"], url)
    return joined_df.select(
        *(
            column.alias(name)
            for name, column in (input_columns | added_columns).items()
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group)


def _match_host_rule(
    host: Column, path: Column, host_rules: Sequence[HostRule]
) -> Column:
    rule_matches = [
        F.when(
            F.concat(F.lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(host_rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _build_transactions(
    tokens_df: DataFrame, token_counts_df: DataFrame, min_confidence: float
) -> DataFrame:
    """Build weighted FP-growth transactions from the frequent tokens of unwanted URLs.

    ``items`` holds the tokens in descending order of support, and ``bad`` is the number of
    unwanted rows. ``weak`` holds the items whose confidence is too low to form a rule alone. Only
    these can be part of a multi-token rule.
    """
    is_weak = (F.col("support") / F.col("rows") < min_confidence).alias("is_weak")
    ranked_items = F.sort_array(
        F.collect_list(F.struct("support", "token", is_weak)), asc=False
    )
    weak_items = F.filter("ranked", lambda item: item["is_weak"])
    return materialize(
        tokens_df.where(F.col("bad") > 0)
        .drop("rows")
        .join(broadcast_if_small(token_counts_df), "token")
        .groupBy("basket_id", "bad")
        .agg(ranked_items.alias("ranked"))
        .groupBy(
            F.col("ranked.token").alias("items"), weak_items["token"].alias("weak")
        )
        .agg(F.sum("bad").alias("bad"))
        .withColumn("is_long", F.size("items") > _SHORT_PATH_TOKENS)
    )


def _find_frequent_itemsets(
    transactions_df: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Return itemsets found in at least ``min_count`` unwanted URLs, as sorted ``tokens``.

    The result includes every itemset that can become a rule. Each one is either frequent among
    the short transactions alone or occurs in a long transaction.
    """
    short_df = transactions_df.where(~F.col("is_long"))
    long_df = transactions_df.where("is_long")
    url_counts = dict(transactions_df.groupBy("is_long").agg(F.sum("bad")).collect())
    itemset_dfs = [
        long_df.select(F.explode("items").alias("item")).select(
            F.array("item").alias("items")
        )
    ]
    if url_counts.get(False, 0) >= min_count:
        replicated_df = materialize(
            replicate_rows(short_df.select("items", "bad"), "bad")
        )
        model = FPGrowth(minSupport=(min_count - 0.5) / url_counts[False]).fit(
            replicated_df
        )
        itemset_dfs.append(model.freqItemsets.select("items"))
    if True in url_counts:
        itemset_dfs += _mine_long_transactions(transactions_df, min_count, max_tokens)
    return (
        union_all(itemset_dfs).select(F.array_sort("items").alias("tokens")).distinct()
    )


def _mine_long_transactions(
    transactions_df: DataFrame, min_count: int, max_tokens: int
) -> list[DataFrame]:
    """Return the frequent sets of weak ``items`` in long transactions, one DataFrame per set size.

    Support is counted over all transactions. This is depth-limited FP-growth: each frequent
    itemset is extended with the items that precede it in its transactions, which form its
    conditional pattern base.
    """
    empty_itemset = F.array().cast("array<string>")
    num_partitions = get_shuffle_partitions(transactions_df.sparkSession)
    pattern_bases_df = transactions_df.withColumn("items", empty_itemset)
    itemset_dfs = []
    for _ in range(max_tokens):
        extended_df = (
            pattern_bases_df.repartition(num_partitions, "items", "weak")
            .select("*", F.posexplode("weak").alias("place", "item"))
            .select(
                F.array_append("items", F.col("item")).alias("items"),
                F.slice("weak", 1, F.col("place")).alias("weak"),
                "bad",
                "is_long",
            )
        )
        is_candidate = ((F.sum("bad") >= min_count) & F.bool_or("is_long")).alias(
            "is_wanted"
        )
        itemsets_df = materialize(
            extended_df.groupBy("items")
            .agg(is_candidate)
            .where("is_wanted")
            .select("items")
        )
        if not row_count(itemsets_df):
            break
        itemset_dfs.append(itemsets_df)
        pattern_bases_df = extended_df.join(
            broadcast_if_small(itemsets_df), "items", "left_semi"
        )
    return itemset_dfs


def _matches(baskets_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Join each ``basket`` to every rule whose ``tokens`` it contains, using ``key`` as the join key."""
    exploded_df = baskets_df.withColumn("key", F.explode("basket"))
    candidates_df = skew_safe_join(
        exploded_df, rules_df, ["key"], F.col("basket"), "inner"
    )
    return candidates_df.where(F.size(F.array_except("tokens", "basket")) == 0)
