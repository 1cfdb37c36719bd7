"""Classify URLs with a curated rule list, falling back to association rules mined from labelled URLs.

Both kinds of rule are looked up in inverted indexes. Small indexes are inlined in the query plan, so classification
is a single pass of built-in functions with no shuffle of pages, regardless of host skew. A larger mined index is joined.
"""

import json
import math
import zlib
from collections.abc import Sequence
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_remove,
    arrays_overlap,
    bit_get,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    crc32,
    explode,
    expr,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    isnull,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from hubspread.llm.columns import (
    lower_ascii,
    restore_input_columns,
    stash_input_columns,
    url_host,
    url_path,
)
from hubspread.sources.workspace import materialize, staged

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.95
MIN_URLS = 5
# If FP-growth could enumerate more itemsets than this, a level-wise search finds the same rules instead.
MAX_LISTED_COMBINATIONS = 1_000_000
# An index of mined rules with more tokens than this is joined instead of inlined in the query plan.
MAX_PLANNED_TOKENS = 20_000

# A mined rule blocks URLs that contain at least one token from each of its groups.
RULE_SCHEMA = "confidence double, support double, groups array<array<string>>"


class ListedRule(NamedTuple):
    """A curated verdict for a lower-case host and all its subdomains, applied to paths that start with `path`."""

    host: str
    path: str
    verdict: str


def url_tokens(url: str | Column) -> Column:
    """Return a URL's distinct host, path and query tokens in order, e.g. `host:example`; empty for a null URL."""
    query = regexp_extract(coalesce(url, lit("")), "://[^?#]*([^#]*)", 1)

    def tokenize(component: str, text: Column) -> Column:
        words = regexp_extract_all(lower_ascii(text), lit(r"[\p{L}\p{N}]{1,64}"), 0)
        return transform(words, lambda word: concat(lit(f"{component}:"), word))

    return array_distinct(
        concat(
            tokenize("host", url_host(url)),
            tokenize("path", url_path(url)),
            tokenize("query", query),
        )
    )


def mine_rules(
    labelled: DataFrame,
    url: str = "url",
    verdict: str = "verdict",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_urls: int = MIN_URLS,
) -> DataFrame:
    """Mine the token itemsets that predict the verdict `block` with FP-growth, as rows of `RULE_SCHEMA`.

    A rule must hold for at least `min_support` of all URLs and `min_urls` URLs, reach `min_confidence`, exceed the
    overall block rate, and not be a superset of another rule. All such rules are found, regardless of URL length.

    The number of itemsets doubles with every token, so the search is pruned losslessly. It skips tokens that are
    infrequent, that form a rule on their own, or that occur in every allowed URL. Tokens that occur in exactly the
    same URLs are treated as one group, both in the search and in the rule. Runtime can still be exponential when many
    URLs contain most of a long list of tokens, each missing different ones.

    Duplicate rows count once. Rows without tokens or without a verdict are ignored, and empty input yields no rules.
    """
    examples = labelled.select(col(url).alias("url"), col(verdict).alias("verdict"))
    examples = (
        examples.filter(col("verdict").isin(ALLOW, BLOCK))
        .distinct()
        .withColumn("tokens", url_tokens("url"))
    )
    with ExitStack() as scratch:
        urls = scratch.enter_context(
            staged(examples.filter(size("tokens") > 0).drop("url"), "url-tokens")
        )
        total_count, blocked_count = urls.agg(
            count("*"), count_if(col("verdict") == BLOCK)
        ).first()
        # Round first so that floating-point error in a product like 0.07 * 100 does not raise the threshold by one.
        min_hits = max(math.ceil(round(min_support * total_count, 6)), min_urls, 1)
        if blocked_count < min_hits:
            return (
                urls.limit(0)
                .select(from_json(lit("{}"), RULE_SCHEMA).alias("rule"))
                .select("rule.*")
            )
        confident = (_confidence() >= min_confidence) & (
            _confidence() > blocked_count / total_count
        )
        token_counts = _count_verdicts(
            urls.withColumn("token", explode("tokens")), "token"
        ).filter(col("hits") >= min_hits)
        token_counts = scratch.enter_context(staged(token_counts, "url-token-uses"))
        rules = token_counts.filter(confident).select(
            array(array("token")).alias("groups"), "hits", "misses"
        )
        # The number of collected tokens is bounded by the mean tokens per URL divided by the minimum support.
        candidate_tokens = [
            row.token
            for row in token_counts.filter(
                ~confident & (col("misses") < total_count - blocked_count)
            ).collect()
        ]
        if (
            len(
                token_groups := _group_equivalent_items(
                    _build_baskets(urls, candidate_tokens)
                )
            )
            > 1
        ):
            rules = rules.union(
                _mine_multi_token_rules(
                    urls, token_groups, min_hits, confident, scratch
                )
            )
        support = (col("hits") / total_count).alias("support")
        return materialize(
            rules.select(_confidence().alias("confidence"), support, "groups"),
            "mined-rules",
        )


def classify_urls(
    pages: DataFrame,
    listed: Sequence[ListedRule],
    mined: DataFrame | None = None,
    url: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `mined_rule` to every row.

    `rule` is the host and path of the longest matching curated rule, which takes precedence; ties resolve to block.
    Otherwise the URL is blocked if a mined rule matches, and `mined_rule` holds the matched tokens of the most
    confident one. All other URLs are allowed, including null URLs and those without `://`, whose host and path are empty.
    Duplicate rows are preserved, empty input yields empty output, and existing columns with these names are overwritten.
    """
    rows = stash_input_columns(
        pages, host=url_host(url), path=url_path(url), tokens=url_tokens(url)
    )
    rows = rows.withColumn(
        "listed", _longest_matching_rule(col("host"), col("path"), listed)
    )
    rows = (
        _with_inline_index_match(rows, [])
        if mined is None
        else _with_best_match(rows, mined)
    )
    matched_tokens = transform(
        "best.groups", lambda group: array_min(array_intersect(group, "tokens"))
    )
    rows = rows.withColumn(
        "mined_rule", when(isnull("listed"), sort_array(matched_tokens))
    )
    verdict = coalesce(
        "listed.verdict", when(isnull("mined_rule"), ALLOW).otherwise(BLOCK)
    )
    rows = rows.withColumns({"rule": col("listed.rule"), "verdict": verdict})
    return restore_input_columns(rows, "host", "path", "rule", "verdict", "mined_rule")


def _count_verdicts(urls: DataFrame, key: str) -> DataFrame:
    """Count blocked URLs as `hits` and allowed URLs as `misses` for each `key`."""
    is_blocked = col("verdict") == BLOCK
    return urls.groupBy(key).agg(
        count_if(is_blocked).alias("hits"), count_if(~is_blocked).alias("misses")
    )


def _confidence() -> Column:
    return col("hits") / (col("hits") + col("misses"))


def _mine_multi_token_rules(
    urls: DataFrame,
    token_groups: dict[str, list[str]],
    least: int,
    confident: Column,
    scratch: ExitStack,
) -> DataFrame:
    """Return `groups`, `hits` and `misses` for the minimal rules over token groups that are not rules on their own."""
    baskets = scratch.enter_context(
        staged(_build_baskets(urls, list(token_groups)), "url-baskets")
    )
    # Upper bound: a basket has 2 ** size itemsets, and a frequent itemset occurs in `least` baskets or more.
    max_itemsets = baskets.agg(F.sum(F.pow(2, size("items")))).first()[0] / least
    miner = (
        _mine_with_fp_growth
        if max_itemsets <= MAX_LISTED_COMBINATIONS
        else _mine_levelwise
    )
    entries = [
        {"key": representative, "group": group}
        for representative, group in token_groups.items()
    ]
    groups = _lookup_postings(col("tokens"), entries, "group array<string>")["group"]
    return _filter_minimal_rules(miner(baskets, least, confident, scratch)).select(
        groups.alias("groups"), "hits", "misses"
    )


def _build_baskets(urls: DataFrame, candidate_tokens: list[str]) -> DataFrame:
    """Return one row per URL containing any `candidate_tokens`, with those tokens as sorted `items` and its verdict."""
    items = sort_array(F.filter("tokens", lambda token: token.isin(candidate_tokens)))
    return urls.select(items.alias("items"), "verdict").filter(size("items") > 0)


def _group_equivalent_items(baskets: DataFrame) -> dict[str, list[str]]:
    """Group items that occur in exactly the same baskets, keyed by each group's first item."""
    exploded = baskets.select("items").distinct().withColumn("item", explode("items"))
    pairs = (
        exploded.select("item", explode("items").alias("other"))
        .groupBy("item", "other")
        .count()
    )
    # Each item is also paired with itself, so its maximum co-occurrence count is its own frequency.
    item_count, other_count = (
        F.max("count").over(Window.partitionBy(side)) for side in ("item", "other")
    )
    pairs = pairs.withColumn(
        "inseparable", col("count") == greatest(item_count, other_count)
    ).filter("inseparable")
    groups = pairs.groupBy("item").agg(sort_array(collect_list("other")).alias("twins"))
    return dict(groups.filter(col("item") == col("twins")[0]).collect())


def _mine_with_fp_growth(
    baskets: DataFrame, least: int, confident: Column, scratch: ExitStack
) -> DataFrame:
    """Return the `confident` rules with `least` hits or more, from all frequent itemsets found by FP-growth."""
    labelled_items = when(
        col("verdict") == BLOCK, array_append("items", BLOCK)
    ).otherwise(col("items"))
    # Subtract 0.5 so that rounding cannot raise the minimum count by one.
    model = FPGrowth(minSupport=(least - 0.5) / baskets.count()).fit(
        baskets.select(labelled_items.alias("items"))
    )
    tokens = sort_array(array_remove("items", BLOCK)).alias("tokens")
    hits = F.max(when(array_contains("items", BLOCK), col("freq")))
    counts = model.freqItemsets.groupBy(tokens).agg(
        hits.alias("hits"), (F.max("freq") - hits).alias("misses")
    )
    return scratch.enter_context(
        staged(counts.filter((size("tokens") > 1) & confident), "url-rules")
    )


def _mine_levelwise(
    baskets: DataFrame, least: int, confident: Column, scratch: ExitStack
) -> DataFrame:
    """Find the same minimal rules as `_mine_with_fp_growth` by extending candidates one token at a time (Apriori).

    Every proper subset of a minimal rule is a candidate: it is frequent, is not a rule, and needs each of its tokens to
    exclude some allowed URL. Few itemsets of a long URL template qualify, even though all of them are frequent.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("hits", "misses")]
    basket_counts = scratch.enter_context(
        staged(_count_verdicts(baskets, "items"), "url-shapes")
    )
    occurrences = basket_counts.withColumn("last", explode("items")).withColumn(
        "tokens", array("last")
    )
    candidates = occurrences.groupBy("tokens").agg(*sum_exprs)
    rules = candidates.limit(0)
    while not candidates.isEmpty():
        occurrences = occurrences.withColumn(
            "last", explode(F.filter("items", lambda item: item > col("last")))
        )
        occurrences = occurrences.withColumn(
            "tokens", array_append("tokens", col("last"))
        )
        counts = (
            occurrences.groupBy("tokens").agg(*sum_exprs).filter(col("hits") >= least)
        )
        counts = scratch.enter_context(staged(counts, "url-combinations"))
        rules = rules.unionByName(counts.filter(confident))
        candidates = scratch.enter_context(
            staged(
                _prune_candidate_itemsets(counts.filter(~confident), candidates),
                "url-stems",
            )
        )
        occurrences = occurrences.join(candidates.select("tokens"), "tokens", "semi")
    return rules


def _prune_candidate_itemsets(
    counts: DataFrame, prev_candidates: DataFrame
) -> DataFrame:
    """Keep the itemsets whose leave-one-out subsets are all in `prev_candidates` and all have more misses."""
    subset_counts = prev_candidates.select(
        col("tokens").alias("shorter"), col("misses").alias("shorter_misses")
    )
    subsets = (
        _explode_subsets(counts)
        .join(subset_counts, "shorter")
        .filter(col("misses") < col("shorter_misses"))
    )
    return (
        subsets.groupBy(*counts.columns)
        .count()
        .filter(col("count") == size("tokens"))
        .drop("count")
    )


def _explode_subsets(counts: DataFrame) -> DataFrame:
    """Explode each itemset into one row per leave-one-out subset, stored in `shorter`."""
    return counts.withColumn(
        "shorter",
        explode(transform("tokens", lambda token: array_remove("tokens", token))),
    )


def _filter_minimal_rules(rules: DataFrame) -> DataFrame:
    """Keep the rules that are not a superset of another rule."""

    def drop_supersets(candidates: DataFrame, subsets: DataFrame) -> DataFrame:
        supersets = subsets.join(
            rules.select(col("tokens").alias("shorter")), "shorter", "semi"
        )
        return candidates.join(supersets.select("tokens"), "tokens", "anti")

    remaining = drop_supersets(rules, _explode_subsets(rules))
    # Confidence is not monotonic as tokens are added, so the few remaining rules may still contain a much shorter one.
    with_bitmasks = remaining.withColumn(
        "choice", explode(sequence(lit(1), expr("shiftleft(1L, size(tokens)) - 2")))
    )
    subset = F.filter("tokens", lambda _, position: bit_get("choice", position) == 1)
    return drop_supersets(remaining, with_bitmasks.withColumn("shorter", subset))


def _longest_matching_rule(
    host: Column, path: Column, listed: Sequence[ListedRule]
) -> Column:
    max_labels = max((rule.host.count(".") + 1 for rule in listed), default=1)
    domains = array(
        *(
            substring_index(host, ".", -num_labels)
            for num_labels in range(1, max_labels + 1)
        )
    )
    entries = [
        {
            "key": domain,
            "length": len(domain + prefix),
            "verdict": verdict,
            "rule": domain + prefix,
            "prefix": prefix,
        }
        for domain, prefix, verdict in listed
    ]
    candidates = _lookup_postings(
        domains, entries, "length int, verdict string, rule string, prefix string"
    )
    return array_max(
        F.filter(candidates, lambda entry: path.startswith(entry["prefix"]))
    )


def _with_best_match(rows: DataFrame, mined: DataFrame) -> DataFrame:
    """Add `best`, the highest-confidence rule that matches a row's `tokens`.

    Each rule is indexed by the tokens of its group shared by the fewest rules. Its other groups are checked after lookup.
    """
    rule_groups = mined.withColumn("group", explode("groups"))
    rule_groups = rule_groups.join(rule_groups.groupBy("group").count(), "group")
    anchored = rule_groups.groupBy("confidence", "support", "groups").agg(
        F.min(struct("count", "group")).alias("anchor")
    )
    index = materialize(
        anchored.withColumn("key", explode("anchor.group")).drop("anchor"), "rule-index"
    )
    if (
        index.agg(F.sum(size(flatten("groups")))).first()[0] or 0
    ) <= MAX_PLANNED_TOKENS:
        return _with_inline_index_match(
            rows, [entry.asDict() for entry in index.collect()]
        )
    postings = index.select(
        "key", struct("confidence", "support", "groups").alias("best")
    )
    candidates = (
        rows.select("tokens")
        .distinct()
        .withColumn("key", explode("tokens"))
        .join(postings, "key")
    )
    best_matches = (
        candidates.filter(_matches_rule(col("best")))
        .groupBy("tokens")
        .agg(F.max("best").alias("best"))
    )
    return rows.join(materialize(best_matches, "rule-matches"), "tokens", "left")


def _with_inline_index_match(rows: DataFrame, index: Sequence[dict]) -> DataFrame:
    return rows.withColumn(
        "best",
        array_max(
            F.filter(_lookup_postings(col("tokens"), index, RULE_SCHEMA), _matches_rule)
        ),
    )


def _matches_rule(rule: Column) -> Column:
    return forall(rule["groups"], lambda group: arrays_overlap(group, "tokens"))


def _lookup_postings(keys: Column, entries: Sequence[dict], fields: str) -> Column:
    """Return the entries whose `key` is in `keys`. Uses an array of hash buckets, as Spark map lookups are linear."""
    buckets = [[] for _ in range(2 * len(entries) + 1)]
    for entry in entries:
        buckets[zlib.crc32(entry["key"].encode()) % len(buckets)].append(entry)
    index = from_json(
        lit(json.dumps(buckets)), f"array<array<struct<{fields}, key string>>>"
    )

    def lookup_key(key: Column) -> Column:
        bucket_id = (crc32(key.cast("binary")) % len(buckets)).cast("int")
        return F.filter(get(index, bucket_id), lambda entry: entry["key"] == key)

    return flatten(transform(keys, lookup_key))
