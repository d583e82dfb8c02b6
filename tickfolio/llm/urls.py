"""Classify URLs with explicit rules, falling back to gradient-boosted trees on lexical URL features.

Besides lengths, counts and entropies, the features include target-encoded URL tokens (called *marks* in the schema):
the words, character n-grams and suffix of the host, and the suffix of the path. Each token is counted once per
labelled host so that large sites do not dominate. Training uses out-of-fold statistics, with folds assigned by host,
to match how unseen hosts are scored.

Feature extraction, training and scoring are all DataFrame and SQL operations.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from tickfolio.functions.columns import quoted_columns
from tickfolio.llm.boosting import BoostedTrees, bin_feature, train_boosted_trees
from tickfolio.llm.tables import sanitize_text
from tickfolio.plans.lookup import Lookup
from tickfolio.plans.scratch import materialize

ALLOW, BLOCK = "allow", "block"
#: Keywords for common blocklist categories. They match only as whole words in a host name.
ABUSE_WORDS = (
    *("adult", "porn", "xxx"),
    *("bet", "bets", "betting", "casino", "poker"),
    *("ads", "adserver", "tracker"),
    *("pills", "viagra"),
    *("malware", "phishing", "spam", "warez"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Host tokens: runs of letters, letter 5-grams, and the last domain label.
_HOST_TOKEN_PATTERNS = {
    "word": "([a-z]+)",
    "gram": "(?=([a-z]{5}))",
    "suffix": r"\.([^.:]{1,24})\.?(?::[0-9]*)?\z",
}
_PATH_SUFFIX_PATTERN = r"\.([^./]{1,8})\z"
_NUM_FOLDS = 5
# Weight of the prior, in hosts, when smoothing a token's block rate towards the global rate.
_PRIOR_HOSTS = 5
# Pseudo-count of blocked hosts added for each known suspect word.
_SUSPECT_HOSTS = 50
_ADDED_COLUMNS = ("host", "path", "rule", "verdict", "block_probability")


@dataclass(frozen=True)
class Rule:
    """A verdict for a host and all its subdomains, applied to every path that starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """Host and path as one text, such as `example.org/es/`."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Trained trees, plus counts of labelled `hosts` and `blocked` hosts per token and fold."""

    trees: BoostedTrees
    marks: Lookup


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` to `/`, `?`, `#` or the end, lower-casing A-Z. Empty without `://`."""
    return translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )


def extract_path(url: Column) -> Column:
    """Extract the text after the host, up to `?`, `#` or the end. Empty without `://`."""
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the (name, verdict) of the longest matching rule, or NULL. Ties go to the rule listed first."""
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name string, verdict string>")
    )


def label_urls(
    urls: DataFrame, rules: Sequence[Rule], abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate weak labels (url, blocked) for use when no manual labels exist.

    A URL is labelled blocked only if its host contains an abuse word or is blocked by a site-wide rule.
    Path-specific rules are ignored because they do not describe the whole site.
    """
    host = extract_host(sanitize_text("url"))
    abuse_pattern = "|".join(map(re.escape, abuse_words)) or "(?!)"
    site_rule = match_longest_rule(host, lit("/"), rules)
    is_blocked = host.rlike(f"(?<![a-z])(?:{abuse_pattern})(?![a-z])") | site_rule[
        "verdict"
    ].eqNullSafe(BLOCK)
    return urls.select("url", is_blocked.alias("blocked"))


def train_url_model(
    labelled_urls: DataFrame, suspect_words: Sequence[str] = (), **boosting_params
) -> UrlModel:
    """Train a model on `url` and boolean `blocked`, passing `boosting_params` to `train_boosted_trees`.

    `suspect_words` are host words known to be abusive, whether or not they occur in the labelled URLs. Rows with
    a NULL label are skipped, and rows are not deduplicated for tree training. With no training rows, the model
    predicts a probability of 0.5 for every URL.
    """
    parsed_urls = _parse_urls(
        labelled_urls.select("url", "blocked").filter("blocked IS NOT NULL")
    )
    token_stats = _compute_token_statistics(parsed_urls, suspect_words)
    examples = _with_features(parsed_urls, token_stats, out_of_fold=True).select(
        "features", col("row.blocked").alias("label")
    )
    return UrlModel(train_boosted_trees(examples, **boosting_params), token_stats)


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    block_threshold: float = 0.8,
) -> DataFrame:
    """Add host, path, rule, verdict and block_probability to a DataFrame with a `url` column.

    The longest matching rule determines the verdict. If none matches, `rule` is NULL and the URL is blocked when
    the predicted probability exceeds `block_threshold`. NULL URLs are treated as empty, and long URLs are not
    truncated. Rows are classified independently and none are dropped; empty input returns no rows. Existing
    columns with any of the five output names are replaced.
    """
    featurized = _with_features(_parse_urls(pages.drop(*_ADDED_COLUMNS)), model.marks)
    scored = featurized.withColumns(
        {
            "fit": match_longest_rule(col("host"), col("path"), rules),
            "block_probability": model.trees.probability("features"),
        }
    )
    model_verdict = when(col("block_probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    verdict_columns = {
        "rule": col("fit.name"),
        "verdict": coalesce("fit.verdict", model_verdict),
    }
    return scored.withColumns(verdict_columns).select("row.*", *_ADDED_COLUMNS)


def character_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a string's characters in bits, or 0 for an empty string."""
    length = F.length(text)

    def relative_frequency(character: Column) -> Column:
        return (length - F.length(replace(text, character))) / length

    frequencies = transform(array_distinct(split(text, "")), relative_frequency)
    return when(
        length > 0, aggregate(frequencies, lit(0.0), lambda acc, p: acc - p * log2(p))
    ).otherwise(0.0)


def _parse_urls(urls: DataFrame) -> DataFrame:
    """Parse each URL into components, nesting the input columns in a `row` struct to avoid name collisions."""
    rows = urls.select(
        struct(*quoted_columns(urls)).alias("row"), sanitize_text("url").alias("url")
    )
    parsed_urls = rows.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return parsed_urls.withColumn(
        "path_suffix", lower(regexp_extract("path", _PATH_SUFFIX_PATTERN, 1))
    )


def _with_host_tokens(hosts: DataFrame) -> DataFrame:
    """Explode each row into one row per distinct host token (`kind`, `mark`)."""
    stack_args = ", ".join(
        f"'{kind}', regexp_extract_all(host, r'{regex}', 1)"
        for kind, regex in _HOST_TOKEN_PATTERNS.items()
    )
    token_arrays = hosts.selectExpr(
        "*", f"stack({len(_HOST_TOKEN_PATTERNS)}, {stack_args}) AS (kind, marks)"
    )
    return token_arrays.selectExpr(
        "* EXCEPT (marks)", "explode(array_distinct(marks)) AS mark"
    )


def _compute_token_statistics(
    parsed_urls: DataFrame, suspect_words: Sequence[str]
) -> Lookup:
    """Count total and blocked hosts per token and fold.

    A host counts as blocked for a token if most of its URLs with that token are blocked. An extra final fold
    holds the pseudo-counts for suspect words.
    """
    margins = materialize(
        parsed_urls.groupBy("host", "path_suffix").agg(
            expr("sum(if(row.blocked, 1, -1)) AS margin")
        )
    )
    observations = _with_host_tokens(
        margins.groupBy("host").agg(F.sum("margin").alias("margin"))
    )
    observations = observations.union(
        margins.selectExpr("host", "margin", "'path' AS kind", "path_suffix AS mark")
    )
    observations = observations.selectExpr(
        "kind",
        "mark",
        f"{_excluded_fold_sql(True)} AS fold",
        "1 AS hosts",
        "int(margin > 0) AS blocked",
    )
    words = explode(lit(list(suspect_words)).cast("array<string>"))
    pseudo_counts = parsed_urls.sparkSession.range(1, numPartitions=1).select(
        lit("word"), words, lit(_NUM_FOLDS), lit(_SUSPECT_HOSTS), lit(_SUSPECT_HOSTS)
    )

    def sum_by_fold(column: str) -> Column:
        return array(
            *(
                expr(f"sum(if(fold = {fold}, {column}, 0))")
                for fold in range(_NUM_FOLDS + 1)
            )
        ).alias(column)

    def sum_overall(column: str) -> Column:
        return expr(f"coalesce(sum(if(kind = 'path', {_sum_folds_sql(column)}, 0)), 0)")

    counts = (
        observations.union(pseudo_counts)
        .groupBy("kind", "mark")
        .agg(sum_by_fold("hosts"), sum_by_fold("blocked"))
    )
    return Lookup(
        counts,
        "kind",
        "mark",
        hosts=sum_overall("hosts"),
        blocked=sum_overall("blocked"),
    )


def _excluded_fold_sql(out_of_fold: bool) -> str:
    """Return SQL for the fold to exclude from a row's counts, or -1 to exclude none."""
    return f"int(pmod(xxhash64(host), {_NUM_FOLDS}))" if out_of_fold else "-1"


def _sum_folds_sql(column: str) -> str:
    return " + ".join(f"{column}[{fold}]" for fold in range(_NUM_FOLDS + 1))


def _with_statistics(
    tokens: DataFrame, token_stats: Lookup, out_of_fold: bool
) -> DataFrame:
    """Add each token's smoothed host block `rate` and its `rarity`, both binned."""
    host_count, blocked_count = (
        expr(
            f"coalesce({_sum_folds_sql(column)}, 0) - coalesce(get({column}, {_excluded_fold_sql(out_of_fold)}), 0)"
        )
        for column in ("hosts", "blocked")
    )
    prior_rate = (token_stats.figures["blocked"] + 1) / (
        token_stats.figures["hosts"] + 2
    )
    total_hosts = token_stats.figures["hosts"] * (1 - out_of_fold / _NUM_FOLDS)
    statistics = {
        "rate": bin_feature(
            (blocked_count + _PRIOR_HOSTS * prior_rate) / (host_count + _PRIOR_HOSTS),
            63,
        ),
        "rarity": bin_feature(log2((total_hosts + 1) / (host_count + 1)), 2),
    }
    return token_stats.join(tokens).withColumns(statistics).drop("hosts", "blocked")


def _with_features(
    parsed_urls: DataFrame, token_stats: Lookup, out_of_fold: bool = False
) -> DataFrame:
    url = col("url")
    host = col("host")
    path = col("path")
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, regex: str) -> Column:
        return regexp_count(text, lit(regex))

    host_feature_specs = [
        *((kind, "rate") for kind in _HOST_TOKEN_PATTERNS),
        ("suffix", "rarity"),
    ]
    max_stats = array(
        *(
            expr(f"max(if(kind = '{kind}', {statistic}, 0))")
            for kind, statistic in host_feature_specs
        )
    )
    host_tokens = _with_statistics(
        _with_host_tokens(parsed_urls.select("host").distinct()),
        token_stats,
        out_of_fold,
    )
    host_features = Lookup(
        host_tokens.groupBy("host").agg(max_stats.alias("learnt")), "host"
    )
    path_tokens = host_features.join(parsed_urls).selectExpr(
        "*", "'path' AS kind", "path_suffix AS mark"
    )
    rows = _with_statistics(path_tokens, token_stats, out_of_fold)
    # The trees break split ties by feature order, so host token statistics precede incidental features like length.
    features = [
        *(bin_feature(col("learnt")[i]) for i in range(len(host_feature_specs))),
        *(col("rate"), col("rarity")),
        *(bin_feature(log2(1 + F.length(text)), 6) for text in (url, host, path)),
        *(
            bin_feature(try_divide(count_matches(text, "[0-9]"), F.length(text)), 63)
            for text in (url, host)
        ),
        *(bin_feature(character_entropy(text), 10) for text in (url, host)),
        bin_feature(count_matches(path, "/[^/]")),
        bin_feature(count_matches(host, r"\.")),
        bin_feature(count_matches(query, "[^&;]+")),
    ]
    # Wrapping the array in a generator stops Spark from recomputing a feature for every tree that reads it.
    return rows.withColumn("features", explode(array(array(*features))))
