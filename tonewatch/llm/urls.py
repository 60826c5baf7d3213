"""URL filtering by rules and by gradient-boosted trees on lexical features.

The trees are trained with MLlib and then compiled to a single SQL expression. Classification is
therefore a plain projection: it needs no Python UDF or shuffle and works in batch and streaming.
"""

import json
import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    isnotnull,
    length,
    lit,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    translate,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from tonewatch.llm.sampling import balanced_sample
from tonewatch.operators.relational import with_computed
from tonewatch.workspace import materialize

ALLOW, BLOCK = "allow", "block"

# Words in the host names of gambling, adult, pharmacy, advertising and spam sites.
ABUSE_WORDS = (
    "ads adult bet bets betting casino escort gambling phishing pills poker porn spam tracker "
    "viagra warez xxx"
).split()

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)([^#]*)"
_SUFFIX_PRIOR_ROWS = 20

# For a host name word to be suspicious: the minimum number of blocked sites that contain it, and
# their minimum share of all sites that contain it.
_SUSPECT_SITES, _SUSPECT_SHARE = 3, 0.8


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier.

    ``margin`` is a SQL expression over the features, two of which depend on label statistics.
    ``suffix_rates`` maps each domain suffix to its block rate, most frequent suffix first.
    ``suspect_words`` are counted in the host name.
    """

    margin: str
    suffix_rates: dict[str, float]
    usual_rate: float
    suspect_words: tuple[str, ...] = ()


def url_parts() -> dict[str, Column]:
    """Parse ``url`` into ``host`` (ASCII-lowercased), ``path`` and ``query``, empty if absent."""
    host, path, query = (
        regexp_extract(_url(), _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return {"host": host, "path": path, "query": query}


def matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``.

    Ties go to the longer host, then to block rules. The result is null if no rule matches.
    """
    match = when(lit(False), lit(None).cast("struct<name: string, verdict: string>"))
    for verdict, host, path in sorted(rules, key=_precedence, reverse=True):
        is_match = concat(lit("."), "host").endswith(f".{host}") & col(
            "path"
        ).startswith(path)
        rule_struct = struct(
            lit(host + path).alias("name"), lit(verdict).alias("verdict")
        )
        match = match.when(is_match, rule_struct)
    return match


def weak_labels(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    abuse_words: Sequence[str] = ABUSE_WORDS,
) -> DataFrame:
    """Derive a weak ``label`` for each unlabelled ``url``: 1 if its host contains an abuse word.

    The model learns little from these labels beyond the words themselves. URLs blocked only by a
    rule get a null label, because rules encode policy that lexical features may not reflect.
    """
    abuse_pattern = rf"(?<![a-z])(?:{'|'.join(map(re.escape, abuse_words))})(?![a-z])"
    blocked_by_rule = matching_rule(rules)["verdict"].eqNullSafe(BLOCK)
    label = when(col("host").rlike(abuse_pattern), 1).when(~blocked_by_rule, 0)
    return (
        pages.select("url").withColumns(url_parts()).select("url", label.alias("label"))
    )


def train_url_model(
    labelled: DataFrame,
    max_rows: int = 20_000,
    trees: int = 12,
    depth: int = 4,
    abuse_words: Sequence[str] = ABUSE_WORDS,
) -> UrlModel:
    """Fit boosted trees on at most ``max_rows`` rows of ``url`` and ``label`` (1 block, 0 allow).

    The sample is class-balanced and reweighted to the original class distribution. Null URLs and
    labels are ignored. With a single class the model always predicts it, and with no data it always
    allows. The suspect words are ``abuse_words`` plus those typical of the sample's blocked sites.
    """
    non_null_urls = labelled.filter(isnotnull("url")).select(
        "url", col("label").cast("int")
    )
    sample, counts = balanced_sample(
        non_null_urls.filter("label IN (0, 1)"), "url", max_rows
    )
    if len(counts) < 2:
        return UrlModel("10D" if 1 in counts else "-10D", {}, 0.0)

    rows_per_class = max_rows // 2
    weights = [max(counts[label] / rows_per_class, 1.0) for label in (0, 1)]
    sample = sample.withColumns({**url_parts(), "weight": lit(weights)[col("label")]})
    sample = materialize(sample.repartition(4), "url-sample")

    base_rate = counts[1] / sum(counts.values())
    blocked = F.sum(col("weight") * col("label")) + _SUFFIX_PRIOR_ROWS * base_rate
    rates = sample.groupBy(_suffix().alias("suffix")).agg(
        (blocked / (F.sum("weight") + _SUFFIX_PRIOR_ROWS)).alias("rate"),
        count("*").alias("rows"),
    )
    suffix_rows = rates.orderBy(desc("rows"), "suffix").collect()
    suffix_rates = {row.suffix: row.rate for row in suffix_rows}
    suspect_words = tuple(sorted({*abuse_words, *_find_suspicious_words(sample)}))

    features = _features(suffix_rates, base_rate, suspect_words)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    examples = assembler.transform(sample.withColumns(features))
    examples = materialize(
        examples.select("features", "label", "weight"), "url-features"
    )
    gbt = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.3, weightCol="weight", seed=0
    )
    model = gbt.fit(examples)
    return UrlModel(
        trees_as_sql(model, list(features)), suffix_rates, base_rate, suspect_words
    )


def is_held_out(folds: int = 5) -> Column:
    """Flag the URLs of about one in ``folds`` sites as the holdout set.

    Splitting by site keeps a site's pages from appearing in both the training and holdout sets.
    """
    return pmod(xxhash64(_site(url_parts()["host"])), lit(folds)) == 0


def evaluate_url_model(
    labelled: DataFrame, model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Return the number of labelled ``urls`` and the block class's ``precision`` and ``recall``.

    Evaluate on sites the model was not trained on. A metric with a zero denominator is null.
    """
    examples = labelled.select("url", col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    predicted = col("verdict") == BLOCK
    actual = col("label") == 1
    return classify_urls(examples.dropna(), model, threshold=threshold).agg(
        count("*").alias("urls"),
        try_divide(count_if(predicted & actual), count_if(predicted)).alias(
            "precision"
        ),
        try_divide(count_if(predicted & actual), count_if(actual)).alias("recall"),
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the model's ``risk`` and the ``verdict``.

    A matching rule takes precedence; otherwise a URL is blocked if ``risk >= threshold``. A ``url``
    that is null or lacks ``://`` has an empty host and path, matches no rule and falls back to the
    model. Rows are classified independently and without truncation, so duplicates are preserved and
    empty input gives empty output. Existing columns are kept unless an added column replaces them.
    """
    parsed = with_computed(pages.select("url", struct("*").alias("row")), **url_parts())
    features = _features(model.suffix_rates, model.usual_rate, model.suspect_words)
    scored = with_computed(parsed, matched=matching_rule(rules), **features)
    scored = with_computed(scored, risk=expr(f"1 / (1 + exp(-2 * ({model.margin})))"))
    model_verdict = when(col("risk") >= threshold, BLOCK).otherwise(ALLOW)
    row = col("row")
    for name, value in {
        "host": col("host"),
        "path": col("path"),
        "rule": col("matched.name"),
        "verdict": coalesce("matched.verdict", model_verdict),
        "risk": col("risk"),
    }.items():
        row = row.withField(name, value)
    return scored.select(row.alias("row")).select("row.*")


def trees_as_sql(model: GBTClassificationModel, feature_names: Sequence[str]) -> str:
    """Compile the weighted sum of the trees to a SQL expression over the named features."""

    def parse_node(lines: Iterator[str]) -> str:
        line = next(lines).strip()
        if line.startswith("Predict:"):
            return f"{line.split()[1]}D"
        feature_index, threshold = re.fullmatch(
            r"If \(feature (\d+) <= (\S+)\)", line
        ).groups()
        left = parse_node(lines)
        _ = next(lines)
        right = parse_node(lines)
        return (
            f"if({feature_names[int(feature_index)]} <= {threshold}D, {left}, {right})"
        )

    return " + ".join(
        f"{weight!r}D * {parse_node(iter(tree.toDebugString.splitlines()[1:]))}"
        for tree, weight in zip(model.trees, model.treeWeights)
    )


def _precedence(rule: Rule) -> tuple:
    return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK


def _find_suspicious_words(sample: DataFrame) -> list[str]:
    sites = sample.groupBy(_site(col("host")).alias("host")).agg(
        F.max("label").alias("label")
    )
    words = sites.select(explode(_host_words()).alias("word"), "label").groupBy("word")
    words = words.agg(F.sum("label").alias("blocked"), avg("label").alias("share"))
    suspect = words.filter(
        (col("blocked") >= _SUSPECT_SITES) & (col("share") >= _SUSPECT_SHARE)
    )
    return [row.word for row in suspect.collect()]


def _features(
    suffix_rates: dict[str, float], base_rate: float, suspect_words: Sequence[str]
) -> dict[str, Column]:
    url = _url()
    host = col("host")
    path = col("path")
    rates = from_json(lit(json.dumps(suffix_rates)), "map<string, double>")
    rate = try_element_at(rates, _suffix())
    features = {
        "suspect_words": size(
            F.filter(_host_words(), lambda word: word.isin(*suspect_words))
        ),
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "site_length": length(_site(host)),
        "host_depth": _count_chars(host, "."),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "host_hyphens": _count_chars(host, "-"),
        "host_digit_ratio": _char_ratio(host, string.digits),
        "host_vowel_ratio": _char_ratio(host, "aeiou"),
        "digit_ratio": _char_ratio(url, string.digits),
        "host_entropy": _entropy(host),
        "url_entropy": _entropy(url),
        "parameters": regexp_count("query", lit("[^?&]+")),
        "suffix_length": length(_suffix()),
        "suffix_block_rate": coalesce(rate, lit(base_rate)),
        "extension_length": length(regexp_extract(path, r"\.(\w{1,8})$", 1)),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _url() -> Column:
    return coalesce(col("url").cast("string"), lit(""))


def _site(host: Column) -> Column:
    return regexp_replace(host, r"^(?:www|m)\.", "")


def _host_words() -> Column:
    return array_distinct(regexp_extract_all("host", lit("[a-z]+"), 0))


def _suffix() -> Column:
    return substring_index(substring_index("host", ":", 1), ".", -1)


def _count_chars(text: Column, characters: str) -> Column:
    return length(text) - length(translate(text, characters, ""))


def _char_ratio(text: Column, characters: str) -> Column:
    return _count_chars(text, characters) / greatest(length(text), lit(1))


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the text in bits per character."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - try_divide(length(replace(text, character)), length(text))
        return acc - coalesce(probability * log2(probability), lit(0.0))

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)
