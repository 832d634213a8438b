"""Allow or block URLs by host and path rules, using only built-in Spark functions.

Each URL is expanded into the host-suffix and path-prefix expressions that could match a rule, so
a rule list of any size is matched with an equi-join on the first four bytes of their SHA-256.
Matches are then verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from forecourt.llm.columns import pack_row, unpack_row
from forecourt.operators.frames import prepare_skew_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> DataFrame:
    """Build a DataFrame from a few ``(verdict, host, path)`` rules. Read long lists from files."""
    rule_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    rules_df = spark.range(1, numPartitions=1).select(explode(rule_array).alias("rule"))
    return rules_df.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and a ``verdict`` based on each row's ``url``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is
    a prefix of the URL's path. Precedence goes to the longest rule, then the longer host, then a
    block verdict. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` gets an empty host and path. Rules without a host or
    verdict are ignored, and a rule without a path matches every path. Rows are evaluated
    independently, including duplicates and URLs of any length. Empty input gives empty output.
    ``prefix_bytes`` sets the join key length and does not affect the result.
    """
    rules = rules.filter("host != '' AND verdict IS NOT NULL").select(
        "verdict",
        _lower_ascii(col("host")).alias("suffix"),
        coalesce("path", lit("")).alias("prefix"),
    )
    url = coalesce("url", lit(""))
    parsed = pack_row(
        pages,
        host=_lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)),
        path=regexp_extract(url, _HOST_AND_PATH, 2),
    )

    lookups = _with_hash_prefix(
        _lookup_expressions(parsed.select("host", "path"), rules), prefix_bytes
    )
    hashed_rules = _with_hash_prefix(rules, prefix_bytes).withColumnRenamed(
        "digest", "rule_digest"
    )
    candidates = lookups.select("host", "path", "key", "digest").join(
        hashed_rules, "key"
    )
    rule = concat("suffix", "prefix")
    precedence = struct(
        length(rule),
        length("suffix"),
        col("verdict") == BLOCK,
        rule.alias("rule"),
        "verdict",
    )
    verified_match = when(col("digest") == col("rule_digest"), precedence)
    best_matches = candidates.groupBy("host", "path").agg(
        F.max(verified_match).alias("winner")
    )

    classified = parsed.join(
        prepare_skew_join(best_matches), ["host", "path"], "left"
    ).withColumns(
        {
            "rule": col("winner.rule"),
            "verdict": coalesce("winner.verdict", lit(default)),
        }
    )
    return unpack_row(classified, "host", "path", "rule", "verdict")


def _lookup_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Expand each URL into host suffixes and path prefixes, only at lengths used by some rule."""
    rule_size = struct(
        size(split("suffix", r"\.")).alias("labels"),
        length("prefix").alias("characters"),
    )
    distinct_sizes = rules.agg(collect_set(rule_size)).scalar()
    split_urls = urls.withColumns(
        {"parts": split("host", r"\."), "sizes": distinct_sizes}
    )
    valid_sizes = F.filter(
        "sizes",
        lambda s: (s.labels <= size("parts")) & (s.characters <= length("path")),
    )
    return split_urls.select("host", "path", "parts", inline(valid_sizes)).select(
        "host",
        "path",
        array_join(F.slice("parts", -col("labels"), col("labels")), ".").alias(
            "suffix"
        ),
        left("path", "characters").alias("prefix"),
    )


def _with_hash_prefix(expressions: DataFrame, prefix_bytes: int) -> DataFrame:
    hashed = expressions.withColumn(
        "digest", unhex(sha2(concat("suffix", "prefix"), 256))
    )
    return hashed.withColumn("key", substring("digest", 1, prefix_bytes))


def _lower_ascii(text: Column) -> Column:
    return translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
