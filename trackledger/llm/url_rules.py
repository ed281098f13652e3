"""Match URLs against allowlists and blocklists of any size, using equi-joins instead of pattern matching.

Each URL is expanded into lookup expressions, each a host suffix followed by a path prefix. These are joined to the
rules on a prefix of their SHA-256 digest, and candidate matches are verified against the full digest.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.llm.frames import bind_once, pack_row, store, text_or_empty, unpack_row
from trackledger.operators.ranking import newest

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

# Limits the number of distinct rule path lengths collected to the driver.
MAX_RULE_PATH_LENGTH = 8192

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = 4,
    url_col: str = "url",
) -> DataFrame:
    """Add each row's ``host``, ``path``, best matching ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there to
    ``?`` or ``#``. A rule (``RULE_SCHEMA``) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence, with ties broken by longer host, then block over allow. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    A URL that is null or has no ``://`` gets an empty host and path and matches no rule. Long URLs are expanded only
    as far as the rules require. Duplicate rows are preserved, and empty input returns an empty DataFrame. Rules
    without a path match every path, rules without a host or verdict are ignored, and duplicate rules count once.
    Raises ``ValueError`` if a verdict is neither allow nor block, or a rule's path exceeds ``MAX_RULE_PATH_LENGTH``.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "the default must be allow or block, and prefix_bytes between 1 and 7"
        )
    compiled_rules = store(_compile_rules(rules, prefix_bytes))
    url = text_or_empty(url_col)
    rows = pack_row(
        pages,
        host=_ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    )
    lookup_keys = _with_digests(
        _generate_lookup_expressions(
            rows.select("host", "path").distinct(), compiled_rules
        ),
        prefix_bytes,
    )
    # The small side of each join is materialized, so Spark broadcasts it if it fits and splits skewed keys otherwise.
    candidates = lookup_keys.join(
        compiled_rules.withColumnRenamed("digest", "rule_digest"), "prefix"
    )
    matches = candidates.filter(F.startswith("digest", "rule_digest"))
    best_matches = newest(matches, ["host", "path"], ["precedence"]).select(
        "host", "path", "rule", "verdict"
    )
    joined = rows.join(store(best_matches), ["host", "path"], "left")
    return unpack_row(
        joined, "host", "path", "rule", verdict=F.coalesce("verdict", F.lit(default))
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_digests(df: DataFrame, prefix_bytes: int) -> DataFrame:
    """Replace ``expression`` with its SHA-256 ``digest`` and ``prefix``, the digest's leading bytes as a bigint."""
    prefix = F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10).cast(
        "bigint"
    )
    return (
        df.withColumn("digest", F.unhex(F.sha2("expression", 256)))
        .withColumn("prefix", prefix)
        .drop("expression")
    )


def _compile_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = text_or_empty("path")
    verdict = F.col("verdict")
    rule = F.concat(host, path)
    is_valid = host.rlike(r"^[^/]+\z") & ((path == "") | path.startswith("/"))
    compiled_rules = rules.filter(is_valid & verdict.isNotNull()).select(
        rule.alias("expression"),
        rule.alias("rule"),
        verdict,
        F.struct(F.length(rule), F.length(host), verdict == BLOCK).alias("precedence"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        path.endswith("/").alias("is_folder"),
    )
    return _with_digests(compiled_rules.distinct(), prefix_bytes)


def _generate_lookup_expressions(
    urls: DataFrame, compiled_rules: DataFrame
) -> DataFrame:
    """Return one row per URL and lookup ``expression``, limited by the rules' host label counts and path lengths.

    Host suffixes start at label boundaries. Path prefixes are taken at each rule path length; if only folder rules
    have that length, the prefix must end in a slash.
    """
    rule_stats = compiled_rules.agg(
        F.coalesce(F.max("labels"), F.lit(1)).alias("labels"),
        F.max("path_length").alias("longest"),
        F.max(F.when(~F.col("verdict").isin(ALLOW, BLOCK), F.col("verdict"))).alias(
            "unknown"
        ),
    ).first()
    if rule_stats.unknown is not None:
        raise ValueError(f"a rule has the verdict {rule_stats.unknown!r}")
    if (rule_stats.longest or 0) > MAX_RULE_PATH_LENGTH:
        raise ValueError(
            f"a rule's path is longer than {MAX_RULE_PATH_LENGTH} characters"
        )
    path_lengths = (
        compiled_rules.groupBy("path_length").agg(F.bool_and("is_folder")).collect()
    )
    folder_lengths = F.lit(
        [length for length, all_folders in path_lengths if all_folders]
    ).cast("array<int>")
    other_lengths = F.lit(
        [length for length, all_folders in path_lengths if not all_folders]
    ).cast("array<int>")

    path = F.col("path")
    prefix_lengths = F.concat(
        F.filter(folder_lengths, lambda length: F.substring(path, length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )

    def build_host_suffixes(labels: Column) -> Column:
        counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(rule_stats.labels)))
        return F.transform(
            counts, lambda count: F.array_join(F.slice(labels, -count, count), ".")
        )

    return (
        urls.withColumn(
            "suffix", F.explode(bind_once(F.split("host", r"\."), build_host_suffixes))
        )
        .withColumn("cut", F.explode(prefix_lengths))
        .select(
            "host",
            "path",
            F.concat("suffix", F.left(path, F.col("cut"))).alias("expression"),
        )
    )
