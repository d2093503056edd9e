"""Classify URLs against any number of rules, using only built-in Spark functions.

Each rule is indexed by one token, an alphanumeric run that every matching URL must contain. The token that is rarest
among the input URLs is chosen. URLs are joined to rules on their tokens, so only the candidate rules' regular
expressions are evaluated.

Rules are rows of ``rule, part, verdict, priority, regex, tokens``, as produced by ``build_site_rules`` and
``build_pattern_rules``, so a blocklist of millions of hosts is just a larger DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    when,
)

from tablewright.llm.urls import parse_url_parts
from tablewright.llm.words import ascii_lower
from tablewright.operators.skew import Lookup, broadcast_or_salt
from tablewright.session import create_local_df

ALLOW, BLOCK = "allow", "block"
SITE = "site"

# Patterns for gambling, adult, pharma, piracy, spam and advertising hosts, and for pages without prose content.
BLOCKLIST_PATTERNS = {
    "host": """
        casino casinos poker roulette jackpot slots bets betting sportsbook adult xxx porn escort escorts camgirls
        pills viagra cialis no-prescription warez keygen cracked torrents spam link-farm content-farm payday-loans
        free-money ads adserver adclick popunder tracker malware phishing
    """,
    "path": """
        /wp-admin /wp-login.php /xmlrpc.php /cgi-bin/ /login /logout /signin /signup /cart /checkout /unsubscribe
        /ads/ /adserver/ /banners/ /redirect/ /calendar/*/day/ .exe| .apk| .dmg| .msi| .zip| .torrent| .css| .js|
    """,
    "query": "phpsessid= jsessionid= sessionid= replytocom= add-to-cart= action=login action=edit",
}

_TOKEN_PATTERN = "[a-z0-9]+"
# Added to every URL's tokens; rules without a literal token are indexed by it.
_WILDCARD_TOKEN = ""
_SITE_PRIORITY_OFFSET = 1 << 32


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from rows of ``verdict, host, path``.

    A site rule matches its host and all subdomains when its path is a prefix of the URL's path. It takes priority
    over all pattern rules and shorter site rules. A null path is treated as empty; rows with a null host or verdict
    are dropped.
    """
    host = ascii_lower("host")
    path = coalesce("path", lit(""))
    return sites.dropna(subset=["verdict", "host"]).select(
        concat(host, path).alias("rule"),
        lit(SITE).alias("part"),
        "verdict",
        (length(concat(host, path)) + lit(_SITE_PRIORITY_OFFSET)).alias("priority"),
        concat(
            lit(r"^(?:[^/]*\.)?"),
            _escape_regex(host),
            lit("(?![^/])"),
            _escape_regex(path),
        ).alias("regex"),
        _extract_complete_tokens(concat(host, lit("/"), path, lit("*"))).alias(
            "tokens"
        ),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from rows of ``verdict, part, pattern``, where ``part`` is ``host``, ``path`` or ``query``.

    A pattern matches anywhere in that part, ignoring ASCII case, but only at token boundaries: ``ads`` does not
    match ``roads``. A ``*`` matches any text and a trailing ``|`` anchors the end. Longer patterns take priority.
    Rows containing a null are dropped.
    """
    pattern = col("pattern")
    body = replace(
        _escape_regex(regexp_replace(pattern, r"\|\z", "")), lit(r"\*"), lit(".*")
    )
    start_anchor = when(pattern.rlike("^[A-Za-z0-9]"), "(?<![a-z0-9])")
    end_anchor = when(pattern.endswith("|"), r"\z").when(
        pattern.rlike(r"[A-Za-z0-9]\z"), "(?![a-z0-9])"
    )
    return patterns.dropna(subset=["verdict", "part", "pattern"]).select(
        pattern.alias("rule"),
        "part",
        "verdict",
        length(pattern).cast("long").alias("priority"),
        concat_ws("", lit("(?is)"), start_anchor, body, end_anchor).alias("regex"),
        _extract_complete_tokens(pattern).alias("tokens"),
    )


def build_blocklist_rules(spark: SparkSession) -> DataFrame:
    """Build block rules from ``BLOCKLIST_PATTERNS``."""
    rows = [
        (BLOCK, part, pattern)
        for part, patterns in BLOCKLIST_PATTERNS.items()
        for pattern in patterns.split()
    ]
    return build_pattern_rules(
        create_local_df(spark, rows, "verdict string, part string, pattern string")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    key: str = "page_id",
    url: str = "url",
) -> DataFrame:
    """Return ``key``, ``host``, ``path`` and the applied ``rule``, ``part`` and ``verdict`` per distinct key and URL.

    The highest-priority matching rule applies, and block rules win ties. If no rule matches, the rule is null and
    the verdict is ``default``. A URL that is null or has no ``://`` has an empty host and path. Null keys are
    treated like any other key, and other columns are ignored.
    """
    urls = pages.select(col(key).alias("key"), col(url).alias("url"))
    parsed = urls.withColumns(parse_url_parts("url"))
    token_array = regexp_extract_all(
        ascii_lower(concat_ws(" ", "host", "path", "query")), lit(_TOKEN_PATTERN), 0
    )
    tokens = parsed.withColumn(
        "token", explode(array_union(token_array, array(lit(_WILDCARD_TOKEN))))
    )

    rule_bytes = 96 + octet_length(concat("token", "rule", "regex"))
    candidates = broadcast_or_salt(
        tokens,
        Lookup(_index_by_rarest_token(rules, tokens), "token", "left"),
        rule_bytes,
    )
    target = when(col("part") == SITE, concat("host", "path"))
    for part in ("host", "path", "query"):
        target = target.when(col("part") == part, col(part))
    matched_rule = when(
        regexp_like(target, col("regex")), struct("priority", "verdict", "rule", "part")
    )

    matches = (
        candidates.groupBy("key", "url")
        .agg(F.max(matched_rule).alias("best"))
        .withColumns(parse_url_parts("url"))
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return matches.select(
        col("key").alias(key), "host", "path", "best.rule", "best.part", verdict
    )


def _index_by_rarest_token(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its rarest ``token``. Rules with a token found in no URL cannot match and are dropped."""
    rule_tokens = rules.withColumn(
        "token", explode(array_append("tokens", _WILDCARD_TOKEN))
    ).drop("tokens")
    lookup = Lookup(rule_tokens.select("token").distinct(), "token", "left_semi")
    token_counts = (
        broadcast_or_salt(
            url_tokens.select("token"), lookup, 48 + octet_length("token")
        )
        .groupBy("token")
        .count()
    )
    with_counts = rule_tokens.join(token_counts, "token", "left").fillna({"count": 0})
    sort_key = struct("count", -length("token"), "token")
    rarest = with_counts.groupBy(*rule_tokens.drop("token").columns).agg(
        F.min(sort_key).alias("rarest")
    )
    return (
        rarest.filter("rarest.count > 0")
        .withColumn("token", col("rarest.token"))
        .drop("rarest")
    )


def _escape_regex(text: Column) -> Column:
    """Escape the text so that it matches literally in a regular expression."""
    return regexp_replace(text, r"\p{Punct}", r"\\$0")


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract the tokens that are not adjacent to a ``*`` wildcard."""
    return regexp_extract_all(
        ascii_lower(pattern), lit(rf"(?<![a-z0-9*]){_TOKEN_PATTERN}+(?!\*)"), 0
    )
