"""Allow or block web pages using URL rules, falling back to host reputation in the link graph.

Trust propagates along links from trusted hosts (Gyöngyi et al., "Combating Web Spam with TrustRank", 2004),
and distrust propagates backwards from blocked hosts (Krishnan and Raj, "Web Spam Detection with Anti-Trust
Rank", 2006). The implementation uses only native Spark expressions.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrate.functions.numbers import ColumnOrName, total
from roadrate.llm.frames import pack_row, unpack_row
from roadrate.operators.skew import join_lookup
from roadrate.session import materialize, release_materialized

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ANCHOR_PATTERN = r"(?i)<a\s[^<>]*>"
_HREF_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'>]+)"""
_NOFOLLOW_PATTERN = (
    r"""(?i)\srel\s*=\s*(?:"[^"]*|'[^']*)?\b(?:nofollow|sponsored|ugc)\b"""
)


@dataclass(frozen=True)
class GraphSettings:
    """Settings for reputation propagation and host blocking.

    Every seed starts with a mass of 1. Each host retains 1 - `damping` of its incoming mass and propagates
    the rest until the total residual is at most `tolerance`. This bounds the error of every rank regardless
    of the number of seeds. A host is blocked if its distrust exceeds its trust and is at least `min_distrust`.
    That minimum avoids blocking hosts only distantly connected to a blocked seed, and does not apply to
    hosts that link directly to one. Hosts with any of the `blocked_words` in their name are blocked seeds.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 0.01
    blocked_words: tuple[str, ...] = ()

    def __post_init__(self):
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError(
                "The damping must be in [0, 1), and the tolerance positive."
            )


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if null or without `://`."""
    return _ascii_lower(
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`; empty if the URL is null or has no `://`."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def extract_host_links(
    pages: DataFrame, url: str = "url", html: str = "html"
) -> DataFrame:
    """Extract distinct cross-host (`host`, `target`) links, excluding those marked nofollow, sponsored or ugc."""
    anchors = pages.select(
        url_host(url).alias("host"),
        F.explode(F.regexp_extract_all(html, F.lit(_ANCHOR_PATTERN), 0)).alias(
            "anchor"
        ),
    )
    links = anchors.filter(
        F.col("anchor").contains("//") & ~F.col("anchor").rlike(_NOFOLLOW_PATTERN)
    ).select(
        "host",
        _ascii_lower(F.regexp_extract("anchor", _HREF_HOST_PATTERN, 1)).alias("target"),
    )
    return links.filter("host != '' AND target != '' AND host != target").distinct()


def personalized_pagerank(
    links: DataFrame, seeds: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Compute the `rank` of each `host` reachable from the seeds, given distinct (`host`, `target`) links.

    Ranks are not normalized by the number of seeds, so thresholds are comparable across graphs. Mass at
    dangling nodes is not redistributed. Each iteration is one join and one sum, materialized to scratch space.
    """
    link_weights = links.groupBy("host").agg(
        (settings.damping / F.count("*")).alias("share")
    )
    return _propagate_rank(join_lookup(links, link_weights, "host"), seeds, settings)


def _compute_exposure(
    links: DataFrame, seeds: DataFrame, settings: GraphSettings
) -> DataFrame:
    """Compute each host's `rank` as the damped mean rank of the hosts it links to.

    Blocked seeds have the maximum rank and trusted seeds have none. Exposure depends only on where a host's
    outgoing links lead, not on the in-degree of their targets.
    """
    non_seed_links = join_lookup(links, seeds.select("host"), "host", "left_anti")
    link_weights = links.groupBy("host").agg(
        (settings.damping / F.count("*")).alias("share")
    )
    reversed_links = (
        join_lookup(non_seed_links, link_weights, "host")
        .select("target", "host", "share")
        .toDF("host", "target", "share")
    )
    return _propagate_rank(
        reversed_links, seeds.filter(F.col("verdict") == BLOCK), settings
    )


def _propagate_rank(
    links: DataFrame, seeds: DataFrame, settings: GraphSettings
) -> DataFrame:
    """Propagate `rank` until convergence, with each link passing its `share` of the mass at `host` to `target`."""
    weighted_links = materialize(links)
    state = materialize(
        seeds.select("host")
        .distinct()
        .withColumns({"arrived": F.lit(1.0), "moving": F.lit(1.0)})
    )
    residual = state.count()
    while residual > settings.tolerance:
        contribution = F.col("moving") * F.col("share")
        contributions = weighted_links.join(state.filter("moving > 0"), "host").select(
            "target", contribution, contribution
        )
        combined = state.withColumn("moving", F.lit(0.0)).union(contributions)
        next_state = materialize(
            combined.groupBy("host").agg(
                *[F.sum(name).alias(name) for name in ("arrived", "moving")]
            )
        )
        release_materialized(state)
        state = next_state
        residual = next_state.agg(total("moving")).first()[0]
    release_materialized(weighted_links)
    return state.select(
        "host", (F.col("arrived") * (1 - settings.damping)).alias("rank")
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Compute `trust` and `distrust` for each host that has either. `seeds` holds one `verdict` per host.

    Neither score propagates into a seed with the opposite verdict, so linking to a trusted host is never penalized.

    PageRank splits a host's distrust across its incoming links, so members of larger link farms each get less.
    Distrust is therefore floored at the exposure from `_compute_exposure`, which is not split this way.
    """

    def propagate_from_seeds(edges: DataFrame, verdict: str) -> DataFrame:
        opposite_seeds = seeds.filter(F.col("verdict") != verdict).select(
            F.col("host").alias("target")
        )
        filtered_edges = join_lookup(edges, opposite_seeds, "target", "left_anti")
        return personalized_pagerank(
            filtered_edges, seeds.filter(F.col("verdict") == verdict), settings
        )

    trust = propagate_from_seeds(links, ALLOW)
    distrust = propagate_from_seeds(
        links.select("target", "host").toDF("host", "target"), BLOCK
    )
    distrust = (
        distrust.union(_compute_exposure(links, seeds, settings))
        .groupBy("host")
        .agg(F.max("rank"))
    )
    return (
        trust.toDF("host", "trust")
        .join(distrust.toDF("host", "distrust"), "host", "full")
        .fillna(0.0)
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    settings: GraphSettings = GraphSettings(),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add each page's `host`, `path`, matched `rule` and `verdict`, plus its host's `trust` and `distrust`.

    `rules` follows `RULE_SCHEMA`. A rule matches its host and all subdomains by path prefix. The longest
    match takes precedence, with ties going to blocking rules. Unmatched pages are classified using the link
    graph, seeded with hosts for which the rules allow, or block, a majority of known URLs. A host's known
    URLs are its pages, plus its root URL if it has incoming links.

    A null or malformed URL has an empty host, matches no rule or link, and is allowed like any host with
    unknown reputation. Null HTML yields no links. Duplicate rows get the same verdict and add no links.
    Empty input gives empty output.
    """
    rules = materialize(
        rules.select("verdict", _ascii_lower("host").alias("host"), "path")
        .dropna()
        .filter("host != ''")
    )
    parsed_pages = pack_row(pages, host=url_host(url), path=url_path(url))
    links = materialize(extract_host_links(pages, url, html))
    known_urls = parsed_pages.select("host", "path").union(
        links.select("target", F.lit("/"))
    )
    rule_matches = materialize(_match_rules(known_urls, rules))
    seeds = materialize(_select_seed_hosts(rule_matches, settings))
    blocked_seeds = seeds.filter(F.col("verdict") == BLOCK).select(
        F.col("host").alias("target")
    )
    direct_referrers = (
        join_lookup(links, blocked_seeds, "target", "left_semi")
        .select("host", F.lit(True).alias("is_direct"))
        .distinct()
    )
    reputation = materialize(
        compute_host_reputation(links, seeds, settings).join(
            direct_referrers, "host", "left"
        )
    )
    release_materialized(rules, links, seeds)

    trust = F.coalesce("trust", F.lit(0.0))
    distrust = F.coalesce("distrust", F.lit(0.0))
    is_suspicious = F.isnotnull("is_direct") | (distrust >= settings.min_distrust)
    graph_verdict = F.when((distrust > trust) & is_suspicious, BLOCK).otherwise(ALLOW)
    return unpack_row(
        join_lookup(
            parsed_pages.join(rule_matches, ["host", "path"], "left"),
            reputation,
            "host",
        ),
        **{name: F.col(name) for name in ("host", "path", "rule")},
        verdict=F.coalesce("verdict", graph_verdict),
        trust=trust,
        distrust=distrust,
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each distinct host and path with its best-matching `rule` and `verdict`, or nulls if unmatched."""
    n_rules, max_depth = rules.agg(
        F.count("*"), F.max(F.size(F.split("host", r"\.")))
    ).first()
    domain_suffixes = F.array(
        [
            F.substring_index("host", ".", -n_labels)
            for n_labels in range(1, (max_depth or 1) + 1)
        ]
    )
    rule_name = F.concat("host", "path")
    ranked_rules = rules.select(
        F.col("host").alias("domain"),
        F.col("path").alias("prefix"),
        F.struct(F.length(rule_name), "verdict", rule_name.alias("rule")).alias("fit"),
    )
    url_domains = urls.withColumn("domain", F.explode(domain_suffixes))
    matches = join_lookup(
        url_domains,
        ranked_rules,
        "domain",
        only_if=F.startswith("path", "prefix"),
        max_rows=n_rules,
    )
    best_matches = matches.groupBy("host", "path").agg(F.max("fit").alias("fit"))
    return best_matches.select("host", "path", "fit.rule", "fit.verdict")


def _select_seed_hosts(rule_matches: DataFrame, settings: GraphSettings) -> DataFrame:
    def has_majority(verdict: str) -> Column:
        return 2 * F.count_if(F.col("verdict") == verdict) > F.count("*")

    blocked_words = F.lit(list(settings.blocked_words)).cast("array<string>")
    has_blocked_word = F.arrays_overlap(F.split("host", "[^a-z]+"), blocked_words)
    verdict = F.when(has_majority(BLOCK) | has_blocked_word, BLOCK).when(
        has_majority(ALLOW), ALLOW
    )
    return rule_matches.groupBy("host").agg(verdict.alias("verdict")).dropna()


def _ascii_lower(column: ColumnOrName) -> Column:
    return F.translate(column, ascii_uppercase, ascii_lowercase)
