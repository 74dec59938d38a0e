"""Rule-based URL filtering that propagates blocks through redirects and canonical links.

Implemented with DataFrame operations only.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comeback.llm import urls
from comeback.llm.components import connected_components
from comeback.llm.corpus import stored

RULE_SCHEMA = "verdict string, host string, path string"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` per row.

    ``pages`` has ``page_id``, ``url`` and ``html``. Each rule (see RULE_SCHEMA) applies ``allow``
    or ``block`` to a path prefix on a host and its subdomains. The longest matching rule takes
    precedence, and ties resolve to ``allow``.

    Canonical links and refresh redirects in the pages, and the crawler's ``redirects`` from
    ``source`` to ``target``, make addresses aliases of each other, whether or not they were
    fetched. A page with no matching rule is blocked if any alias is, and ``blocked_alias`` is the
    first such alias in sort order. An address allowed by a rule stays allowed and does not
    propagate blocks.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. Null HTML has no
    links, long HTML is not truncated, and a rule with a null path matches all paths. Rules without
    a host or a valid verdict are ignored. Null and duplicate ids pass through, and duplicate rules
    or links have no effect. Other columns are ignored, and any input may be empty.
    """
    url = F.col("url")
    url_parts = [urls.extract_host(url).alias("host"), urls.path(url).alias("path")]
    parsed_pages = pages.select(
        "page_id", *url_parts, urls.extract_address(url).alias("address")
    )
    edges = stored(_build_alias_edges(pages, redirects), "alias-links")
    endpoints = edges.select(F.explode(F.array("source", "target")).alias("address"))
    rule_matches = stored(
        _match_best_rules(parsed_pages.select("address").union(endpoints), rules),
        "ruled-addresses",
    )

    verdicts = stored(
        rule_matches.join(
            _propagate_blocked_verdicts(edges, rule_matches), "address", "full"
        ),
        "verdicts",
    )
    return parsed_pages.join(verdicts, "address", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, if(blocked_alias IS NULL, 'allow', 'block')) AS verdict",
        "if(rule IS NULL, substr(blocked_alias, length('://') + 1), null) AS blocked_alias",
    )


def _build_alias_edges(pages: DataFrame, redirects: DataFrame | None) -> DataFrame:
    """Return the distinct address pairs connected by a link or redirect, excluding self-loops."""
    references = pages.select(
        "url", F.explode(urls.extract_alias_references(F.col("html"))).alias("written")
    )
    edges = references.select("url", urls.resolve_url(F.col("url"), F.col("written")))
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    # Use a generator to evaluate both addresses once; a projection would be inlined into the filter.
    endpoint_columns = [
        urls.extract_address(F.col(name)).alias(name) for name in ("source", "target")
    ]
    edges = edges.toDF("source", "target").select(
        F.inline(F.array(F.struct(*endpoint_columns)))
    )
    return edges.filter("source != target").distinct()


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and ``verdict`` for each ``address`` with a match.

    Addresses are joined on their host suffixes, and then on their path truncated to the prefix
    lengths of those domains' rules. Both are equi-joins, which avoids a cross product of a host's
    pages and rules.
    """
    rules = rules.filter(F.col("verdict").isin("allow", "block")).select(
        "verdict",
        urls.ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
    )
    max_depth = rules.select(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    prefix_lengths = stored(
        rules.select("domain", F.length("prefix").alias("n")).distinct(), "rule-hosts"
    )

    address = F.col("address")
    parsed_addresses = addresses.dropna().distinct()
    parsed_addresses = parsed_addresses.withColumns(
        {"host": urls.extract_host(address), "path": urls.path(address)}
    )
    suffixes_expr = (
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    address_domains = parsed_addresses.selectExpr(
        "address", "path", f"explode(array_distinct({suffixes_expr})) AS domain"
    )
    candidates = address_domains.join(prefix_lengths, "domain").filter(
        "n <= length(path)"
    )
    matches = candidates.withColumn("prefix", F.left("path", "n")).join(
        rules, ["domain", "prefix"]
    )
    rule = F.concat("domain", "prefix").alias("rule")
    best_match = F.min(F.struct(-F.length(rule), "verdict", rule)).alias("best")
    return (
        matches.groupBy("address")
        .agg(best_match)
        .select("address", "best.rule", "best.verdict")
    )


def _propagate_blocked_verdicts(edges: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Return each ``address`` whose connected component contains a blocked address.

    ``blocked_alias`` is the minimum blocked address in the component.
    """
    allowed_addresses = rule_matches.filter("verdict = 'allow'").select("address")
    for endpoint in ("source", "target"):
        edges = edges.join(allowed_addresses.toDF(endpoint), endpoint, "left_anti")
    non_root_members = connected_components(edges).toDF("address", "component")
    members = non_root_members.union(
        non_root_members.select("component", "component").distinct()
    )
    blocked_members = members.join(
        rule_matches.filter("verdict = 'block'"), "address", "left_semi"
    )
    blocked_components = blocked_members.groupBy("component").agg(
        F.min("address").alias("blocked_alias")
    )
    return members.join(
        stored(blocked_components, "blocked-aliases"), "component"
    ).drop("component")
