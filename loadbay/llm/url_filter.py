"""Rule-based URL filtering that also blocks the aliases of a blocked page.

Addresses linked by redirects and canonical links are grouped using distributed connected components.
A block on any address propagates to its whole component, except for addresses that a rule explicitly allows.
Implemented entirely with DataFrame functions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from loadbay.llm import urls
from loadbay.llm.documents import fingerprint
from loadbay.operators.components import connected_components
from loadbay.operators.sizing import prepare_lookup_table
from loadbay.workspace import checkpoint, stage, staging

ALLOW, BLOCK = "allow", "block"


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_alias`` for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; canonical links and meta refresh redirects are parsed from the
    HTML. ``redirects`` is a crawler log of ``url`` and ``location``. Links are undirected and are followed through
    addresses missing from ``pages``. URLs that differ only in scheme or fragment normalise to the same address.

    A rule matches its ``host`` and all subdomains when its ``path`` is a prefix of the URL path. The longest match
    wins, and allow rules win ties. A page with no matching rule is blocked if a rule blocks any of its aliases,
    with the lexicographically smallest reported as ``blocked_alias``. Otherwise it is allowed.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed. Null HTML, links
    without a valid target and rules without a host or verdict are ignored; a null rule path is treated as empty.
    Duplicate pages produce duplicate rows, and other columns are ignored.
    """
    url = col("url")
    targets = transform(
        urls.extract_aliases(col("html")),
        lambda link: urls.address(urls.resolve_url(url, link)),
    )
    parsed_pages = checkpoint(
        pages.select(
            "page_id",
            urls.extract_host(url).alias("host"),
            urls.path(url).alias("path"),
            urls.address(url).alias("address"),
            targets.alias("targets"),
        )
    )
    links = parsed_pages.select("address", explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(
            redirects.select(
                urls.address(url), urls.address(urls.resolve_url(url, col("location")))
            )
        )
    with staging(pages.sparkSession):
        links = stage(links, "links").filter("address != target")
        addresses = parsed_pages.select("address").union(
            links.select(explode(array("address", "target")))
        )
        rule_matches = checkpoint(_match_rules(addresses.dropna().distinct(), rules))
        blocked_aliases = checkpoint(
            _find_blocked_aliases(rule_matches.filter(col("verdict") == BLOCK), links)
        )
    inherited_block = when(col("rule").isNull(), col("blocked_alias"))
    return (
        parsed_pages.withColumn("node", fingerprint("address"))
        .join(
            rule_matches.drop("address").join(blocked_aliases, "node", "full"),
            "node",
            "left",
        )
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            coalesce(
                "verdict", when(inherited_block.isNotNull(), BLOCK), lit(ALLOW)
            ).alias("verdict"),
            inherited_block.alias("blocked_alias"),
        )
    )


def _match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return ``node``, ``address``, ``rule`` and ``verdict`` for each address that matches a rule.

    Addresses are joined only on prefixes whose length occurs among the host's rules. This avoids a cross product
    for hosts with many rules and many pages.
    """
    valid_rules = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    valid_rules = valid_rules.withColumn(
        "host", urls.extract_host(concat(lit("://"), "host"))
    )
    valid_rules = valid_rules.select(
        "host", concat_ws("", "host", "path").alias("rule"), "verdict"
    )
    verdicts = prepare_lookup_table(
        valid_rules.groupBy("host", "rule").agg(F.min("verdict").alias("verdict"))
    )
    prefix_lengths = prepare_lookup_table(
        valid_rules.groupBy("host").agg(
            collect_set(length("rule") - length("host")).alias("lengths")
        )
    )
    max_labels = valid_rules.select(F.max(size(split("host", r"\.")))).first()[0] or 1

    url = concat(lit("://"), "address")
    host_suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    matches = (
        addresses.select(
            "address",
            urls.extract_host(url).alias("host"),
            urls.path(url).alias("path"),
        )
        .withColumn("host", explode(host_suffixes))
        .join(prefix_lengths, "host")
        .withColumn(
            "rule",
            explode(transform("lengths", lambda n: concat("host", left("path", n)))),
        )
        .join(verdicts, ["host", "rule"])
    )
    longest_match = F.min(struct(-length("rule"), "verdict", "rule"))
    best_matches = matches.groupBy("address").agg(longest_match.alias("best"))
    return best_matches.select(
        fingerprint("address").alias("node"), "address", "best.rule", "best.verdict"
    )


def _find_blocked_aliases(blocked: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked ``node`` whose component has a blocked address, with the smallest as ``blocked_alias``."""
    node_roots = connected_components(
        links.select(fingerprint("address"), fingerprint("target"))
    )
    components = stage(
        node_roots.union(node_roots.select("root", "root").distinct()), "classes"
    )
    blocked_components = (
        components.join(blocked, "node")
        .groupBy("root")
        .agg(F.min("address").alias("blocked_alias"))
    )
    return components.join(stage(blocked_components, "blocked-classes"), "root").drop(
        "root"
    )
