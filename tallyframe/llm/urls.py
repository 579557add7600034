"""URL filtering: allow or block pages by rule, falling back to host reputation in the link graph."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
)

from tallyframe.functions.columns import nested_literal
from tallyframe.llm.frames import skew_safe_join
from tallyframe.llm.link_graph import host_reputation

ALLOW, BLOCK = "allow", "block"
# A quarter of a blocked seed's own distrust: the score each host gets when only three hosts link to that seed.
MAX_DISTRUST = 0.25

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
# Comments and scripts are matched only to be skipped. Nofollow links are excluded because they imply no endorsement.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#\s"'<>]+))"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, limited to paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    max_distrust: float = MAX_DISTRUST,
) -> DataFrame:
    """Return `host`, `path`, `rule`, `verdict`, `trust` and `distrust` for each page (`page_id`, `url`, `html`).

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is blocked when its host's
    distrust exceeds both `max_distrust` and its trust. `seeds` (`host`, `is_trusted`) may be a table of any size; it
    defaults to the hosts for which the rules allow, or block, more than half of the pages. Rules are scanned
    linearly, so large host allowlists and blocklists belong in `seeds`.

    A null URL, or one without `://`, gets an empty host and path and is allowed. Null HTML has no links, and long
    HTML is searched in full. Duplicate rows are each classified and other columns are ignored. Empty input returns
    no rows.
    """
    parsed_urls = pages.select(
        "page_id",
        _extract_host("url").alias("host"),
        _extract_url_part("url", 2).alias("path"),
    )
    with_rules = parsed_urls.withColumn("fit", _find_matching_rule(rules)).select(
        *parsed_urls.columns, "fit.rule", "fit.verdict"
    )
    reputation = host_reputation(
        extract_host_links(pages),
        _select_seeds_by_majority(with_rules) if seeds is None else seeds,
    )
    scored = skew_safe_join(with_rules, reputation, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = col("distrust") > greatest("trust", lit(max_distrust))
    return scored.withColumn(
        "verdict", coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return a (`source`, `target`) host edge for each link that specifies a host."""
    targets = array_remove(
        array_distinct(regexp_extract_all("html", lit(_LINK_PATTERN), 1)), ""
    )
    links = pages.select(
        _extract_host("url").alias("source"), explode_outer(targets).alias("target")
    )
    return links.filter("source != '' AND target IS NOT NULL").withColumn(
        "target", _ascii_lower(col("target"))
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(url_col: str, group: int) -> Column:
    return coalesce(regexp_extract(url_col, _URL_PATTERN, group), lit(""))


def _extract_host(url_col: str) -> Column:
    return _ascii_lower(_extract_url_part(url_col, 1))


def _find_matching_rule(rules: Sequence[UrlRule]) -> Column:
    if invalid_rules := [
        rule for rule in rules if rule.verdict not in (ALLOW, BLOCK) or not rule.host
    ]:
        raise ValueError(
            f"A rule needs a host, and must allow or block: {invalid_rules}"
        )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    entries = [
        {
            **rule._asdict(),
            "rule": rule.host + rule.path,
            "suffix": f".{rule.host.lower()}",
        }
        for rule in sorted_rules
    ]
    rule_array = nested_literal(
        entries, "array<struct<rule:string,verdict:string,suffix:string,path:string>>"
    )
    dotted_host = concat(lit("."), "host")
    path = col("path")
    return get(
        F.filter(
            rule_array,
            lambda rule: dotted_host.endswith(rule["suffix"])
            & path.startswith(rule["path"]),
        ),
        0,
    )


def _select_seeds_by_majority(with_rules: DataFrame) -> DataFrame:
    majority_flags = (
        (2 * count_if(col("verdict") == verdict) > count("*")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    hosts = with_rules.groupBy("host").agg(*majority_flags)
    return hosts.filter(col(ALLOW) | col(BLOCK)).select(
        "host", col(ALLOW).alias("is_trusted")
    )
