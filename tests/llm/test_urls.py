"""Test URL rules, and check host reputation against a dense matrix solution. All URLs are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tallyframe.llm import link_graph
from tallyframe.llm.frames import store
from tallyframe.llm.link_graph import AdjacencyLists, host_reputation
from tallyframe.llm.queries import URL_RULES, page_verdicts
from tallyframe.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    extract_host_links,
    classify_pages,
)
from tallyframe.storage import cached
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.support import run_sql_to_pandas, to_pandas, create_spark_df
from tests.test_recovery import simulate_executor_loss

URL_CASES = {
    "https://WWW.Example.NET/en/Page?q=/de/": (
        "www.example.net",
        "/en/Page",
        "example.net/en/",
        ALLOW,
    ),
    "http://example.net/english": ("example.net", "/english", "net/", BLOCK),
    "http://notexample.net/en/": ("notexample.net", "/en/", "net/", BLOCK),
    "http://bare.net?x=/": ("bare.net", "", None, ALLOW),
    "http://port.net:8080/": ("port.net:8080", "/", None, ALLOW),
    "http://cabinet/": ("cabinet", "/", None, ALLOW),
    "ftp://a.example.com/de/#http://b.org/fr/": (
        "a.example.com",
        "/de/",
        "example.com/de/",
        BLOCK,
    ),
    "://Ä.org/fr/x\ny": ("Ä.org", "/fr/x\ny", "org/fr/", ALLOW),
    "example.net/en/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def make_pages_df(spark, urls, htmls=None):
    columns = {
        "url": pa.array(urls, pa.string()),
        "html": pa.array(htmls or [None] * len(urls), pa.string()),
    }
    return with_conflicting_columns(
        create_spark_df(
            spark, page_id=pa.array(range(len(urls)), pa.int64()), **columns
        )
    )


def make_links_html(*hosts):
    return "".join(f'<a href="https://{host}/">link</a>' for host in hosts)


def test_applies_longest_matching_rule_to_every_row(spark):
    pages_df = make_pages_df(spark, list(URL_CASES))
    actual = (
        classify_pages(pages_df.union(pages_df), URL_RULES).orderBy("page_id").collect()
    )
    assert [row[1:5] for row in actual] == [
        expected for expected in URL_CASES.values() for _ in range(2)
    ]


def test_block_rule_wins_ties_and_invalid_rules_raise(spark):
    pages_df = make_pages_df(spark, ["http://a.test/"])
    assert (
        classify_pages(pages_df, [UrlRule(ALLOW, "a.test"), UrlRule(BLOCK, "a.test")])
        .first()
        .verdict
        == BLOCK
    )
    with pytest.raises(ValueError, match="allow or block"):
        classify_pages(pages_df, [UrlRule("maybe", "a.test")])


def test_extracts_only_followable_external_links(spark):
    html = (
        f"<!-- {make_links_html('comment.test')} --><script>'{make_links_html('script.test')}'</script><a href='/local'>{LONG_TEXT}"
        '<a rel="nofollow" href="http://paid.test"><link href="http://style.test"><a data-href="http://data.test">'
        "<A class=x\nHREF = 'HTTP://One.test/x'><a href=//two.test>"
    )
    actual = extract_host_links(
        make_pages_df(spark, ["http://from.test"], [html])
    ).collect()
    assert sorted(actual) == [("from.test", "one.test"), ("from.test", "two.test")]


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark):
    graph = {
        "spam.net": [],
        "feeder.test": ["spam.net"],
        "upstream.test": ["feeder.test"],
        "good.org": ["vouched.test"],
        "vouched.test": ["spam.net"],
        "island.test": ["island.test"],
    }
    pages_df = make_pages_df(
        spark,
        [f"http://{host}/fr/" for host in graph],
        [make_links_html(*hosts) for hosts in graph.values()],
    )
    assert [
        row.verdict for row in sorted(classify_pages(pages_df, URL_RULES).collect())
    ] == [BLOCK] * 3 + [ALLOW] * 3
    custom_seeds_df = create_spark_df(spark, host=["island.test"], is_trusted=[False])
    assert [
        row.verdict
        for row in sorted(classify_pages(pages_df, [], custom_seeds_df).collect())
    ] == [ALLOW] * 5 + [BLOCK]


@pytest.fixture
def hubs_and_losses(spark, monkeypatch):
    """Lower the link threshold so most hosts count as hubs, and simulate executor loss before every step."""

    def store_after_executor_loss(df):
        simulate_executor_loss(spark)
        return store(df)

    monkeypatch.setattr(link_graph, "PART_LINKS", 2)
    monkeypatch.setattr(link_graph, "store", store_after_executor_loss)


@pytest.mark.parametrize(
    "is_hard", [False, True], ids=["plain", "hubs and lost executors"]
)
def test_reputation_matches_personalized_pagerank(spark, request, is_hard):
    if is_hard:
        request.getfixturevalue("hubs_and_losses")
    sources, targets = np.random.default_rng(0).integers(0, 30, (2, 120))
    targets[::3] = 1
    edges_df = create_spark_df(
        spark, source=[*map(str, sources), None], target=[*map(str, targets), "1"]
    )
    seeds_df = create_spark_df(
        spark, host=["0", "0", "1", None], is_trusted=[True, True, False, True]
    )
    actual = to_pandas(
        host_reputation(edges_df, seeds_df, damping=0.5, n_steps=6)
    ).set_index("host")
    actual = actual.reindex(map(str, range(30)), fill_value=0)
    adjacency = np.zeros((30, 30))
    adjacency[sources, targets] = sources != targets
    for score_col, seed, matrix in (
        ("trust", 0, adjacency),
        ("distrust", 1, adjacency.T),
    ):
        transition = 0.5 * matrix / matrix.sum(axis=1, keepdims=True).clip(1)
        np.testing.assert_allclose(
            actual[score_col],
            sum(np.linalg.matrix_power(transition, n) for n in range(7))[seed],
        )


def test_hub_adjacency_list_is_split_and_propagation_does_not_shuffle_edges(
    spark, monkeypatch
):
    monkeypatch.setattr(link_graph, "PART_LINKS", 100)
    graph = AdjacencyLists(
        spark.range(1_000).selectExpr("'hub' AS source", "string(id) AS target")
    )
    with cached(graph.outlets) as adjacency_df:
        assert adjacency_df.selectExpr("max(size(receivers))").first()[0] < 150
        propagated_df = graph.passed_on(
            create_spark_df(spark, is_trusted=[True], host=["hub"], amount=[1.0]),
            damping=0.5,
        )
        plan = propagated_df._jdf.queryExecution().executedPlan().toString()
        assert (
            "Exchange"
            not in plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
        )
        assert sorted(propagated_df.collect()) == sorted(
            (True, str(i), 0.0005) for i in range(1_000)
        )


def test_handles_empty_input(spark):
    assert classify_pages(make_pages_df(spark, []), URL_RULES).collect() == []


def test_classifies_every_page(spark, gappy_dir):
    actual = to_pandas(page_verdicts(spark, gappy_dir), "page_id")
    urls = run_sql_to_pandas(
        gappy_dir, "SELECT coalesce(url, '') AS url FROM pages ORDER BY page_id"
    ).url
    assert list((actual.verdict == BLOCK) & actual.rule.notna()) == list(
        urls.str.contains(r"\.net/(?!en/)|\.com/de/")
    )
