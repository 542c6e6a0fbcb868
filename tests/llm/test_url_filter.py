import random
import re
import string

import pytest
from pyspark.sql import functions as F

from searchlake.llm.bloom_cascade import (
    _count_levels_passed,
    build_cascade,
    with_matched_keys,
)
from searchlake.llm.queries import BLOCKED_HOSTS, URL_RULES, url_verdicts
from searchlake.llm.url_filter import classify_urls
from searchlake.workspace import create_local_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import (
    assert_same_rows,
    get_data_dir,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)


def reference_verdict(url: str | None, rules, blocklist) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = (
        host.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
        slash + path,
    )

    def find_longest_match(entries) -> tuple:
        matches = [
            (len(domain + path_prefix), verdict, domain + path_prefix)
            for domain, path_prefix, verdict in entries
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return max(matches, default=(0, None, None))

    rule_match = find_longest_match(rules)
    blocklist_match = find_longest_match((*entry, "block") for entry in blocklist)
    return (
        host,
        path,
        rule_match[2],
        rule_match[1] or blocklist_match[1] or "allow",
        blocklist_match[2],
    )


def run_url_filter(spark, pages, rules, blocklist):
    return classify_urls(
        with_conflicting_columns(
            create_local_df(spark, pages, "page_id bigint, url string")
        ),
        create_local_df(spark, rules, "host string, path string, verdict string"),
        create_local_df(spark, blocklist, "host string, path string"),
    )


def test_verdicts_match_brute_force(spark):
    # Synthetic URLs.
    hosts = "com .com example.com WWW.Example.COM a.www.example.com badexample.com x.net net. ÉX.org bad.org a.bad.org"
    hosts = [
        *hosts.split(),
        "",
        "example.com:80",
        "me@example.com",
        "tie.org",
        "with space.net",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/es/1?q",
        "/fr/#f",
        "?/en/",
        "#/es/",
        "/ads/1",
        "/é\n",
        "/x://y.com/",
    ]
    urls = [f"https://{host}{path}" for host in hosts for path in paths]
    urls += [
        None,
        "",
        "example.com/en/",
        "://",
        f"http://{'a.' * 5000}net/es/{'b' * 100_000}",
    ]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[30])]
    rules = [
        *URL_RULES,
        ("tie.org", "/", "allow"),
        ("tie.org", "/", "block"),
        ("a.bad.org", "/en/", "allow"),
    ]
    blocklist = [
        ("bad.org", ""),
        ("x.net", "/ads/"),
        ("badexample.com", ""),
        ("bad.org", ""),
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("org", "/", None),
        ("org", "/", "maybe"),
    ]
    verdicts_df = run_url_filter(
        spark,
        pages,
        rules + invalid_rules,
        [*blocklist, (None, None), ("BAD.org", None)],
    )
    assert_same_rows(
        verdicts_df,
        [
            (page_id, *reference_verdict(url, rules, blocklist))
            for page_id, url in pages
        ],
    )


def test_classifies_sample_urls_without_join_or_shuffle(spark):
    verdicts_df = url_verdicts(spark, get_data_dir("sf0.01"))
    blocklist = [(host, "") for host in BLOCKED_HOSTS]
    pages = read_table_rows(get_data_dir("sf0.01"), "pages")
    assert_same_rows(
        verdicts_df,
        [
            (page_id, *reference_verdict(url, URL_RULES, blocklist))
            for page_id, url, _ in pages
        ],
    )
    assert not re.search("Join|Exchange", get_physical_plan(verdicts_df))


def test_deep_bloom_cascade_is_exact_and_compact(spark):
    universe_df = spark.range(60_000).selectExpr("string(id) AS key")
    levels = build_cascade(
        universe_df.filter("key % 10 = 0"), universe_df, first_hashes=2
    )
    assert len(levels) > 3 and sum(bits.nbytes for _, bits in levels) < 3 * 6000
    members_df = universe_df.filter(
        _count_levels_passed(spark, levels, F.array("key"))[0] % 2 == 1
    )
    assert sorted(int(row.key) for row in members_df.collect()) == list(
        range(0, 60_000, 10)
    )


def test_key_list_exceeding_size_limit_is_sharded(spark):
    lookup_keys = set(random.Random(0).sample(range(4000), 600))
    df = spark.range(2000).selectExpr(
        "id", "array(string(id), string(id + 1000)) AS keys"
    )
    matches_df = with_matched_keys(
        df,
        create_local_df(spark, [(str(key),) for key in lookup_keys], "key string"),
        cascade_bytes=700,
    )
    expected = [(i, sorted(map(str, lookup_keys & {i, i + 1000}))) for i in range(2000)]
    assert_same_rows(matches_df.select("id", F.sort_array("hits")), expected)


@pytest.mark.parametrize(
    "pages, rules", [([], URL_RULES), ([(1, "http://a.com/")], [])]
)
def test_empty_tables(spark, pages, rules):
    assert collect_rows(run_url_filter(spark, pages, rules, [])) == [
        (1, "a.com", "/", None, "allow", None)
    ] * len(pages)
