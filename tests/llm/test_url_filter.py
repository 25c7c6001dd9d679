import duckdb

from tests.helpers import assert_rows, rows
from tests.llm.samples import make_documents_df
from threadloom.llm import queries
from threadloom.llm.url_filter import Rule, UrlVocabulary, classify_urls


def collect_verdicts(spark, urls, *columns, **options):
    result = sorted(
        classify_urls(
            make_documents_df(spark, list(urls)), url="text", **options
        ).collect()
    )
    return {row.text: tuple(row[name] for name in columns) for row in result}


# All URLs are synthetic.
def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://A.Example.COM/en/x?a#b": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://m.www.example.com/en/porn": (
            "m.www.example.com",
            "/en/porn",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "://É.net/fr/a\nb://c#d": ("É.net", "/fr/a\nb://c", "net/fr/", "block"),
        "http://example.org/xxx": ("example.org", "/xxx", None, "block"),
    }
    assert (
        collect_verdicts(
            spark, cases, "host", "path", "rule", "verdict", rules=queries.URL_RULES
        )
        == cases
    )


def test_large_blocklist_with_conflicting_rules_and_deep_subdomains(spark):
    rules = [Rule("block", f"site{i}.example") for i in range(50_000)]
    rules += [
        Rule("allow", "site7.example"),
        Rule("allow", "a.site8.example"),
        Rule("block", "site8.example", "/b/"),
    ]
    cases = {
        "http://www.site49999.example/": ("site49999.example/", "block"),
        "http://site50000.example/": (None, "allow"),
        "http://site7.example/": ("site7.example/", "block"),
        "http://a.site8.example/b/": ("a.site8.example/", "allow"),
        "http://c.site8.example/b/": ("site8.example/b/", "block"),
        f"http://{'a.' * 200_000}site9.example/": ("site9.example/", "block"),
    }
    assert collect_verdicts(spark, cases, "rule", "verdict", rules=rules) == cases


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    cases = {
        "http://essex.example/alphabet/specialist/sexé": (0, 0, "allow"),
        "http://a.example/%50orn2": (1, 0, "block"),
        "http://casino.example/casino/CASINO": (0, 1, "allow"),
        "http://casino-win.example/": (0, 2, "block"),
        "http://free.example/online": (0, 2, "allow"),
        "poker_bonus": (0, 2, "block"),
        "http://a.example/" + "page/" * 100_000 + "warez": (1, 0, "block"),
    }
    assert (
        collect_verdicts(spark, cases, "strict_hits", "soft_hits", "verdict") == cases
    )


def test_overlapping_terms_and_empty_vocabulary(spark):
    overlapping_vocab = UrlVocabulary([], {"a-b": 1, "b-c": 2, "b": 4})
    assert collect_verdicts(
        spark, ["a-b-c"], "soft_hits", "soft_weight", vocabulary=overlapping_vocab
    ) == {"a-b-c": (3, 7.0)}
    assert collect_verdicts(
        spark, ["xxx"], "verdict", vocabulary=UrlVocabulary([], {})
    ) == {"xxx": ("allow",)}


def test_query_matches_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        assert_rows(
            rows(queries.url_verdicts(spark, corpus_dir)),
            conn.sql(queries.URL_VERDICTS_SQL).fetchall(),
        )
