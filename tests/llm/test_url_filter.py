"""Tests for URL filter decisions against a brute-force reference. All URLs are synthetic."""

import random
import re

import pytest

from marketlens.llm import jobs
from marketlens.llm.url_filter import RULE_SCHEMA, apply_url_rules
from marketlens.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.llm.corpora import write_tables, documents, lower_ascii, read_sample_rows

PAGES_SCHEMA = "page_id long, url string"
URLS = [
    *(None, "", "example.com/en/", "://", "http://"),
    *("http://com", "http://com/", "http://xcom/", "http://a.com?x=/en/"),
    *(
        "HTTP://WWW.Example.COM/en/a",
        "http://www.example.com/EN/",
        "http://x.www.example.com/en/#top",
    ),
    *(
        "http://badexample.com/en/",
        "http://example.com/en",
        "http://example.com:80/en/",
        "http://example.com./en/",
    ),
    *(
        "http://É.net/es/é",
        "a?b://c.net/fr/x://d.com/",
        "http://.net/es/\nx",
        "http://a.org/#://b.com/",
    ),
    "http://" + "a." * 20_000 + "net/fr" + "/b" * 20_000,
]


def expected_url_decisions(pages, rules, default="allow"):
    for page_id, url in pages:
        host, path = re.match(
            r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
        ).groups()
        host = lower_ascii(host)
        matching_rules = [
            (
                len(suffix + prefix),
                len(suffix),
                decision == "block",
                suffix + prefix,
                decision,
            )
            for decision, suffix, prefix in rules
            if (host == suffix or host.endswith("." + suffix))
            and path.startswith(prefix)
        ]
        yield page_id, host, path, *max(matching_rules, default=(None, default))[-2:]


def test_decisions_match_brute_force_reference(spark, tiny_dir, tmp_path):
    pages = [
        *enumerate(URLS, 5000),
        *read_sample_rows(spark, tiny_dir, "pages", ("page_id", "url")),
    ]
    pages += [(None, URLS[9]), (None, None), *[(5009, URLS[9])] * 7]
    decisions_df = jobs.url_verdicts(
        spark, write_tables(tmp_path, pages=documents(spark, pages, PAGES_SCHEMA))
    )
    assert_same_rows(
        decisions_df.collect(), expected_url_decisions(pages, jobs.URL_RULES)
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_prefix_collisions_ties_and_host_skew(spark):
    rng = random.Random(3)

    def generate_host_and_path(num_labels, path_length):
        return ".".join(rng.choices("abc", k=num_labels)), "/" + "".join(
            rng.choices("xy/", k=path_length)
        )

    decisions = rng.choices(["allow", "block"], k=500)
    rules = [
        (decision, *generate_host_and_path(rng.randint(2, 4), rng.randint(1, 4)))
        for decision in decisions
    ]
    pages = [
        (
            page_id,
            (
                "https://" + "".join(generate_host_and_path(4, 5))
                if page_id % 3
                else "http://a.b/x"
            ),
        )
        for page_id in range(1500)
    ]
    invalid_rules = [(None, "a", "/"), ("block", None, "/"), ("allow", "", "")]
    rules_df = create_small_table(
        spark, [*rules, *invalid_rules, ("allow", "C.C", None)], RULE_SCHEMA
    )
    decisions = apply_url_rules(
        documents(spark, pages, PAGES_SCHEMA), rules_df, default="block", prefix_bytes=1
    )
    assert_same_rows(
        decisions.collect(),
        expected_url_decisions(pages, [*rules, ("allow", "c.c", "")], "block"),
    )


@pytest.mark.parametrize(
    ("pages", "rules"), [([], jobs.URL_RULES), ([(1, URLS[9])] * 2, [])]
)
def test_handles_empty_pages_or_rules(spark, pages, rules):
    decisions_df = apply_url_rules(
        documents(spark, pages, PAGES_SCHEMA),
        create_small_table(spark, rules, RULE_SCHEMA),
    )
    assert_same_rows(decisions_df.collect(), expected_url_decisions(pages, rules))
