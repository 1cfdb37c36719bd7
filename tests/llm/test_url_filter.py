"""Tests for URL classification and rule mining. All URLs are synthetic."""

import itertools
import random
import re
from collections import Counter, namedtuple

import pytest

from hubspread.llm import url_filter
from hubspread.llm.queries import LISTED_RULES, url_verdicts
from hubspread.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    ListedRule,
    classify_urls,
    mine_rules,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.texts import lowercase_ascii, get_executed_plan, with_conflicting_columns

Rule = namedtuple("Rule", "tokens confidence support")


def expand_rules(mined_rules):
    """Expand mined rules into the Cartesian product of their token groups."""
    return sorted(
        Rule(sorted(tokens), rule.confidence, rule.support)
        for rule in mined_rules.collect()
        for tokens in itertools.product(*rule.groups)
    )


def make_labelled_df(spark, rows):
    return make_df(spark, "url string, verdict string", rows)


def pages(spark, urls):
    return make_df(spark, "page_id long, url string", enumerate(urls))


def make_labelled_urls(seed, count):
    """Yield (url, verdict) pairs, blocking `/bonus` on `win` hosts and `/pills` on any host."""
    rng = random.Random(seed)
    for i in range(count):
        site = rng.choice(["win", "news", "shop"])
        section = rng.choice(["bonus", "blog", "pills", "help"])
        is_blocked = section == "pills" or (site, section) == ("win", "bonus")
        yield f"https://{site}.example/{section}/{seed}x{i}", (
            BLOCK if is_blocked else ALLOW
        )


def brute_force_rules(rows, min_count=5, min_confidence=0.95):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, verdict in rows:
        parts = re.fullmatch(
            r"\w+://(?P<host>[^/]*)(?P<path>[^?]*)(?P<query>.*)", url
        ).groupdict()
        tokens = sorted(
            {
                f"{part}:{word}"
                for part, text in parts.items()
                for word in re.findall("[a-z0-9]+", text)
            }
        )
        subsets = [
            subset
            for size in range(len(tokens))
            for subset in itertools.combinations(tokens, size + 1)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets if verdict == BLOCK else [])
    base_rate = sum(verdict == BLOCK for _, verdict in rows) / len(rows)
    rules = []
    for tokens in sorted(
        (tokens for tokens in blocked_counts if blocked_counts[tokens] >= min_count),
        key=len,
    ):
        confidence = blocked_counts[tokens] / total_counts[tokens]
        if (
            confidence >= min_confidence
            and confidence > base_rate
            and not any({*r.tokens} < {*tokens} for r in rules)
        ):
            rules.append(
                Rule(list(tokens), confidence, blocked_counts[tokens] / len(rows))
            )
    return sorted(rules)


@pytest.fixture(params=["at once", "by length"])
def either_search(request, monkeypatch):
    if request.param == "by length":
        monkeypatch.setattr(url_filter, "MAX_LISTED_COMBINATIONS", 0)


@pytest.fixture(params=["planned", "joined"])
def either_index(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(url_filter, "MAX_PLANNED_TOKENS", 0)


def test_url_parsing_and_listed_rules_match_brute_force(spark):
    def classify_url(url):
        host_and_path = re.split("[?#]", url.partition("://")[2])[0]
        host, slash, path = host_and_path.partition("/")
        host, path = lowercase_ascii(host), slash + path
        matches = [
            rule
            for rule in LISTED_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        rule = max(matches, key=lambda rule: len(rule.host + rule.path), default=None)
        return (
            url,
            host,
            path,
            rule and rule.host + rule.path,
            rule.verdict if rule else ALLOW,
        )

    parts = [
        ["", "x://"],
        ["", "a.", "É", "."],
        ["", "Example."],
        ["NET", "com", "org", "net."],
        ["", "?", "#", "://"],
    ]
    urls = [
        "".join(url)
        for url in itertools.product(
            *parts, ["", "/", "/en/", "/de/x", "/fr", "/fr/", "/EN/"]
        )
    ]
    result = classify_urls(pages(spark, urls), LISTED_RULES)
    assert collect_sorted_rows(
        result, "url", "host", "path", "rule", "verdict"
    ) == sorted(map(classify_url, urls))


def test_cooccurring_token_groups_form_one_rule_matching_any_token_per_group(
    spark, either_index
):
    def make_url(groups, words, page_id):
        return f"x://site/{'/'.join(f'{group}{word}' for group in groups for word in words)}/{page_id}"

    patterns = {
        "abcd": BLOCK,
        **dict.fromkeys(itertools.combinations("abcd", 3), ALLOW),
    }
    rows = [
        (make_url(groups, range(20), i), verdict)
        for groups, verdict in patterns.items()
        for i in range(8)
    ]
    mined_rules = mine_rules(make_labelled_df(spark, rows))
    assert [list(map(len, rule.groups)) for rule in mined_rules.collect()] == [[20] * 4]
    unseen = sorted(
        (make_url(groups, [7], 99), verdict) for groups, verdict in patterns.items()
    )
    assert (
        collect_sorted_rows(
            classify_urls(pages(spark, dict(unseen)), [], mined_rules), "url", "verdict"
        )
        == unseen
    )


def test_listed_rules_match_subdomains_and_prefer_longest_match(spark):
    cases = {
        "https://A.Example.NET/en/x?q=/de/#f": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
        "http://net/": ("net", "/", "net/", BLOCK),
        "http://.net//": (".net", "//", "net/", BLOCK),
        "http://x.example.com/de/\n1": (
            "x.example.com",
            "/de/\n1",
            "example.com/de/",
            BLOCK,
        ),
        "a?b://Ä.ORG/fr/://c.net/": ("Ä.org", "/fr/://c.net/", "org/fr/", ALLOW),
        "http://example.net": ("example.net", "", None, ALLOW),
        "http://example.net?/": ("example.net", "", None, ALLOW),
        "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
        "http://internet/": ("internet", "/", None, ALLOW),
        "http://example.com/de": ("example.com", "/de", None, ALLOW),
        f"x://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", BLOCK),
        "example.net/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified = collect_sorted_rows(
        classify_urls(pages(spark, cases), LISTED_RULES),
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert [row[1:] for row in classified] == list(cases.values())


def test_ties_resolve_to_block_and_listed_rules_override_mined_rules(
    spark, either_index
):
    listed_rules = [ListedRule("a.b", "/", ALLOW), ListedRule("b", "/xy", BLOCK)]
    mined_rules = make_df(
        spark,
        RULE_SCHEMA,
        [(0.96, 0.5, [["path:bad"]]), (0.99, 0.1, [["host:c"], ["path:bad"]])],
    )
    classified = classify_urls(
        pages(spark, ["x://a.b/xy", "x://a.b/bad", "x://c/BAD", "x://c/good"]),
        listed_rules,
        mined_rules,
    )
    assert collect_sorted_rows(
        classified, "page_id", "rule", "verdict", "mined_rule"
    ) == [
        (0, "b/xy", BLOCK, None),
        (1, "a.b/", ALLOW, None),
        (2, None, BLOCK, ["host:c", "path:bad"]),
        (3, None, ALLOW, None),
    ]


def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    training = list(make_labelled_urls(1, 300))
    total_counts = Counter()
    blocked_counts = Counter()
    for url, verdict in training:
        site, domain, section, page = re.findall(r"\w+", url)[1:]
        tokens = sorted(
            [f"host:{site}", f"host:{domain}", f"path:{section}", f"path:{page}"]
        )
        combinations = [
            subset
            for size in range(1, 5)
            for subset in itertools.combinations(tokens, size)
        ]
        total_counts.update(combinations)
        blocked_counts.update(combinations if verdict == BLOCK else [])
    rules = {
        tokens
        for tokens, count in blocked_counts.items()
        if count >= 5 and count >= 0.95 * total_counts[tokens]
    }
    expected = sorted(
        tokens
        for tokens in rules
        if not any(set(other) < set(tokens) for other in rules)
    )

    noise = [
        (None, BLOCK),
        ("no scheme", BLOCK),
        ("https://news.example/blog", None),
        *[training[0]] * 500,
    ]
    mined_rules = mine_rules(
        with_conflicting_columns(
            make_df(spark, "url string, verdict string", training + noise),
            ["items", "tokens"],
        )
    )
    assert expand_rules(mined_rules) == [
        (list(tokens), 1.0, pytest.approx(blocked_counts[tokens] / 300))
        for tokens in expected
    ]
    assert expected == [("host:win", "path:bonus"), ("path:pills",)]
    unseen = sorted(make_labelled_urls(2, 100))
    assert (
        collect_sorted_rows(
            classify_urls(pages(spark, dict(unseen)), [], mined_rules), "url", "verdict"
        )
        == unseen
    )


def test_mines_long_urls_with_many_shared_tokens(spark):
    path = "/".join(f"w{i}" for i in range(40))
    rows = [(f"x://bad/{path}/{i}", BLOCK) for i in range(6)]
    rows += [(f"x://good/{i}", ALLOW) for i in range(6)]
    mined_rules = mine_rules(make_labelled_df(spark, rows))
    expected = sorted([["host:bad"], *([f"path:w{i}"] for i in range(40))])
    assert [rule.tokens for rule in expand_rules(mined_rules)] == expected


def test_mines_rule_from_tokens_separated_by_rare_tokens(spark):
    def insert_rare_tokens(i, url):
        return url.replace(
            ".example/", f".example/{'-'.join(f'n{i}w{word}' for word in range(30))}/"
        )

    rows = [
        (insert_rare_tokens(i, url), verdict)
        for i, (url, verdict) in enumerate(make_labelled_urls(1, 300))
    ]
    mined_rules = mine_rules(make_labelled_df(spark, rows))
    assert [rule.tokens for rule in expand_rules(mined_rules)] == [
        ["host:win", "path:bonus"],
        ["path:pills"],
    ]
    assert expand_rules(mined_rules)[1].support == pytest.approx(
        sum("/pills/" in url for url, _ in rows) / 300
    )


def test_mines_rule_from_tokens_separated_by_frequent_tokens(spark, either_search):
    template = "https://www.{}.example.com/en/news/world/article/view/full/{}?utm_source=feed&offer={}"
    rows = [
        (
            template.format(site, i, offer),
            BLOCK if (site, offer) == ("win", "bonus") else ALLOW,
        )
        for i, (site, offer, _) in enumerate(
            itertools.product(["win", "shop"], ["bonus", "help"], range(5))
        )
    ]
    mined_rules = mine_rules(make_labelled_df(spark, rows))
    assert (
        expand_rules(mined_rules)
        == brute_force_rules(rows)
        == [(["host:win", "query:bonus"], 1.0, 0.25)]
    )
    assert collect_sorted_rows(
        classify_urls(pages(spark, dict(rows)), [], mined_rules), "url", "verdict"
    ) == sorted(rows)


@pytest.mark.parametrize(("seed", "min_confidence"), [(1, 0.95), (2, 0.7)])
def test_mined_rules_match_brute_force_with_noisy_labels_and_cooccurring_tokens(
    spark, either_search, seed, min_confidence
):
    rng = random.Random(seed)
    rows = []
    for i in range(200):
        words = [
            word
            for word in ["a/twin", "b/second/third", *"cdefgh"]
            if rng.random() < 0.55
        ]
        block_probability = (
            0.9 if {"a/twin", "b/second/third"} <= set(words) or "h" in words else 0.4
        )
        rows.append(
            (
                f"x://site/{'/'.join(words)}/{i}",
                BLOCK if rng.random() < block_probability else ALLOW,
            )
        )
    mined_rules = mine_rules(
        make_labelled_df(spark, rows), min_confidence=min_confidence
    )
    assert expand_rules(mined_rules) == brute_force_rules(
        rows, min_confidence=min_confidence
    )
    assert any(
        {"path:twin", "path:third"} & set(rule.tokens)
        for rule in expand_rules(mined_rules)
    )


def test_shorter_rule_subsumes_much_longer_superset(spark, either_search):
    patterns = [
        ("a/b", BLOCK, 30),
        ("a/b/c/d", BLOCK, 5),
        ("a/b/c", ALLOW, 1),
        ("a/b/d", ALLOW, 1),
    ]
    patterns += [("a/c/d", ALLOW, 20), ("b/c/d", ALLOW, 20)]
    rows = [
        (path, verdict) for path, verdict, copies in patterns for _ in range(copies)
    ]
    rows = [(f"x://site/{path}/{i}", verdict) for i, (path, verdict) in enumerate(rows)]
    mined_rules = mine_rules(make_labelled_df(spark, rows), min_confidence=0.9)
    assert (
        expand_rules(mined_rules)
        == brute_force_rules(rows, min_confidence=0.9)
        == [(["path:a", "path:b"], 35 / 37, 35 / 77)]
    )


def test_mines_long_template_with_tokens_shared_by_other_urls(spark):
    words = [f"w{i}" for i in range(40)]
    rows = [
        (
            f"x://{site}/{'/'.join(words)}/{i}?{offer}",
            BLOCK if (site, offer) == ("win", "bonus") else ALLOW,
        )
        for i, (site, offer, _) in enumerate(
            itertools.product(["win", "shop"], ["bonus", "help"], range(10))
        )
    ]
    rows += [
        (f"x://other/{word}", (ALLOW, BLOCK)[i % 2]) for i, word in enumerate(words)
    ]
    assert expand_rules(mine_rules(make_labelled_df(spark, rows))) == [
        (["host:win", "query:bonus"], 1.0, 0.125)
    ]


def test_drops_rule_with_low_confidence_on_full_urls(spark):
    filler = "/".join(f"w{i}" for i in range(8))
    patterns = {"a/b": BLOCK, f"a/{filler}/b": ALLOW, f"c/{filler}": BLOCK}
    rows = [
        (f"x://site/{path}/{i}", verdict)
        for path, verdict in patterns.items()
        for i in range(6)
    ]
    assert expand_rules(mine_rules(make_labelled_df(spark, rows))) == [
        (["path:c"], 1.0, pytest.approx(1 / 3))
    ]


def test_blocked_urls_without_shared_tokens_produce_no_rules(spark):
    rows = [(f"x://site{i}", (ALLOW, BLOCK)[i % 2]) for i in range(20)]
    assert expand_rules(mine_rules(make_labelled_df(spark, rows))) == []


def test_single_class_labels_produce_no_rules(spark):
    rows = [(f"x://site/{i}", BLOCK) for i in range(20)]
    assert expand_rules(mine_rules(make_labelled_df(spark, rows))) == []


@pytest.mark.parametrize("copies", [0, 3])
def test_handles_duplicates_null_keys_conflicting_columns_and_empty_input(
    spark, copies
):
    df = make_df(spark, "page_id long, url string", [(None, "x://net/")] * copies)
    result = url_verdicts(
        spark,
        {
            "pages": with_conflicting_columns(
                df, ["host", "verdict", "listed", "tokens"]
            )
        },
    )
    assert (
        collect_sorted_rows(result)
        == [(None, "net", "/", "net/", BLOCK, None)] * copies
    )


def test_classifies_pages_in_one_pass_with_builtin_functions(spark, sample_tables):
    result = url_verdicts(spark, sample_tables)
    assert not re.search("Exchange|Join|Python|Arrow|html", get_executed_plan(result))
    assert set(collect_sorted_rows(result.filter("rule IS NULL"), "verdict")) == {
        (ALLOW,),
        (BLOCK,),
    }
