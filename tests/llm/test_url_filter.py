import re

from pyspark.sql import functions as F

from termloom.llm import queries, url_filter
from termloom.plans.joins import measure
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, physical_plan, table_to_rows

URL_NORMALIZATION_CASES = {
    "https://user@WWW.Example.com:443//a//b/?z=1&utm_medium=x&&a=2#top": "example.com/a/b?a=2&z=1",
    "http://example.com.?ref=x": "example.com",
    "http://example.com:8080/A?refresh=1": "example.com:8080/A?refresh=1",
    "example.com/a": None,
    None: None,
}


def split_url(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (brute_force.lower(match[1]), match[2]) if match else ("", "")


def test_canonicalize_url(spark):
    urls = spark.createDataFrame(
        [(url,) for url in URL_NORMALIZATION_CASES], "url string"
    )
    assert (
        dict(table_to_rows(urls.select("url", url_filter.canonicalize_url(urls.url))))
        == URL_NORMALIZATION_CASES
    )


def test_url_verdicts_matches_brute_force(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    pages = table_to_rows(
        pages.withColumn("canonical", url_filter.canonicalize_url(pages.url))
    )
    blocklist = {
        key
        for *_, html, key in pages
        if re.search(queries.SPAM_TITLE_PATTERN, html or "")
    } - {None}
    expected = []
    for page_id, url, _, key in pages:
        host, path = split_url(url)
        matching_rules = [
            (rule.host + rule.path, rule.verdict)
            for rule in queries.URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        fallback = None, "block" if key in blocklist else "allow"
        rule, verdict = max(
            matching_rules, key=lambda match: len(match[0]), default=fallback
        )
        expected.append((page_id, host, path, rule, verdict))
    result = queries.url_verdicts(spark, folder)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    assert_same_rows(table_to_rows(result), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(100_000).select(F.col("id").cast("string").alias("key"))
    is_member = F.col("key").cast("int") < 5000
    probed = url_filter.BloomFilter.of(measure(keys.where(is_member)), 16).test(
        keys, "key"
    )
    positive_counts = dict(
        table_to_rows(probed.where("possible").groupBy(is_member).count())
    )
    assert positive_counts[True] == 5000 and 0 < positive_counts[False] < 300


def test_join_removes_false_positives_from_saturated_bloom_filter(spark, nothing_fits):
    page_id = F.expr("if(id % 3 = 0, 7, id)")
    url = F.concat(F.lit("a://b/"), page_id)
    pages = spark.range(3000).select(page_id.alias("page"), url.alias("url"))
    blocklist = pages.where(F.col("page") % 2 == 1)
    result = url_filter.apply_url_rules(
        samples.with_conflicting_columns(pages), blocklist
    )
    assert "ShuffledHashJoin" in physical_plan(result)
    verdicts = result.toArrow()
    samples.assert_conflicting_columns_preserved(verdicts)
    expected = [
        (page, "block" if page % 2 else "allow") for page, _ in table_to_rows(pages)
    ]
    assert_same_rows(table_to_rows(verdicts.select(["page", "verdict"])), expected)
