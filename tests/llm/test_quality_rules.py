import time

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import quality_rules, queries
from termloom.llm.quality_rules import RULES, QualityRule, TextStatistics
from tests.llm import brute_force, samples
from tests.support import assert_same_rows, data_folder, table_to_rows

COUNT_COLUMNS = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"


def passes_all_rules(text):
    return not any(
        rule.rejects(TextStatistics((text or "").encode())) for rule in RULES
    )


@settings(deadline=None, derandomize=True)
@given(
    st.text()
    | st.lists(st.sampled_from(["a ", "a ", "b ", "é#", "\n", "\r"]), min_size=30)
)
def test_text_statistics_match_brute_force(fragments):
    text = "".join(fragments)
    statistics = TextStatistics(text.encode())
    assert tuple(
        getattr(statistics, name) for name in COUNT_COLUMNS
    ) == brute_force.counts(text)


def test_cascade_matches_evaluating_all_rules(spark, folder):
    expected = []
    for doc_id, text in samples.read_texts(folder):
        counts = brute_force.counts(text)
        failed = counts[0] < 20 or 100 * counts[4] > 30 * counts[0]
        expected.append(
            (doc_id, *counts, failed, not failed and passes_all_rules(text))
        )
    assert_same_rows(table_to_rows(queries.quality_verdicts(spark, folder)), expected)


def test_rules_accept_high_quality_and_reject_low_quality_documents():
    folder = data_folder("sf0.1")
    texts = {
        doc_id: text
        for doc_id, text in samples.read_texts(folder)
        if text.count(" ") > 20
    }
    passed_by_label = {0: [], 1: []}
    for doc_id, quality in samples.read_rows(folder, "labels", "doc_id", "quality"):
        if doc_id in texts:
            passed_by_label[quality].append(passes_all_rules(texts[doc_id]))
    assert np.mean(passed_by_label[1]) > 0.99 and np.mean(passed_by_label[0]) < 0.05


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [QualityRule(name, bool) for name in ("dear", "cheap", "redundant", "idle")]
    rejected = np.array([[1, 1, 1, 0], [1, 0, 0, 0], [1, 0, 0, 0], [0, 0, 0, 0]], bool)
    cascade = quality_rules.order_rules(rules, rejected, np.array([10, 1, 2, 0.5]))
    assert [step.rule.name for step in cascade] == [
        "cheap",
        "dear",
        "idle",
        "redundant",
    ]
    assert [step.selectivity for step in cascade] == [1 / 4, 2 / 3, 0, 0]


def test_profiling_orders_slow_rule_last(docs_of):
    def slow_predicate(stats):
        start = time.thread_time()
        while time.thread_time() < start + 0.01:
            pass
        return stats.n_words < 3

    rules = [
        QualityRule("slow", slow_predicate),
        QualityRule("quick", lambda stats: stats.n_words < 2),
    ]
    result = quality_rules.apply_quality_rules(
        docs_of([(1, "a"), (2, "a b"), (3, "a b c")]), rules
    )
    assert dict(table_to_rows(result.select("doc_id", "rejected_by"))) == {
        1: "quick",
        2: "slow",
        3: None,
    }


def test_filter_quality_preserves_input_columns(docs_of):
    docs = samples.with_conflicting_columns(
        docs_of(samples.EDGE_CASE_TEXTS)
    ).selectExpr("*", "7 AS kept")
    result = quality_rules.filter_quality(docs).toArrow()
    assert result.column_names == docs.columns and set(result["kept"].to_pylist()) == {
        7
    }
    samples.assert_conflicting_columns_preserved(result)
    expected = [row for row in samples.EDGE_CASE_TEXTS if passes_all_rules(row[1])]
    assert_same_rows(table_to_rows(result.select(["doc_id", "text"])), expected)
