from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from termloom.llm.quality_rules import RULES, TextStatistics
from termloom.plans.scratch import stage
from tests.llm import brute_force, samples
from tests.support import data_folder, table_to_rows


def test_pipeline_matches_brute_force(spark):
    folder = data_folder("sf0.001")
    docs = sorted(samples.read_texts(folder))
    filtered = [
        doc
        for doc in docs
        if not any(r.rejects(TextStatistics(doc[1].encode())) for r in RULES)
    ]
    labels = brute_force.components(
        [brute_force.simhash(text) for _, text in filtered], 2
    )
    deduplicated = [filtered[labels.index(label)] for label in set(labels)]
    without_repeats = brute_force.remove_repeated_spans(deduplicated, 200)
    overlaps = brute_force.overlap(
        without_repeats, samples.read_rows(folder, "benchmark"), 10
    )
    decontaminated = [
        doc for doc, overlap in zip(without_repeats, overlaps) if not overlap[2]
    ]
    assert (
        len(docs) > len(filtered) > len(deduplicated) > len(decontaminated)
        and without_repeats != deduplicated
    )

    tokenizer = Tokenizer.from_file(samples.tokenizer_file())
    n_tokens = Counter()
    for doc_id, length in table_to_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "length")
    ):
        n_tokens[doc_id] += length
    assert n_tokens == {
        doc_id: len(tokenizer.encode(text).ids) + 1 for doc_id, text in decontaminated
    }


def test_all_stages_handle_edge_cases_and_conflicting_columns(spark, odd_corpus):
    docs = samples.with_conflicting_columns(
        spark.read.parquet(f"{odd_corpus}/documents.parquet")
    )
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for _, transform in filter_stages:
        filtered = stage(transform(spark, docs, odd_corpus))
        assert filtered.dtypes == docs.dtypes
        docs = filtered
    rows = table_to_rows(docs.select("doc_id", "text", "n_chars"))
    expected_ids = [6, 7, 10, 12, 13, 14, 20, 21, 21, None, None, 2**62]
    assert Counter(doc_id for doc_id, *_ in rows) == Counter(expected_ids)
    assert all(
        len(text) == n_chars and samples.PASSAGE not in text
        for _, text, n_chars in rows
    )
    assert pack(spark, docs, odd_corpus).where("start = 0").count() == len(expected_ids)


@pytest.mark.parametrize("documents", [[], [(1, None, None, None, None)]])
def test_empty_or_fully_filtered_input_returns_no_rows(spark, tmp_path, documents):
    folder = samples.write_tables(tmp_path, {"documents": documents})
    assert table_to_rows(corpus_pipeline.run(spark, folder)) == []
