import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from termloom import cli
from termloom.jobs import exported, indexing, searching
from termloom.jobs.resumable import ResumableSearch, StageFailedError
from termloom.sources.corpus import Corpus
from termloom.sources.exports import parse_postings, read_export_folders
from tests import brute_force
from tests.support import (
    assert_same_rows,
    physical_plan,
    table_to_rows,
    read_output_lines,
)

EIGHT_DOCUMENTS = [
    ("a.html", "alpha beta" + " gamma" * 3),
    ("b.txt", "alpha " * 62 + "beta " * 7 + "gamma " * 96 + "delta " * 24),
    ("c.txt", "alpha beta"),
    *((f"pad{i}.txt", "filler") for i in range(5)),
]
RANKED_LINES = {
    "alpha beta": [
        "b.txt\t2.616802963316167",
        "a.html\t1.128542860877125",
        "c.txt\t1.128542860877125",
    ],
    "gamma delta": ["b.txt\t4.355816884975425", "a.html\t1.032463449816228"],
}
MANY_DOCUMENTS = [(f"d {n}", f"w{n % 50} " + "fish " * (1 + n % 3)) for n in range(400)]


@pytest.mark.parametrize("query", RANKED_LINES)
def test_scores_are_written_at_full_precision(corpus_of, tmp_path, query):
    searching.export_ranking(corpus_of(EIGHT_DOCUMENTS), query, tmp_path / "ranking")
    searching.export_hits(corpus_of(EIGHT_DOCUMENTS), query, tmp_path / "hits")
    assert read_output_lines(tmp_path / "ranking") == RANKED_LINES[query]
    assert read_output_lines(tmp_path / "hits") == sorted(RANKED_LINES[query])


def test_empty_query_writes_empty_result(corpus_of, tmp_path):
    searching.export_hits(corpus_of(EIGHT_DOCUMENTS), " ", tmp_path / "hits")
    assert read_output_lines(tmp_path / "hits") == []
    assert (tmp_path / "hits" / "_SUCCESS").exists()


def test_existing_output_folder_raises(corpus_of, tmp_path):
    with pytest.raises(FileExistsError):
        indexing.export_term_counts(corpus_of(EIGHT_DOCUMENTS), tmp_path)
    assert not any(tmp_path.iterdir())


def test_failed_stage_raises_and_writes_no_success_marker(spark, tmp_path):
    text = F.when(F.col("id") < 3, "fine").otherwise(F.raise_error("unreadable"))
    corpus = Corpus.from_table(spark.range(4).withColumn("text", text), "id")
    with pytest.raises(Exception, match="unreadable"):
        indexing.export_tfidf(corpus, tmp_path / "out")
    assert not (tmp_path / "out" / "_SUCCESS").exists()


@pytest.mark.usefixtures("many_partitions")
def test_output_is_globally_sorted_across_part_files(corpus_of, tmp_path):
    corpus = corpus_of(MANY_DOCUMENTS)
    searching.export_ranking(corpus, "fish", tmp_path / "ranking")
    indexing.export_term_counts(corpus, tmp_path / "counts")
    indexing.write_sorted_counts(corpus, tmp_path / "sorted")
    assert all(len(list(folder.glob("part-*"))) > 1 for folder in tmp_path.iterdir())

    ranking = brute_force.ranking(brute_force.postings(MANY_DOCUMENTS), "fish")
    written_ids = [
        line.split("\t")[0] for line in read_output_lines(tmp_path / "ranking")
    ]
    assert written_ids == [doc_id for doc_id, _, _ in ranking]
    counts = sorted(brute_force.counts(MANY_DOCUMENTS).items())
    assert read_output_lines(tmp_path / "counts") == [
        f"{t}#####{d}\t{n}" for (t, d), n in counts
    ]
    part_files = sorted((tmp_path / "sorted").glob("part-*"))
    written_rows = [
        row for part in part_files for row in table_to_rows(pq.read_table(part))
    ]
    assert written_rows == [
        (*key, n, position) for position, (key, n) in enumerate(counts, 1)
    ]


def test_exports_round_trip_and_reject_invalid_doc_ids(spark, corpus_of, tmp_path):
    documents = [("k=v #1", "\ufeff"), ("#lead", "a.### b."), ("a\tb", "c")]
    weights = table_to_rows(
        indexing.export_tfidf(corpus_of(documents), tmp_path / "out")
    )
    assert_same_rows(weights, brute_force.weights(documents))

    parsed = parse_postings(
        read_export_folders(spark, [tmp_path / "out"], "export_dir")
    )
    accepted = table_to_rows(parsed.select("term", "doc_id", "value"))
    rejected = table_to_rows(pq.read_table(tmp_path / "out" / "_rejected"))
    assert {doc_id for _, doc_id, _ in rejected} == {"#lead", "a\tb"}
    assert sorted(accepted + rejected) == sorted(weights)


def test_search_pushes_term_filter_down_to_index(spark, corpus_of, tmp_path):
    indexing.write_index(corpus_of(EIGHT_DOCUMENTS), tmp_path / "index")
    top_hits = searching.search_index(spark, tmp_path / "index", "alpha beta", limit=2)
    assert "PushedFilters: [In(term, [alpha,beta])]" in physical_plan(top_hits)


def test_limit_applies_per_query(corpus_of, queries_of, tmp_path):
    corpus = corpus_of(EIGHT_DOCUMENTS)
    queries = queries_of(RANKED_LINES)
    top_hits = searching.write_batch_rankings(
        corpus, queries, tmp_path / "out", limit=1
    )
    assert sorted(table_to_rows(top_hits.select("query_id", "doc_id"))) == [
        (0, "b.txt"),
        (1, "b.txt"),
    ]


@pytest.mark.usefixtures("many_partitions")
def test_runs_with_any_name_share_part_files_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    long_name = "/a folder" * 56
    output_dir = tmp_path / "out"
    lines = [(long_name, f"d{n}\t{n * 37 % 2000}.5") for n in range(2000)]
    lines += [(f"run{n // 2}", f"d{n}\t{n}.0") for n in range(4000)]
    # Synthetic bad input: a doc ID that the line format cannot represent, and a malformed line.
    invalid_lines = [("run1", "a\rb\t2.5"), ("run1", "d\tNaN")]
    exported.rank_hits(
        spark.createDataFrame(lines + invalid_lines, ["run_dir", "line_text"]),
        output_dir,
    )

    lines_by_part = {
        int(part.name[5:10]): part.read_text().splitlines()
        for part in output_dir.glob("part-*")
    }
    actual = [
        (run, line)
        for run, part, offset, n_lines in sorted(
            table_to_rows(pq.read_table(output_dir / "_runs"))
        )
        for line in lines_by_part[part][offset : offset + n_lines]
    ]
    assert actual == sorted(
        lines, key=lambda row: (row[0], -float(row[1].split("\t")[1]))
    )
    assert 1 < len(lines_by_part) < 10
    assert table_to_rows(pq.read_table(output_dir / "_quarantine")) == invalid_lines[1:]


def test_rank_hits_preserves_leading_byte_order_mark(spark, tmp_path):
    lines = spark.createDataFrame([("run", "\ufeffa\t1.5")], ["run_dir", "line_text"])
    exported.rank_hits(lines, tmp_path / "out")
    reloaded = read_export_folders(spark, [tmp_path / "out"], "run_dir")
    assert table_to_rows(reloaded.select("line_text")) == [("\ufeffa\t1.5",)]


def test_export_folders_with_same_basename_are_distinct(spark, corpus_of, tmp_path):
    export_dirs = [tmp_path / month / "counts" for month in ("may", "june")]
    for export_dir in export_dirs:
        indexing.export_term_counts(corpus_of([("a", "x x")]), export_dir)
    lines = read_export_folders(spark, export_dirs, "export_dir")
    merged = exported.merge_counts(lines, tmp_path / "all")
    assert table_to_rows(merged.select("term", "doc_id", "cnt")) == [("x", "a", 4)]


class InterruptedSearch(ResumableSearch):
    stop_in = None

    def write_stage(self, update, name, df):
        if name == self.stop_in:
            super().write_stage(update, name, df.limit(1))
            raise InterruptedError
        return super().write_stage(update, name, df)


def test_search_resumes_from_any_failed_stage(corpus_of, tmp_path):
    stages = ["frequencies", "weights", "scores", "ranking"]
    job = InterruptedSearch(corpus_of(EIGHT_DOCUMENTS), tmp_path)
    for stage in stages:
        job.stop_in = stage
        with pytest.raises(StageFailedError, match=stage):
            job.run("alpha beta")
    job.stop_in = None
    expected = brute_force.ranking(brute_force.postings(EIGHT_DOCUMENTS), "alpha beta")
    assert_same_rows(table_to_rows(job.run("alpha beta")), expected)

    history = job.history()
    assert [run["status"] for run in history] == ["failed"] * 4 + ["succeeded"]
    outcomes = [outcome for run in history for outcome in run["stages"].items()]
    assert [stage for stage, outcome in outcomes if outcome == "computed"] == stages


def test_changed_input_or_query_invalidates_dependent_stages(corpus_of, tmp_path):
    def run_and_get_outcomes(documents, query):
        job = ResumableSearch(corpus_of(documents), tmp_path)
        job.run(query)
        return list(job.history()[-1]["stages"].values())

    run_and_get_outcomes(EIGHT_DOCUMENTS, "alpha")
    assert (
        run_and_get_outcomes(EIGHT_DOCUMENTS[::-1], "beta")
        == ["reused"] * 2 + ["computed"] * 2
    )
    assert (
        run_and_get_outcomes([*EIGHT_DOCUMENTS, ("empty", None)], "beta")
        == ["computed"] * 4
    )


def test_cli_commands_chain_end_to_end(spark, tmp_path, monkeypatch):
    def run_cli(command, source, target, *options):
        cli.main([command, str(tmp_path / source), str(tmp_path / target), *options])

    (tmp_path / "in").mkdir()
    for name, text in EIGHT_DOCUMENTS:
        (tmp_path / "in" / name).write_text(text)
    monkeypatch.setattr("builtins.input", lambda prompt: "alpha beta")

    run_cli("search", "in", "hits")
    run_cli("rank-hits", "hits", "ranked")
    assert read_output_lines(tmp_path / "ranked") == RANKED_LINES["alpha beta"]
    run_cli("tfidf", "in", "weights")
    run_cli("search-weights", "weights", "weighted hits", "--query", "gamma delta")
    run_cli("rank-hits", "weighted hits", "weighted ranking")
    assert (
        read_output_lines(tmp_path / "weighted ranking") == RANKED_LINES["gamma delta"]
    )
    run_cli("count", "in", "counts")
    run_cli("merge-counts", "counts", "index")
    run_cli("lookup", "index", "best", "--query", "gamma delta", "--limit", "1")
    assert read_output_lines(tmp_path / "best") == RANKED_LINES["gamma delta"][:1]
