"""The command line: one subcommand per whole job. A failure in any stage is an error exit."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from termloom.jobs import exported, indexing, searching
from termloom.session import build_session
from termloom.sources.corpus import Corpus
from termloom.sources.exports import read_export_folders
from termloom.sources.sinks import OutputFolder
from termloom.sources.text_files import read_text_files, split_paths

Command = Callable[[SparkSession, argparse.Namespace], object]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.run(SparkSession.getActiveSession() or build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="termloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    corpus_opts = argparse.ArgumentParser(add_help=False)
    corpus_opts.add_argument(
        "--table",
        nargs=2,
        metavar=("ID", "TEXT"),
        help="the input is Parquet with these columns",
    )
    corpus_opts.add_argument(
        "--path-ids", action="store_true", help="keep files of one name apart"
    )
    corpus_opts.add_argument(
        "--codecs",
        default=".gz",
        help="comma-separated suffixes to unpack: .gz, .bz2, .xz",
    )
    query_opts = argparse.ArgumentParser(add_help=False)
    query_opts.add_argument(
        "--query", help="terms separated by spaces; asked for if left out"
    )
    batch_opts = argparse.ArgumentParser(add_help=False)
    batch_opts.add_argument(
        "--queries", required=True, help="Parquet with query_id and query_text"
    )
    query_or_batch_opts = argparse.ArgumentParser(add_help=False)
    query_group = query_or_batch_opts.add_mutually_exclusive_group()
    query_group.add_argument(
        "--query", help="write this query's hit lines; asked for if left out"
    )
    query_group.add_argument(
        "--queries", help="store the hits of this Parquet table of queries"
    )
    limit_opts = argparse.ArgumentParser(add_help=False)
    limit_opts.add_argument(
        "--limit", type=int, help="hits to keep per query; all if left out"
    )

    def add_command(
        name: str, help_text: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.add_argument(
            "input", help="comma-separated folders, files and patterns"
        )
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(run=handler)

    add_command(
        "count",
        "write term counts",
        _make_corpus_command(indexing.export_term_counts),
        corpus_opts,
    )
    add_command(
        "tf",
        "write term frequencies",
        _make_corpus_command(indexing.export_term_frequencies),
        corpus_opts,
    )
    add_command(
        "tfidf",
        "write term weights",
        _make_corpus_command(indexing.export_tfidf),
        corpus_opts,
    )
    add_command(
        "search",
        "write a query's hits",
        _make_query_command(searching.export_hits),
        corpus_opts,
        query_opts,
    )
    add_command(
        "rank",
        "write them best first",
        _make_query_command(searching.export_ranking),
        corpus_opts,
        query_opts,
    )
    add_command(
        "batch",
        "store the ranked hits of many queries",
        _run_batch_search,
        corpus_opts,
        batch_opts,
        limit_opts,
    )
    add_command(
        "index",
        "store an index for lookups",
        _make_corpus_command(indexing.write_index),
        corpus_opts,
    )
    add_command(
        "lookup",
        "write a query's ranked hits from a stored index",
        _run_index_lookup,
        query_opts,
        limit_opts,
    )
    add_command(
        "load-postings",
        "store posting lines as a table",
        _make_export_command(exported.load_postings),
    )
    add_command(
        "load-hits",
        "store hit lines as a table",
        _make_export_command(exported.load_hits, "run_dir"),
    )
    add_command(
        "merge-counts",
        "index exported counts",
        _make_export_command(exported.merge_counts),
    )
    add_command(
        "weight-tf",
        "weight exported frequencies",
        _make_export_command(exported.compute_tfidf_from_export),
    )
    add_command(
        "search-weights",
        "answer queries from exported weights",
        _run_weights_search,
        query_or_batch_opts,
    )
    add_command(
        "rank-hits",
        "order exported hits",
        _make_export_command(exported.rank_hits, "run_dir"),
    )
    return parser


def _make_corpus_command(job: Callable) -> Command:
    return lambda spark, given: job(_corpus(spark, given), given.output)


def _make_query_command(job: Callable) -> Command:
    return lambda spark, given: job(
        _corpus(spark, given), _get_query(given), given.output
    )


def _make_export_command(job: Callable, folder_column: str = "export_dir") -> Command:
    def run(spark: SparkSession, given: argparse.Namespace) -> None:
        job(read_export_folders(spark, given.input, folder_column), given.output)

    return run


def _run_batch_search(spark: SparkSession, given: argparse.Namespace) -> None:
    queries = spark.read.parquet(given.queries)
    searching.write_batch_rankings(
        _corpus(spark, given), queries, given.output, given.limit
    )


def _run_index_lookup(spark: SparkSession, given: argparse.Namespace) -> None:
    folder = OutputFolder(spark, given.output)
    ranking = searching.search_index(spark, given.input, _get_query(given), given.limit)
    folder.write_hits(ranking, "rank")


def _run_weights_search(spark: SparkSession, given: argparse.Namespace) -> None:
    lines = read_export_folders(spark, given.input, "export_dir")
    if given.queries:
        exported.search_weights(lines, spark.read.parquet(given.queries), given.output)
    else:
        exported.export_weighted_hits(lines, _get_query(given), given.output)


def _corpus(spark: SparkSession, given: argparse.Namespace) -> Corpus:
    if given.table:
        return Corpus.from_table(
            spark.read.parquet(*split_paths(given.input)), *given.table
        )
    files = read_text_files(spark, given.input, split_paths(given.codecs))
    return files.corpus(id_from_path=given.path_ids)


def _get_query(given: argparse.Namespace) -> str:
    return input("Query: ") if given.query is None else given.query
