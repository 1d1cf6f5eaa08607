"""Ranked search that checkpoints each stage so an interrupted run can resume."""

import hashlib
import json
import time
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.filesystem import SharedPath
from termloom.operators import scoring
from termloom.operators.indexing import (
    count_terms,
    build_index_from_counts,
    term_frequency,
    tokenize,
)
from termloom.sources.corpus import Corpus
from termloom.sources.table_set import TableSet, Update


class StageFailedError(RuntimeError):
    """Raised when the stage named in the message fails. Earlier checkpoints are preserved."""


class ResumableSearch:
    """Checkpoints frequencies, weights, scores and ranking under one working folder.

    Each stage's folder is keyed by a hash of its inputs: the corpus checksum and, for scores
    and ranking, the query. Results from different inputs are therefore never reused, while a
    new query reuses the weights. A stage is complete only once it is committed.
    """

    def __init__(self, corpus: Corpus, folder: str):
        self._corpus = corpus
        self._spark = corpus.texts.sparkSession
        self._folder = str(folder)
        self._runs = SharedPath(self._spark, folder) / "runs"

    def run(self, query: str) -> DataFrame:
        """Compute any missing stages and return the ranking."""
        run_dir = self._runs / f"{time.time_ns()}-{uuid.uuid4().hex}"
        (run_dir / "started.json").publish_json({"query": query})
        stage_statuses: dict[str, str] = {}
        status = "failed"
        try:
            ranking = self._run_stages(query, stage_statuses)
            status = "succeeded"
            return ranking
        finally:
            (run_dir / "ended.json").publish_json(
                {"status": status, "stages": stage_statuses}
            )

    def history(self) -> list[dict[str, Any]]:
        """Return the ``query``, ``status`` and ``stages`` of each run, oldest first.

        A killed run never writes ``ended.json`` and is reported as failed.
        """
        reports = []
        for run_id in self._runs.names():
            report = {"status": "failed", "stages": {}}
            for path in (
                self._runs / run_id / "started.json",
                self._runs / run_id / "ended.json",
            ):
                if path.exists():
                    report.update(path.read_json())
            reports.append(report)
        return reports

    def write_stage(self, update: Update, name: str, df: DataFrame) -> DataFrame:
        """Write one stage's output. Override this to validate it before it is committed."""
        return update.replace(name, df)

    def _run_stages(self, query: str, stage_statuses: dict[str, str]) -> DataFrame:
        def load_or_compute(
            name: str, inputs: list[str], compute: Callable[[], DataFrame]
        ) -> DataFrame:
            cache_key = hashlib.sha256(json.dumps(inputs).encode()).hexdigest()[:32]
            tables = TableSet(self._spark, f"{self._folder}/{name}-{cache_key}")
            if name in tables.latest():
                stage_statuses[name] = "reused"
                return tables.read(name)
            stage_statuses[name] = "failed"
            try:
                with tables.create() as update:
                    result = self.write_stage(update, name, compute())
            except Exception as error:
                raise StageFailedError(f"the stage {name!r} failed") from error
            stage_statuses[name] = "computed"
            return result

        corpus = self._corpus
        checksum = _compute_corpus_checksum(self._corpus)
        frequencies = load_or_compute(
            "frequencies", [checksum], lambda: _compute_term_frequencies(corpus)
        )
        weights = load_or_compute(
            "weights", [checksum], lambda: _compute_tfidf(frequencies, corpus)
        )
        scores = load_or_compute(
            "scores", [checksum, query], lambda: scoring.score_query(weights, query)
        )
        return load_or_compute(
            "ranking", [checksum, query], lambda: scoring.rank(scores)
        )


def _compute_term_frequencies(corpus: Corpus) -> DataFrame:
    return term_frequency(count_terms(tokenize(corpus))).select("term", "doc_id", "tf")


def _compute_tfidf(frequencies: DataFrame, corpus: Corpus) -> DataFrame:
    postings = build_index_from_counts(
        frequencies, corpus.doc_ids, stored=True
    ).postings
    return postings.select("term", "doc_id", "tfidf")


def _compute_corpus_checksum(corpus: Corpus) -> str:
    """Return a checksum of all ids and texts, independent of row order and partitioning."""
    row_hashes = corpus.texts.select(F.xxhash64("doc_id", "text").alias("hash")).union(
        corpus.doc_ids.select(F.xxhash64("doc_id"))
    )
    n_rows, hash_sum = row_hashes.agg(
        F.count("*"), F.sum(F.col("hash").cast("decimal(38)"))
    ).first()
    return f"{n_rows}:{hash_sum}"
