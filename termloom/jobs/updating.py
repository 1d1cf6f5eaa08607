"""A stored corpus and index that are updated incrementally from a file change feed.

Both track the latest change applied to each file, including deletes, so stale out-of-order
changes and replayed batches have no effect. Each batch is a single commit, and the amount
of data written scales with the batch size, not the corpus size.
"""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.functions.text import split_query, terms
from termloom.operators.indexing import (
    Index,
    count_corpus_terms,
    build_index_from_counts,
    with_idf,
)
from termloom.operators.scoring import score_query
from termloom.operators.versions import change_order, get_latest_changes, is_put
from termloom.plans.joins import (
    Measured,
    join,
    measure,
    prefilter_with_pushdown,
    prefilter,
)
from termloom.plans.partitioning import (
    partitions_to_fit_memory,
    ensure_range_partitioned,
    small_scan_splits,
    sort_stored_rows,
)
from termloom.plans.scratch import cleans_up_scratch, stage
from termloom.sources.corpus import Corpus
from termloom.sources.table_set import Snapshot, TableSet, Update, merge_by_sum

FILE_COLUMNS = ["file_id", "shelf", "folder", "file_name", "modified_at", "text"]
_DECISION_COLUMNS = ["file_id", "file_name", "change_kind", "changed_at", "change_id"]
_PAIR = ("term", "doc_id")


class StoredCorpus:
    """A merge-on-read table of files.

    A merge only appends to ``files``. Until the next compaction, readers use the ``overrides``
    table to determine which row of a changed file is current, if any.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tables = TableSet(spark, path)

    def create(self, files: DataFrame) -> None:
        """Write the initial version. The directory must not already contain one."""
        with self.tables.create() as update:
            update.replace("files", files.select(*FILE_COLUMNS, _null_change_id()))

    @cleans_up_scratch
    def merge(self, changes: DataFrame) -> None:
        """Upsert a batch of changes in one commit."""
        with self.tables.update() as update:
            new_changes, change_metadata = _record_newer_changes(update, changes)
            if change_metadata.n_rows:
                puts = new_changes.where(is_put()).withColumn(
                    "modified_at", F.col("changed_at")
                )
                update.append("files", puts.select(*FILE_COLUMNS, "change_id"))
                update.append("overrides", change_metadata.rows, get_latest_changes)

    def compact(self) -> None:
        """Rewrite the table without superseded or deleted rows."""
        with self.tables.update() as update:
            update.replace(
                "files", _read_current_files(update).select("*", _null_change_id())
            )
            update.drop("overrides")

    def read(self) -> DataFrame:
        """Return the files as of the latest commit."""
        return _read_current_files(self.tables.latest())


class IncrementalIndex:
    """Term counts that are maintained incrementally, without rereading previously indexed text.

    ``files`` holds each file's latest change and its terms, sorted by file. ``counts`` holds
    signed deltas, sorted by term and document: a replaced file's counts are retracted by appending
    their negatives, and the two cancel out when segments are compacted. A batch therefore reads
    only the files it changes, and a search only its query terms. Weights depend on every document,
    so they are computed at read time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tables = TableSet(spark, path)

    @cleans_up_scratch
    def create(self, files: DataFrame) -> None:
        """Index the files as the initial version. The directory must not already contain one."""
        with self.tables.create() as update:
            null_changed_at = F.lit(None).cast("timestamp").alias("changed_at")
            change_kind = F.lit("put").alias("change_kind")
            puts = files.select(
                "file_id",
                "file_name",
                change_kind,
                null_changed_at,
                _null_change_id(),
                "text",
            )
            stored_files = update.replace(
                "files", _with_terms(ensure_range_partitioned(puts, "file_id"))
            )
            update.replace(
                "counts",
                sort_stored_rows(_compute_initial_counts(stored_files), *_PAIR),
            )

    @cleans_up_scratch
    def keep_statistics(self) -> None:
        """Start maintaining each term's ``df`` and ``n_tokens`` in the ``terms`` table.

        Every batch then has to look up its existing counts, but ``vocabulary`` avoids a full scan.
        """
        with self.tables.update() as update:
            if "terms" not in update:
                update.replace(
                    "terms", _compute_term_stats(_read_reusable_counts(update))
                )

    @cleans_up_scratch
    def apply(self, changes: DataFrame) -> None:
        """Index a batch of changes in one commit."""
        with self.tables.update() as update:
            self.apply_within(update, changes)

    @staticmethod
    def apply_within(update: Update, changes: DataFrame) -> None:
        """Index a batch of changes within a transaction opened by the caller."""
        signed_versions = _get_signed_versions(update.read("files"), changes)
        if signed_versions.isEmpty():
            return
        new_versions = signed_versions.where(F.col("sign") > 0).drop("sign")
        update.append(
            "files", new_versions.sortWithinPartitions("file_id"), _compact_files
        )
        stored_counts = update.read("counts")
        count_deltas = _count_signed_terms(
            signed_versions, F.col("sign")
        ).sortWithinPartitions(*_PAIR)
        with small_scan_splits(count_deltas.sparkSession):
            count_deltas = update.append("counts", count_deltas, _compact_counts)
        if "terms" in update:
            update.append(
                "terms",
                _compute_term_deltas(stored_counts, count_deltas),
                merge_by_sum("df", "n_tokens"),
            )

    def compact(self) -> None:
        """Rewrite the tables, dropping superseded rows and deltas that cancel out."""
        compactors = {
            "files": _compact_files,
            "counts": _compact_counts,
            "terms": merge_by_sum("df", "n_tokens"),
        }
        with self.tables.update() as update:
            for table, compactor in compactors.items():
                if table in update:
                    update.replace(table, compactor(update.read(table)))

    def vocabulary(self) -> DataFrame:
        """Return ``term``, ``df``, ``n_tokens``, ``n_docs`` and ``idf`` for each indexed term."""
        snapshot = self.tables.latest()
        if "terms" in snapshot:
            return with_idf(
                merge_by_sum("df", "n_tokens")(snapshot.read("terms")),
                _read_doc_ids(snapshot),
            )
        return with_idf(
            _compute_term_stats(_read_reusable_counts(snapshot)),
            _read_doc_ids(snapshot),
        )

    def read(self) -> Index:
        """Return the full index as of the latest commit."""
        snapshot = self.tables.latest()
        return build_index_from_counts(
            _read_reusable_counts(snapshot), _read_doc_ids(snapshot), stored=True
        )

    def search(self, query: str) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each hit, aggregating only the query terms' rows."""
        snapshot = self.tables.latest()
        counts = _read_document_counts(snapshot).where(
            F.col("term").isin(split_query(query))
        )
        return score_query(
            build_index_from_counts(counts, _read_doc_ids(snapshot)).postings, query
        )


def split_by_arrival(changes: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a backlog into consecutive batches of roughly equal size by ``received_at``."""
    arrival_micros = F.unix_micros("received_at")
    quantiles = [batch_number / n_batches for batch_number in range(1, n_batches + 1)]
    cutoffs = (
        changes.agg(F.percentile_approx(arrival_micros, quantiles)).first()[0]
        or [0] * n_batches
    )
    received_by = [
        F.lit(False),
        *(arrival_micros <= cutoff for cutoff in cutoffs[:-1]),
        F.lit(True),
    ]
    return [
        changes.where(current & ~previous)
        for previous, current in pairwise(received_by)
    ]


def _record_newer_changes(
    update: Update, changes: DataFrame
) -> tuple[DataFrame, Measured]:
    """Find and record the changes that are newer than their file's latest stored change.

    Returns the full change rows and their metadata, which excludes the text.
    """
    new_changes = get_latest_changes(changes)
    if "decisions" in update:
        changed_file_ids = measure(changes.select("file_id").distinct())
        stored_changes = prefilter(
            update.read("decisions"), changed_file_ids, "file_id"
        )
        latest_stored = measure(
            stored_changes.groupBy("file_id").agg(F.max(change_order()).alias("stored"))
        )
        is_newer = F.col("stored").isNull() | (change_order() > F.col("stored"))
        new_changes = (
            join(new_changes, latest_stored, "file_id", "left")
            .where(is_newer)
            .drop("stored")
        )
    new_changes = stage(new_changes)
    change_metadata = measure(new_changes.select(_DECISION_COLUMNS))
    if change_metadata.n_rows:
        update.append("decisions", change_metadata.rows, get_latest_changes)
    return new_changes, change_metadata


def _read_current_files(snapshot: Snapshot) -> DataFrame:
    files = snapshot.read("files")
    if "overrides" not in snapshot:
        return files.select(FILE_COLUMNS)
    latest_change_id = F.col("change_id").alias("deciding")
    overrides = measure(
        get_latest_changes(snapshot.read("overrides")).select(
            "file_id", latest_change_id
        )
    )
    joined = join(files, overrides, "file_id", "left")
    return joined.where(F.col("change_id").eqNullSafe(F.col("deciding"))).select(
        FILE_COLUMNS
    )


def _null_change_id() -> Column:
    return F.lit(None).cast("long").alias("change_id")


def _with_terms(files: DataFrame) -> DataFrame:
    return files.select(
        *_DECISION_COLUMNS, F.when(is_put(), terms(F.col("text"))).alias("terms")
    )


def _get_signed_versions(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return a batch's new file versions with ``sign`` 1 and the versions they replace with -1.

    Only the version keys are shuffled to select them, not the term arrays.
    """
    latest_changes = measure(
        get_latest_changes(changes).select(*_DECISION_COLUMNS, "text")
    )
    stored_versions = prefilter_with_pushdown(
        stored, latest_changes, "file_id"
    ).withColumn("sign", F.lit(-1))
    versions = stored_versions.union(
        _with_terms(latest_changes.rows).withColumn("sign", F.lit(1))
    )
    versions = versions.withColumn(
        "version", F.struct("file_id", "changed_at", "change_id", "sign")
    )
    # A file has at most one version in each of the few segments. Ties go to the stored version.
    newest_first = Window.partitionBy("file_id").orderBy(change_order().desc(), "sign")
    is_delta = (F.first("sign").over(newest_first) > 0) & (
        F.dense_rank().over(newest_first) <= 2
    )
    ignored_versions = measure(
        versions.withColumn("idle", ~is_delta).where("idle").select("version")
    )
    return stage(
        join(versions, ignored_versions, "version", "anti").drop("version"),
        compact=True,
    )


def _count_signed_terms(files: DataFrame, sign: Column) -> DataFrame:
    term = F.explode("terms").alias("term")
    doc_id = F.col("file_name").alias("doc_id")
    return merge_by_sum("cnt")(files.select(term, doc_id, sign.alias("cnt")))


def _compute_initial_counts(files: DataFrame) -> DataFrame:
    """Count terms like ``_count_signed_terms``, but for a full corpus.

    Most documents consist of a single file and need no aggregation across files.
    """
    tokenized = files.selectExpr("file_name AS doc_id", "terms AS text")
    corpus = Corpus(tokenized, tokenized.select("doc_id"), id_per_text=True)
    return stage(count_corpus_terms(corpus, lambda tokens: tokens), compact=True)


def _compact_files(files: DataFrame) -> DataFrame:
    return get_latest_changes(files).orderBy("file_id")


def _compact_counts(counts: DataFrame) -> DataFrame:
    return merge_by_sum("cnt")(counts).orderBy(*_PAIR)


def _compute_term_stats(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("cnt").alias("n_tokens")
    )


def _compute_term_deltas(stored: DataFrame, count_deltas: DataFrame) -> DataFrame:
    """Compute the change in ``df`` and ``n_tokens`` from adding ``count_deltas`` to ``stored``.

    A batch has far fewer distinct terms and documents than (term, document) pairs, so each key
    set is still small enough to broadcast.
    """
    old_counts = prefilter_with_pushdown(
        stored, measure(count_deltas.select("term").distinct()), "term"
    )
    old_counts = prefilter(
        old_counts, measure(count_deltas.select("doc_id").distinct()), "doc_id"
    )
    zero = F.lit(0).cast("long")
    combined = old_counts.select(
        *_PAIR, F.col("cnt").alias("old"), zero.alias("added")
    ).union(count_deltas.select(*_PAIR, zero, "cnt"))
    sums = combined.groupBy(*_PAIR).agg(*(F.sum(c).alias(c) for c in ("old", "added")))
    present_before = F.col("old") > 0
    present_after = F.col("old") + F.col("added") > 0
    changed_by_term = sums.where(F.col("added") != 0).groupBy("term")
    return changed_by_term.agg(
        (F.count_if(present_after) - F.count_if(present_before)).alias("df"),
        F.sum("added").alias("n_tokens"),
    )


def _read_document_counts(snapshot: Snapshot) -> DataFrame:
    return merge_by_sum("cnt")(snapshot.read("counts"))


def _read_reusable_counts(snapshot: Snapshot) -> DataFrame:
    """Return the same rows as ``_read_document_counts`` in a form that is cheap to reread.

    Only documents changed since the last compaction need aggregating. If their ID hashes can be
    broadcast, all other counts are read directly from storage without being materialized.
    """
    changed_doc_ids = measure(
        snapshot.read_appended("counts").select("doc_id").distinct()
    )
    if not changed_doc_ids.hashes_fit:
        return _materialize_summed_counts(snapshot.read("counts"))
    counts = snapshot.read("counts")
    doc_id_hash = F.xxhash64("doc_id")
    changed_hashes = F.broadcast(
        changed_doc_ids.rows.select(doc_id_hash.alias("changed"))
    )
    is_changed = doc_id_hash == F.col("changed")
    summed = _materialize_summed_counts(counts.join(changed_hashes, is_changed, "semi"))
    return counts.join(changed_hashes, is_changed, "anti").unionByName(summed)


def _materialize_summed_counts(counts: DataFrame) -> DataFrame:
    """Sum the counts per (term, document) pair and materialize the result.

    A pair occurs at most once per segment, so map-side aggregation would not reduce the shuffle.
    """
    repartitioned = counts.repartition(partitions_to_fit_memory(counts), *_PAIR)
    return stage(merge_by_sum("cnt")(repartitioned), compact=True)


def _read_doc_ids(snapshot: Snapshot) -> DataFrame:
    files = get_latest_changes(snapshot.read("files")).where(is_put())
    return files.select(F.col("file_name").alias("doc_id"))
