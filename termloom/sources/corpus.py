"""A source-independent representation of a document collection."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.plans.partitioning import repartition_if_few_splits

# Stored text per task, sized so that its distinct term pairs can be counted in memory.
_TASK_BYTES = 16 << 20


@dataclass(frozen=True)
class Corpus:
    """Documents stored as chunks. Rows sharing an ID form a document but are never concatenated.

    Attributes:
        texts: ``doc_id`` and ``text``. Each row holds complete lines, such as a whole file or
            a single line. Null text is treated as empty.
        doc_ids: The ``doc_id`` of every document, including empty ones, possibly with
            duplicates. Kept separate so documents can be counted without scanning their text.
        scope: Grouping columns, present in both DataFrames, that divide the corpus into
            collections with independent statistics.
        damaged_files: ``path`` and ``error`` of the corrupt files that were skipped, if the
            corpus was read from files.
        id_per_text: Whether ``doc_ids`` has one row per row of ``texts``, and can therefore
            identify documents that span multiple rows.
        undealt: ``texts`` before repartitioning, for operations that may not justify a shuffle.
    """

    texts: DataFrame
    doc_ids: DataFrame
    scope: tuple[str, ...] = ()
    damaged_files: DataFrame | None = None
    id_per_text: bool = False
    undealt: DataFrame | None = None

    @classmethod
    def from_table(
        cls,
        df: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        scope: Sequence[str] = (),
    ) -> "Corpus":
        """Build a corpus in which rows with the same ``id_column`` value form one document."""
        doc_id = F.col(id_column).alias("doc_id")
        text = F.col(text_column).alias("text")
        texts = repartition_if_few_splits(df, _TASK_BYTES).select(*scope, doc_id, text)
        source = df.select(*scope, doc_id, text)
        return cls(
            texts, source.drop("text"), tuple(scope), id_per_text=True, undealt=source
        )
