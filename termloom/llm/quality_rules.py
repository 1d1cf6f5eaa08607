"""Heuristic quality rules, run as a cascade that short-circuits on a document's first rejection.

Rules are first profiled on a sample, then ordered greedily: the next rule is always the one that
rejects the most remaining sample documents per second. The order affects runtime and which rule
is reported, but never whether a document is kept.
"""

import string
import time
from collections import Counter
from collections.abc import Callable, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.arrays import WHITESPACE, Batches
from termloom.llm.frames import (
    blockwise_udf,
    unnest_input_columns,
    utf8_bytes,
    nest_input_columns,
)
from termloom.plans.partitioning import repartition_if_few_files

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_NON_LETTERS = (string.digits + string.punctuation).encode()


class TextStatistics:
    """Lazily computed, cached statistics for a single text.

    Words are split on ASCII whitespace, and lines are split on line feeds.
    """

    def __init__(self, text: bytes):
        self.text = text

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return list(filter(bytes.strip, self.text.split(b"\n")))

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The total number of code points in all words."""
        return len(self.text.translate(None, WHITESPACE + _CONTINUATION_BYTES))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_capital_words(self) -> int:
        return sum(map(bytes.isupper, self.words))

    @cached_property
    def n_letter_words(self) -> int:
        """The number of words containing anything other than ASCII digits and punctuation."""
        return len(self.text.translate(None, _NON_LETTERS).split())

    @cached_property
    def n_commonest_word(self) -> int:
        return max(Counter(self.words).values(), default=0)

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by an 8-gram that occurs more than once.

        Each n-gram's id is built from the ids of its two halves (prefix doubling), so the
        comparison is exact.
        """
        if self.n_words <= REPEAT_WINDOW:
            return 0
        word_ids = map({}.setdefault, self.words, range(self.n_words))
        ngram_ids = np.fromiter(word_ids, np.int64, self.n_words)
        width = 1
        while width < REPEAT_WINDOW:
            ngram_ids = ngram_ids[:-width] * self.n_words + ngram_ids[width:]
            width = 2 * width
            sorted_ids = np.sort(ngram_ids)
            if (sorted_ids[1:] != sorted_ids[:-1]).all():
                return 0
            ngram_ids = sorted_ids.searchsorted(ngram_ids)
        starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
        return REPEAT_WINDOW + int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum())


class QualityRule(NamedTuple):
    """A named rejection predicate. It must handle any text, since any rule may run first."""

    name: str
    rejects: Callable[[TextStatistics], bool]


class RuleEstimate(NamedTuple):
    """A rule's cost in seconds per document and its rejection rate on documents that reach it."""

    rule: QualityRule
    cost: float
    selectivity: float


RULES = (
    QualityRule("too_short", lambda text: text.n_words < 20),
    QualityRule(
        "repeated_passages", lambda text: 100 * text.n_repeat_words > 30 * text.n_words
    ),
    QualityRule("repeated_lines", lambda text: 2 * text.n_dup_lines > len(text.lines)),
    QualityRule(
        "repeated_word", lambda text: 100 * text.n_commonest_word > 35 * text.n_words
    ),
    QualityRule(
        "symbols", lambda text: text.n_symbols > 0 and 4 * text.n_symbols > text.n_words
    ),
    QualityRule("capitals", lambda text: 2 * text.n_capital_words > text.n_words),
    QualityRule(
        "few_letters", lambda text: 100 * text.n_letter_words < 60 * text.n_words
    ),
    QualityRule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 15 * text.n_words,
    ),
)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_column: str = "text",
    sample_size: int = 2000,
) -> list[RuleEstimate]:
    """Order rules by rejection rate per unit cost on about ``sample_size`` random documents.

    Rules that reject no additional documents come last, cheapest first. If ``docs`` is empty,
    the given order is preserved.
    """
    fraction = min(sample_size / max(docs.count(), 1), 1.0)
    sample_df = docs.select(utf8_bytes(text_column)).sample(fraction=fraction, seed=0)
    schema = "rejected array<boolean>, seconds array<double>"
    profiles = sample_df.mapInArrow(partial(_profile_rules, rules), schema).collect()
    shape = len(profiles), len(rules)
    rejected = np.array([profile.rejected for profile in profiles], bool).reshape(shape)
    seconds = np.array([profile.seconds for profile in profiles]).reshape(shape)
    return order_rules(rules, rejected, seconds.sum(axis=0) / max(len(profiles), 1))


def order_rules(
    rules: Sequence[QualityRule], rejected: np.ndarray, costs: np.ndarray
) -> list[RuleEstimate]:
    """Order rules greedily, given their costs and a document-by-rule rejection matrix."""
    remaining, cascade = list(range(len(rules))), []
    while remaining:
        rejection_rates = rejected.sum(axis=0) / max(len(rejected), 1)
        best = max(
            remaining,
            key=lambda i: (rejection_rates[i] / max(costs[i], 1e-9), -costs[i]),
        )
        cascade.append(
            RuleEstimate(rules[best], float(costs[best]), float(rejection_rates[best]))
        )
        remaining.remove(best)
        rejected = rejected[~rejected[:, best]]
    return cascade


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    text_column: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Add the ``TextStatistics`` listed in ``report``, plus ``kept`` and ``rejected_by`` columns.

    ``rejected_by`` is the name of the first rule that rejects the row. Each row is evaluated
    independently on its full text, without a shuffle. Null and empty texts have no words, so the
    default rules reject them as too short.
    """
    cascade = [estimate.rule for estimate in plan_cascade(docs, rules, text_column)]
    result_schema = ", ".join(
        [*(f"{name} long" for name in report), "rejected_by string"]
    )
    cascade_result = blockwise_udf(
        partial(_run_cascade, cascade, report), result_schema
    )(utf8_bytes(text_column))
    report_columns = {name: F.col("verdict")[name] for name in report}
    rejected_by = F.col("verdict.rejected_by")
    evaluated_df = nest_input_columns(
        repartition_if_few_files(docs), cascade_result.alias("verdict")
    )
    return unnest_input_columns(
        evaluated_df,
        report_columns | {"kept": rejected_by.isNull(), "rejected_by": rejected_by},
    )


def filter_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass every rule, with their columns unchanged."""
    evaluated_df = apply_quality_rules(
        nest_input_columns(docs, utf8_bytes(text_column).alias("text")), rules
    )
    return unnest_input_columns(evaluated_df.where("kept"))


def _profile_rules(rules: Sequence[QualityRule], batches: Batches) -> Batches:
    for batch in batches:
        rejected, seconds = [], []
        for text in batch.column(0).to_pylist():
            rule_results = []
            timestamps = [time.thread_time()]
            for rule in rules:
                rule_results.append(bool(rule.rejects(TextStatistics(text))))
                timestamps.append(time.thread_time())
            rejected.append(rule_results)
            seconds.append(np.diff(timestamps))
        rejected = pa.array(rejected, pa.list_(pa.bool_()))
        seconds = pa.array(seconds, pa.list_(pa.float64()))
        yield pa.record_batch({"rejected": rejected, "seconds": seconds})


def _run_cascade(
    cascade: Sequence[QualityRule], report: Sequence[str], texts: pa.Array
) -> pa.Array:
    rows = []
    for stats in map(TextStatistics, texts.to_pylist()):
        rejected_by = next((rule.name for rule in cascade if rule.rejects(stats)), None)
        rows.append((*(getattr(stats, name) for name in report), rejected_by))
    fields = [*((name, pa.int64()) for name in report), ("rejected_by", pa.string())]
    return pa.array(rows, pa.struct(fields))
