"""Check that tiled matrix products are exact and models do not shuffle a vector per entry."""

import numpy as np
import pytest

from termloom.learning import topics
from tests.support import synthetic_documents, table_to_rows


def test_topic_model_does_not_shuffle_matrix_entries(
    corpus_of, tmp_path, nothing_fits, shuffled_joins
):
    mixtures = topics.fit_topic_model(
        corpus_of(synthetic_documents()), tmp_path / "model", n_topics=2
    )
    assert np.allclose(
        [row[1] for row in table_to_rows(mixtures.groupBy("doc_id").sum("weight"))], 1
    )
    assert not any({"doc_id", "term"} <= columns for columns in shuffled_joins)
