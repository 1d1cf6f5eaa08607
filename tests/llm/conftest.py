import pytest

from tests.llm.samples import EDGE_CASE_TABLES, write_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def folder(request, odd_corpus, empty_corpus):
    """Parametrize a test over the sample, edge-case and empty data folders."""
    return {"odd": odd_corpus, "empty": empty_corpus}.get(request.param) or data_folder(
        "sf0.01"
    )


@pytest.fixture
def docs_of(spark):
    """Return a factory that builds a DataFrame from (doc_id, text) pairs."""
    return lambda rows: spark.createDataFrame(list(rows), "doc_id long, text string")
