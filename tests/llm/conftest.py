from functools import cache

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import build_edge_case_corpus, write_corpus


@pytest.fixture(scope="session")
def corpora(folders, tmp_path_factory):
    """Map corpus names to directories: the samples, an edge-case corpus and an empty corpus."""
    return {
        "sample": folders["sample"],
        "large": folders["large"],
        "awkward": write_corpus(
            tmp_path_factory.mktemp("awkward-corpus"), **build_edge_case_corpus()
        ),
        "empty": write_corpus(tmp_path_factory.mktemp("empty-corpus")),
    }


@pytest.fixture(scope="session")
def rows_of():
    """Return a cached reader that loads a Parquet table from a folder as a list of dicts."""
    return cache(
        lambda folder, table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def corpus(request, corpora):
    return corpora[request.param]
