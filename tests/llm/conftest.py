"""Corpus fixtures for most comparison tests: the small sample plus each edge-case text twice."""

from __future__ import annotations

import pytest

from tests.llm.support import EDGE_CASE_TEXTS, read_sample_texts, write_corpus


@pytest.fixture(scope="session")
def mixed_texts(small_sample_dir) -> list[str | None]:
    return [*read_sample_texts(small_sample_dir), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.fixture(scope="session")
def mixed_dir(spark, tmp_path_factory, mixed_texts) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("mixed"), files=3, documents=enumerate(mixed_texts)
    )
