import pytest

from cohortloom.llm.subwords import SubwordTokenizer


@pytest.fixture(scope="session")
def subwords() -> SubwordTokenizer:
    return SubwordTokenizer()
