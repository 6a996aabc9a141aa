"""Fixtures for the corpus operator tests."""

import pytest

from newsweir.llm import recipe


@pytest.fixture(scope="session")
def tokenizer(spark):
    return recipe.tokenizer(spark)
