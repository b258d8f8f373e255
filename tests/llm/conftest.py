"""Small tables made up for each test."""

import pytest

WORDS = "river stone lamp green quiet table morning paper window salt garden metal voice winter bread cloud".split()


@pytest.fixture(scope="session")
def sentence():
    """A made-up text of ``n`` words that differs by ``seed``."""

    def make(seed, n=60):
        return " ".join(f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{(seed * 31 + i) % 97}" for i in range(n))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (doc_id, text) rows, with columns whose names the operators also use inside."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, "en", k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, component string, position long"
        )

    return make
