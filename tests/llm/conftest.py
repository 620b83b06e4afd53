import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source) rows; all of it made up."""

    def make(*rows):
        return spark.createDataFrame(
            [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", None) for r in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Null ids and texts, empty and blank texts, repeated rows, one very long text."""
    return make_docs((1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (4, "another text"),
                     (None, "one"), (None, None), (9, "many words here. " * 20_000, None),
                     (-7, "Ünïcödé \U0001F600 İ ſ K"))


@pytest.fixture(scope="session")
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")
