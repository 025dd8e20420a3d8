import pytest

SCHEMA = "doc_id long, text string, lang string, source string, digest int, size string, `key` int"


@pytest.fixture
def docs(spark):
    """Builds a document table from (doc_id, text[, lang[, source]]) with extra columns whose names clash."""

    def build(*rows):
        full = [(*row, *[None] * (4 - len(row)), 1, "x", 2) for row in rows]
        return spark.createDataFrame(full, SCHEMA)

    return build


@pytest.fixture(scope="session")
def vocabulary():
    from courtline.llm.queries import vocabulary

    return vocabulary()
