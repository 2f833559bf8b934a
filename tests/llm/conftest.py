import pytest

#: Made-up documents: nulls, empty and wordless texts, repeated rows, a long text
#: and columns whose names an operator might use itself.
TEXT = "The quick brown fox jumps over the lazy dog near the old river bank every single day"


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [
        (1, None, None), (2, "", "en"), (3, " \n\t ", "en"), (4, TEXT, "en"), (5, TEXT.upper(), None),
        (6, TEXT + " again", "en"), (7, "word " * 30_000, "en"), (8, "É" + TEXT, "fr"), (9, "é" + TEXT, "fr"),
        (10, "12 34 !!", "en"), (10, "12 34 !!", "en"), (11, f"{TEXT}\n{TEXT}\r\nx", "en"),
    ]
    return spark.createDataFrame(
        [(*r, 0, "a", 1.5) for r in rows], "doc_id long, text string, lang string, n long, keep string, size double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
