import pytest

ODD_TEXTS = [(1, None), (2, ""), (3, "  \n "), (4, "one"), (5, "w" * 30_000), (6, "word and more " * 9_000), (7, "é ü 漢字 \U0001f642"),
             (7, "é ü 漢字 \U0001f642"), (7, "another text"), (None, "no id")]


@pytest.fixture(scope="module")
def odd_texts(spark):
    """Null, empty, very long and repeated rows, with extra columns named as
    operators name their own."""
    names = ["made", "fim", "licenses", "n_words", "form", "found"]
    rows = [(*row, *names) for row in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, " + ", ".join(f"{name} string" for name in names)).coalesce(2)
