import pytest

def letters(number):
    return "".join(chr(97 + int(digit)) for digit in str(number))


def prose(start, n):
    """``n`` made-up words that differ from each other and from those of other starts."""
    return " ".join(f"{letters(start)}x{letters(i)}" for i in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents with nulls, empty and very long texts, ties and repeated rows.

    The extra columns have names that the library uses itself.
    """
    rows = [
        (1, prose(1, 60), "en", "a", 1), (2, prose(1, 60), "en", "a", 2), (3, prose(3, 60) + "\n" + prose(4, 30), "en", "b", 3),
        (3, prose(3, 60) + "\n" + prose(4, 30), "en", "b", 3), (4, None, "en", "b", 4), (None, prose(5, 40), None, None, 5),
        (5, "", "en", "a", 6), (6, " \n\t ", "en", "a", 7), (7, prose(7, 3000) * 12, "en", "c", 8), (8, "two words", "en", None, 9),
        (9, prose(1, 59) + " changed", "en", "c", 10), (None, None, None, None, None),
    ]
    plain = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return plain.selectExpr("*", "doc_id AS item", "1 AS copies", "'x' AS row", "text AS line", "0 AS size", "0 AS run")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
