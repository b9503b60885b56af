import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the library too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty and long texts, repeated rows, null columns, and names that operators use themselves."""
    rows = [(1, None, None, None), (2, "", "s1", "en"), (3, " \n\t", "s1", None), (4, "one", None, "en"), (5, "x" * 50_000, "s2", "de"),
            (6, "the cat and the dog went to the sea " * 3000, "s2", "en"), (7, "der Hund und die Katze", "s1", "de"),
            (7, "der Hund und die Katze", "s1", "de"), (8, "12 34 !!", "s2", "en"), (9, "the dog and the cat", "s1", "en")]
    return spark.createDataFrame([(*r, 0, 0, 0, 0) for r in rows], "doc_id long, text string, source string, lang string, "
                                 "key long, n long, size long, component long")
