import pytest

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture()
def documents(spark):
    """Builds a documents table from texts, or from (doc_id, text, lang, source) rows."""

    def build(rows, first_id=0):
        rows = [r if isinstance(r, tuple) else (first_id + i, r, "en", "web") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], DOCUMENTS)

    return build
