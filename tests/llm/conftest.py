import pytest


@pytest.fixture
def docs(spark):
    """Rows as a documents table: ``docs([(doc_id, text), ...])`` or ``docs([(doc_id, text, lang), ...])``."""
    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")
    return make


@pytest.fixture
def folder(spark):
    """Fresh folder paths below the session's shared folder."""
    from cohortlens.session import new_folder
    return lambda: new_folder(spark, "test")
