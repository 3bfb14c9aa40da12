import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, fp string, rank int"


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory):
    """Writes texts as a stored table with an id each, unless (id, text) pairs are given, and columns of clashing names."""

    def build(texts, langs=None):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        langs = langs or [None] * len(rows)
        path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
        full = [(i, t, lang, None, None, "x", "y", 7) for (i, t), lang in zip(rows, langs, strict=True)]
        spark.createDataFrame(full, SCHEMA).coalesce(1).write.parquet(path)
        return spark.read.parquet(path)

    return build
