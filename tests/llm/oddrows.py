"""Rows that every corpus operator must take: made up for the tests."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

ODD = [
    (9001, None, "en", "src1", None),
    (9002, "", None, None, 0),
    (9003, " \n\t ", "en", "src1", 4),
    (9004, "word", "en", None, 4),
    (9005, "Größe 𝒳 naïve — ça", "de", "src2", 18),
    (9005, "Größe 𝒳 naïve — ça", "de", "src2", 18),
    (None, "a row without an id keeps its text here", None, "src1", 39),
    (9007, "very long text " * 20_000, "en", "src2", 300_000),
]


def documents(spark, texts=(), odd=True):
    """``texts`` as documents 0, 1, 2 ..., and the odd rows."""
    rows = [(i, text, "en", f"src{i % 3}", len(text)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + ODD * odd, DOCUMENTS)
