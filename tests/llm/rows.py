"""Small documents, odd ones included, that the corpus tests share. All text is made up."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string"
PROSE = "the quick brown fox jumps over the lazy dog while seven old sailors mend their torn grey nets by the shore"


def documents(spark, texts, sources=("a",)):
    """A table of the given texts with ids from 0, and a column whose name the operators use themselves."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, spaced and very long texts, and special strings."""
    return [None, "", " \t\n", PROSE, PROSE, PROSE.replace(" ", "  "), "a  b \n c\t d  ", " x   y ",
            "<|endoftext|> after <|endoftext|>", "naïve café — 東京都 😀 é", "x" * 5_000, (PROSE + ". ") * 3_000,
            "one", "one two", "￿ and a mark", " leading", "trailing "]


def odd_documents(spark):
    """Odd texts, plus rows with null ids and a row that repeats id and text."""
    docs = documents(spark, odd_texts(), sources=("b", None, "é", "a"))
    more = [(None, "no id", "en", None, 5, None), (None, None, None, None, None, None), (3, PROSE, "en", "a", 5, "own")]
    return docs.unionByName(spark.createDataFrame(more, SCHEMA))
