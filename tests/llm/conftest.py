import pytest

# Texts that are made up to be odd: nothing, white space, symbols, long, repeated, other scripts.
ODD_TEXTS = [None, "", " ", "\n\t", "!!!", "one", "one two three", "a" * 3000, "é" * 70, "日本語の文 と 😀 text",
             "the same line " * 40, "the same line " * 40, "the same line " * 39 + "changed", "x\x00y \x1c z", "<|endoftext|> a"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null and repeated ids, a null source, and columns that clash with common names."""
    rows = [(None if i == 3 else i // 2 * 2 if i > 12 else i, text, None if i == 2 else f"s{i % 3}", "en", len(text or ""), "x", 1)
            for i, text in enumerate(ODD_TEXTS)]
    rows += rows[5:7]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string, n_chars bigint, "
                                       "component string, tag int").repartition(3)
