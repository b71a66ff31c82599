"""Texts that operators must survive."""

#: Made up for the tests: missing, empty, blank, repeated, very long and unusual texts.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "a", "A.", "  two  spaces \n and lines\r\n", "don't <|endoftext|> stop", "né à côté, 1,000.5!",
    "no break 　wide äb", "日本語 です。", "word " * 3000, "x" * 5000, "\x85 \x1c", "1 2 3 4 5 1 2 3 4 5 6",
]
