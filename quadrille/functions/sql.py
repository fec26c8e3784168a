"""Tokenizer patterns as DuckDB string literals, used in the reference SQL that jobs are tested against."""

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
TOKEN_PATTERN = f"'[^{WHITESPACE_CHARS}]+'"
WORD_PATTERN = r"'[\p{L}\p{N}_]+'"
TERM_PATTERN = r"'[\p{L}\p{N}_]{2,}'"
