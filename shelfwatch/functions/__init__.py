"""Column expressions and the HTML record extractor used by the operators."""
