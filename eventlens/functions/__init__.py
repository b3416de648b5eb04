"""Column expressions shared by the plans: parsers, tokenizers and binary frames."""
