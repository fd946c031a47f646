"""Column expressions: parsing, formatting, rolling indicators and signal rules."""
