"""Column expressions: cleaning and tokenizing, labels and sentiment bands, record codecs, padding, UTC time."""
