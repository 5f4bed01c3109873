"""The film catalogue: typed records, their cast and keywords, labels and features."""
