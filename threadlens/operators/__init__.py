"""DataFrame operators: page extraction, link cleaning, text, keywords, sentiment, ordering."""
