"""Column expressions: line splitting, the word and space-token tokenisers, the
hashtag rule, strict integers and the record-line parsers."""
