"""Inputs and outputs: table readers, word-list and skip-pattern side files, text
line readers and the key/value text sink."""
