"""Column expressions for words, page ids and the fields of a visit record."""
