"""Column-expression builders: odds, stamps, text and distribution math."""
