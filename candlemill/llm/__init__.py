"""Text corpus preprocessing for language model training.

Each operator is a module with a generic DataFrame interface, and ``queries`` applies them to the
tables in a data directory. Nothing else in the library depends on this subpackage.
"""
