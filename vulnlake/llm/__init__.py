"""Operators for preparing language-model training data at corpus scale.

Every module holds one operator with a general interface; the functions named
``*_table`` apply it to a folder of tables with production settings.
"""
