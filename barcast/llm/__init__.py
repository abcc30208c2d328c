"""Corpus preparation for language-model training: cleaning, de-duplication, mixing, tokenising, search, archives.

Nothing outside this package imports it. Each module holds one operator with a general interface;
``queries`` applies them to whole tables.
"""
