"""Operators that turn raw text, such as scraped pages and news, into language-model training data.

A documents table has an integer ``doc_id`` and a ``text`` column. Words are delimited by ASCII
whitespace (space and U+0009 to U+000D). Nothing else in the library depends on this package.
"""

from minutebars.session import register_module_by_value

register_module_by_value(__name__)
