"""Text preparation for language model training: extraction, filtering, deduplication, scoring and mixing.

Each operator has its own module and works on DataFrames; ``jobs`` applies them to a directory of tables.
Nothing else in the library depends on this package.

All operators treat null text as empty and define a word as a sequence of characters other than ASCII whitespace.
Columns that an operator does not read may have any name, but are overwritten if they collide with an output column.
"""

from meterloom.session import register_module_by_value

register_module_by_value(__name__)
