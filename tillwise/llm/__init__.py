"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

Operators take DataFrames and read only the columns they reference, so extra columns never cause name collisions.
``queries`` applies each operator to a directory of tables. Nothing else in ``tillwise`` imports this package.
"""
