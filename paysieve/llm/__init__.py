"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and encoding.

The rest of the library does not depend on this package. Its operators take and return DataFrames. Columns added by an
operator overwrite input columns with the same name.
"""
