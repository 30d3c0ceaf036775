"""Operators that prepare a text corpus for training a language model.

Operators take and return DataFrames. Ids are integers, and the id and text column names are
parameters. An operator reads only the specified columns, so other columns may have any name.
When it returns its input rows, any added column overwrites an existing column of the same name.
An empty input produces an empty result with the usual output schema.

Nothing else in the library imports this package.
"""
