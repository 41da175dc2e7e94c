"""Operations that prepare text for training language models.

Every module holds one operation on DataFrames and one report that applies it
to the tables of a data folder. Nothing else in the library depends on this
subpackage.
"""
