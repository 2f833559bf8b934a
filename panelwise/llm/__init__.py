"""Corpus preparation for language-model training: deduplication, language and
quality filters, personal data, archives, decontamination, sharding and packing.

Every operator takes DataFrames and column names and returns a DataFrame; the
function beside it that takes ``(spark, folder)`` applies it to the tables of a
folder.  Nothing else in the library imports this subpackage.
"""
