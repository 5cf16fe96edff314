"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents: near and exact
duplicate removal, benchmark decontamination, quality and toxicity scores,
fingerprints, URL rules, source mixing and token counts. The operators take and
return DataFrames; the functions of ``(spark, data_dir)`` beside them apply one
operator to the tables of a folder. Nothing else in the library imports this
subpackage.
"""
