"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames: language-model scoring, chat
formatting, token counts under edits, a quality classifier, language
identification, benchmark decontamination, near-duplicate grouping, nearest
neighbours, source mixing and repeated-passage removal.
"""
