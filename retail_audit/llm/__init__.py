"""Preparation of text corpora for language-model training.

Each module holds one operator over a `documents` (or `conversations`) table:
language identification, repeated-line removal, near-duplicate grouping,
benchmark decontamination, sequence packing, secret scanning, quality rules,
repeated-passage search, preference formatting, token files, sharding,
resampling towards a target and detection of periodic runs.  `jobs` has
one query per operator over a folder of tables.
"""
