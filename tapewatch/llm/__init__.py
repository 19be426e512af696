"""Corpus preparation for language-model training: scans, filters, joins,
tokenising, packing and archiving of whole document tables."""
