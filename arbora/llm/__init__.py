"""Preparation of language-model training text: scoring, de-duplication,
decontamination, extraction, mixing, search and sharding of document tables."""
