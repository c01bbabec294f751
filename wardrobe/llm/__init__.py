"""Preparation of language-model training text: cleaning, near-duplicate removal, mixing,
chat formatting, tokenisation, scoring and lookup operators over document tables."""
