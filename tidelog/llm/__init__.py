"""Operators for preparing language-model training data: token counts and token files,
source mixing, sequence packing, vector search, secret and toxicity scans, language-model
scores, near-duplicate groups and document digests."""
