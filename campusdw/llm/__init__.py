"""Preparation of language-model training data: documents, web pages and embeddings at corpus scale."""
