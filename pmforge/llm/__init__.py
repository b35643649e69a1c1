"""Preparing text, web pages, chats and embeddings for training language models."""
